"""Merge all title lists in a folder into one catalogue, removing near-duplicates.

The output folder is published atomically and is never overwritten:

    titles      text, one canonical title per line
    redirects   Parquet (title, canonical, line_count) for each dropped title
    kept        Parquet with the same columns for each canonical title, where title = canonical
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import normalise_reviewed_pairs, parse_titles
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG, Nearness
from pairsift.operators.representatives import greedy_representatives
from pairsift.operators.similarity import near_pairs
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.operators.text_index import TextIndex
from pairsift.sources.publish import publishing, require_complete_output
from pairsift.sources.scratch import scratch_scope, write_table
from pairsift.sources.text import read_text_folder, write_lines

TITLES_DIR = "titles"
REDIRECTS_DIR = "redirects"
CANONICAL_DIR = "kept"

_CATALOGUE_SCHEMA = "title STRING, canonical STRING, line_count BIGINT"


def run_title_catalogue(
    spark: SparkSession,
    input_folder: str,
    reviews: DataFrame,
    output_folder: str,
    nearness: Nearness = DEFAULT_SIMILARITY_CONFIG,
) -> DataFrame:
    """Deduplicate titles, write the catalogue and return it as read back from the output folder.

    Titles are ranked by descending line count, then code point order. A title linked to any higher-ranked
    canonical title is dropped and redirected directly to the highest-ranked one. A majority vote of `reviews`
    (title_x, title_y, is_same) decides whether a pair is linked; with no majority, similar titles are linked.
    """
    with scratch_scope(spark), publishing(spark, output_folder) as staging_dir:
        lines = parse_titles(read_text_folder(spark, input_folder), q=nearness.q)
        title_index = TextIndex.fitted(
            lines, "entry", nearness, line_count=F.count("*")
        )
        duplicates = greedy_representatives(
            _build_title_edges(title_index, reviews), "x_node", "y_node"
        ).selectExpr(
            "node.text AS title",
            "representative.text AS canonical",
            "-node.rarity AS line_count",
        )
        redirects = write_table(duplicates, f"{staging_dir}/{REDIRECTS_DIR}")
        all_titles = title_index.texts.selectExpr(
            "text AS title", "text AS canonical", "line_count"
        )
        canonical_titles = write_table(
            all_titles.join(redirects, "title", "left_anti"),
            f"{staging_dir}/{CANONICAL_DIR}",
        )
        write_lines(canonical_titles, "title", f"{staging_dir}/{TITLES_DIR}")
    return read_catalogue(spark, output_folder)


def read_catalogue(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return (title, canonical, line_count) for all canonical and redirected titles in a completed catalogue."""
    require_complete_output(spark, output_folder)
    return spark.read.schema(_CATALOGUE_SCHEMA).parquet(
        f"{output_folder}/{CANONICAL_DIR}", f"{output_folder}/{REDIRECTS_DIR}"
    )


def _build_title_edges(title_index: TextIndex, reviews: DataFrame) -> DataFrame:
    """Return edges (x_node, y_node) between linked titles. Similarity counts as half a vote, so it only breaks ties."""
    votes = (
        normalise_reviewed_pairs(reviews)
        .filter("is_same IS NOT NULL")
        .selectExpr("x", "y", "if(is_same, 2, -2) AS weight")
    )
    votes = votes.union(near_pairs(title_index).selectExpr("x", "y", "1"))
    votes_by_pair = votes.groupBy(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")
    )
    linked_pairs = ProfiledTable.of(
        votes_by_pair.agg(F.sum("weight").alias("lead")).filter("lead > 0"), "x", "y"
    )
    nodes = title_index.texts.selectExpr("text", "struct(-line_count AS rarity, text)")
    edges = linked_pairs.rows
    for endpoint in "xy":
        edges = chunked_join(
            edges, nodes.toDF(endpoint, f"{endpoint}_node"), endpoint, like=linked_pairs
        )
    return edges
