"""Join side assignment, entry parsing and fuzzy matching for the two title lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.grams import gram_counts
from pairsift.functions.text import trimmed
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG, Nearness
from pairsift.operators.signatures import SignatureScheme
from pairsift.operators.similarity import near_pairs
from pairsift.operators.text_index import TextIndex, build_side_indexes
from pairsift.session import repartition_to_all_cores, get_shuffle_partitions
from pairsift.sources.text import file_tag

Y_FILE = "s2.txt"
NGRAM_LENGTH = DEFAULT_SIMILARITY_CONFIG.q
# Matches are similar but not identical: titles with the same n-gram multiset are not reported.
MATCH_CONDITION = "distance > 0"


def get_title_join_side() -> Column:
    """Return the join side for a row's `file_name`: Y for `Y_FILE`, X for every other file."""
    return file_tag({Y_FILE: "Y"}, default="X")


def parse_titles(
    lines_df: DataFrame, *extra_columns: str, q: int = NGRAM_LENGTH
) -> DataFrame:
    """Return (side, entry, *extra_columns) for each line with an n-gram left after trimming. Duplicates are kept."""
    titles_df = lines_df.select(
        get_title_join_side().alias("side"),
        trimmed("line").alias("entry"),
        *extra_columns,
    )
    return titles_df.filter(F.length("entry") >= q)


def get_distinct_title_entries(lines_df: DataFrame) -> DataFrame:
    """Parse (file_name, line) rows into distinct (side, entry) rows."""
    return parse_titles(lines_df).distinct()


def split_by_side(titles_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into side X and side Y."""
    return titles_df.filter("side = 'X'"), titles_df.filter("side = 'Y'")


def explode_entry_ngrams(entries_df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct `gram` of its entry, with the occurrence count `n`.

    Repartitions first, because partitions sized for the entries would be too large once exploded.
    """
    repartitioned_df = entries_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "entry"
    )
    return repartitioned_df.select("*", F.inline(gram_counts("entry", NGRAM_LENGTH)))


def normalise_reviewed_pairs(reviews_df: DataFrame) -> DataFrame:
    """Return (review_id, x, y, is_same) for manually reviewed title pairs, with the titles trimmed."""
    title_columns = trimmed("title_x").alias("x"), trimmed("title_y").alias("y")
    return repartition_to_all_cores(reviews_df).select(
        "review_id", *title_columns, "is_same"
    )


def build_title_indexes(
    lines_df: DataFrame,
    config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    scheme: SignatureScheme | None = None,
) -> tuple[TextIndex, TextIndex]:
    """Build the similarity join indexes for the X entries and the Y entries."""
    return build_side_indexes(
        parse_titles(lines_df, q=config.q), "entry", "side = 'X'", config, scheme=scheme
    )


def find_similar_titles(
    lines_df: DataFrame,
    config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    scheme: SignatureScheme | None = None,
) -> DataFrame:
    """Return (x, y, common, union_size, distance) for each similar pair of X and Y entries, including distance 0."""
    return near_pairs(*build_title_indexes(lines_df, config, scheme))


def match_titles(
    lines_df: DataFrame,
    config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    scheme: SignatureScheme | None = None,
) -> DataFrame:
    """Return the pairs from `find_similar_titles` that satisfy `MATCH_CONDITION`."""
    return find_similar_titles(lines_df, config, scheme).filter(MATCH_CONDITION)


def swap_index_sides(index: TextIndex) -> TextIndex:
    """Swap the `side` blocking key of an index so that its titles join against those of the opposite side."""
    return index.map_tables(
        lambda df: df.withColumn("side", F.expr("if(side = 'X', 'Y', 'X')"))
    )


def pairs_to_matches(pairs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (x, y, distance, *extra_columns) for the matches between `swap_index_sides` titles and listed titles."""
    pair_exprs = "if(side = 'Y', x, y) AS x", "if(side = 'Y', y, x) AS y"
    return pairs_df.filter(MATCH_CONDITION).selectExpr(
        *pair_exprs, "distance", *extra_columns
    )
