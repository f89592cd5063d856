"""Fuzzy-match the two title lists in a text folder, in a single run or in resumable stages.

Each output subfolder is published atomically:

    intermediate1   Parquet (side, entry, gram, n); staged run only
    intermediate2   Parquet (gram, side, entry, n, chunk, chunks, other_chunks); staged run only
    pairs           Parquet (x, y, common, union_size, distance)
    final           text, one line `x SPACE y TAB distance` per pair

Titles may contain spaces, so downstream code should read `pairs`; `final` is for human readers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import (
    NGRAM_LENGTH,
    MATCH_CONDITION,
    explode_entry_ngrams,
    match_titles,
    get_distinct_title_entries,
)
from pairsift.operators.distance import (
    DEFAULT_SIMILARITY_CONFIG,
    Nearness,
    with_distance_from_bags,
)
from pairsift.operators.joins import lookup_join
from pairsift.operators.ordering import with_chunks
from pairsift.operators.signatures import CoveringScheme
from pairsift.operators.similarity import candidate_pairs
from pairsift.operators.skew import CHUNK_ROWS
from pairsift.operators.text_index import TextIndex, choose_initial_scheme
from pairsift.sources.publish import (
    is_output_complete,
    publish_table,
    publishing,
    read_published,
)
from pairsift.sources.scratch import scratch_scope, write_table
from pairsift.sources.text import read_text_folder, write_lines

NGRAMS_STAGE = "intermediate1"
POSTINGS_STAGE = "intermediate2"
PAIRS_STAGE = "pairs"
FINAL_STAGE = "final"

_STAGE_SCHEMAS = {
    NGRAMS_STAGE: "side STRING, entry STRING, gram STRING, n INT",
    POSTINGS_STAGE: "gram STRING, side STRING, entry STRING, n INT, chunk INT, chunks INT, other_chunks INT",
    PAIRS_STAGE: "x STRING, y STRING, common INT, union_size INT, distance DOUBLE",
}


def run_title_match(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    nearness: Nearness = DEFAULT_SIMILARITY_CONFIG,
) -> DataFrame:
    """Write every pair of titles, one from each list, that is a near match but not an exact match.

    The output folder must not already exist. Returns the pairs as read back from it.
    """
    with scratch_scope(spark), publishing(spark, output_folder) as staging_dir:
        pairs = match_titles(read_text_folder(spark, input_folder), nearness)
        _write_pair_lines(
            write_table(pairs, f"{staging_dir}/{PAIRS_STAGE}"),
            f"{staging_dir}/{FINAL_STAGE}",
        )
    return read_stage(spark, output_folder, PAIRS_STAGE)


def run_staged_title_match(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Run all stages after the last completed one and return the pairs.

    Safe to rerun after an interruption. The input is read only if the first stage is missing, partial
    output from an incomplete stage is never used, and a completed run is left unchanged.
    """
    stages = {
        NGRAMS_STAGE: lambda: run_ngram_stage(spark, input_folder, output_folder),
        POSTINGS_STAGE: lambda: run_posting_stage(spark, output_folder),
        PAIRS_STAGE: lambda: run_pair_stage(spark, output_folder),
        FINAL_STAGE: lambda: run_text_stage(spark, output_folder),
    }
    pending_stages = []
    for stage, run_stage in reversed(stages.items()):
        if is_output_complete(spark, f"{output_folder}/{stage}"):
            break
        pending_stages.insert(0, run_stage)
    for run_stage in pending_stages:
        run_stage()
    return read_stage(spark, output_folder, PAIRS_STAGE)


def read_stage(spark: SparkSession, output_folder: str, stage: str) -> DataFrame:
    """Read a stage's output with its schema; raise if it is missing or incomplete."""
    return read_published(spark, f"{output_folder}/{stage}", _STAGE_SCHEMAS[stage])


def run_ngram_stage(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write the n-gram counts for each entry."""
    ngrams = explode_entry_ngrams(
        get_distinct_title_entries(read_text_folder(spark, input_folder))
    )
    return publish_table(ngrams, f"{output_folder}/{NGRAMS_STAGE}", redo=True)


def run_posting_stage(
    spark: SparkSession, output_folder: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Build a posting list per n-gram and side from the stored n-grams, split into numbered chunks.

    `chunks` and `other_chunks` are the n-gram's chunk counts on the same side and the opposite side.
    """
    ngrams = read_stage(spark, output_folder, NGRAMS_STAGE)
    chunk_counts = ngrams.groupBy("gram").agg(
        *[
            F.expr(f"int(ceil(count_if(side = '{side}') / {chunk_rows})) AS on_{side}")
            for side in "XY"
        ]
    )
    with scratch_scope(spark):
        chunked_ngrams = with_chunks(ngrams, ["gram", "side"], "entry", chunk_rows)
        postings = lookup_join(chunked_ngrams, chunk_counts, "gram").selectExpr(
            *("gram", "side", "entry", "n", "chunk"),
            "if(side = 'X', on_X, on_Y) AS chunks",
            "if(side = 'X', on_Y, on_X) AS other_chunks",
        )
        return publish_table(postings, f"{output_folder}/{POSTINGS_STAGE}", redo=True)


def run_pair_stage(spark: SparkSession, output_folder: str) -> DataFrame:
    """Compute matches from the stored posting lists.

    Cross joining each n-gram's two posting lists would be quadratic. Instead, postings are read once and
    aggregated into a bag of n-grams per entry, and two bags are compared only if their entries share a signature.
    """
    postings = read_stage(spark, output_folder, POSTINGS_STAGE)
    ngram_bag = F.map_from_entries(F.collect_list(F.struct("gram", "n")))
    with scratch_scope(spark):
        index = TextIndex.of(
            postings,
            "entry",
            CoveringScheme(DEFAULT_SIMILARITY_CONFIG),
            ["side"],
            bag=ngram_bag,
        )
        index = index.under(
            choose_initial_scheme(index.only("side", "X"), index.only("side", "Y"))
        )
        candidates = candidate_pairs(index.only("side", "X"), index.only("side", "Y"))
        pairs = with_distance_from_bags(candidates, NGRAM_LENGTH)
        matches = pairs.filter(DEFAULT_SIMILARITY_CONFIG.accepts()).filter(
            MATCH_CONDITION
        )
        return publish_table(matches, f"{output_folder}/{PAIRS_STAGE}", redo=True)


def run_text_stage(spark: SparkSession, output_folder: str) -> None:
    """Write the stored pairs as text."""
    pairs = read_stage(spark, output_folder, PAIRS_STAGE)
    with publishing(spark, f"{output_folder}/{FINAL_STAGE}", redo=True) as staging_dir:
        _write_pair_lines(pairs, staging_dir)


def _write_pair_lines(pairs: DataFrame, staging_dir: str) -> None:
    write_lines(pairs, F.format_string("%s %s\t%s", "x", "y", "distance"), staging_dir)
