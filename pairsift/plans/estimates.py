"""Cheap estimates of join cardinality and key skew, to run before an expensive job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.domain.titles import build_title_indexes
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG
from pairsift.operators.estimates import (
    DEFAULT_ACCURACY,
    AccuracyConfig,
    estimate_join_sizes,
    estimate_key_overlaps,
    estimate_near_pairs,
)
from pairsift.operators.signatures import CoveringScheme
from pairsift.operators.sketches import frequent_keys
from pairsift.sources.tables import read_table


def title_pair_count_estimate(
    spark: SparkSession, data_dir: str, accuracy: AccuracyConfig = DEFAULT_ACCURACY
) -> DataFrame:
    """Estimate the number of matching title pairs and of X titles with a match, to within 10% plus 5.

    Each list is only joined to samples of the other, so the initial signature scheme is fitted to the sample size.
    """
    scheme = CoveringScheme.fitted(DEFAULT_SIMILARITY_CONFIG, accuracy.first_texts)
    indexes = build_title_indexes(
        read_table(spark, data_dir, "title_lines"), scheme=scheme
    )
    return estimate_near_pairs(*indexes, accuracy).select("pairs", "x_entries")


def join_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count of each join on student id, accounting for heavy keys."""
    return estimate_join_sizes(_read_keyed_tables(spark, data_dir), "id")


def key_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and shared id counts across tables, to size a filter and decide if it is worthwhile."""
    return estimate_key_overlaps(_read_keyed_tables(spark, data_dir), "id")


def heavy_keys_approx(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the ids with at least `min_share` of the sheet rows, in a single pass that shuffles only sketches."""
    heavy_keys = frequent_keys(
        read_table(spark, data_dir, "score_sheets"), "id", min_share, tolerance
    )
    return heavy_keys.withColumnRenamed("count", "sheet_rows")


def _read_keyed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("students", "scores", "score_sheets")
    }
