"""Diagnostic reports for title matching: join cost, accepted pairs and the reasons they match."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import (
    NGRAM_LENGTH,
    MATCH_CONDITION,
    explode_entry_ngrams,
    build_title_indexes,
    match_titles,
    normalise_reviewed_pairs,
    get_distinct_title_entries,
)
from pairsift.functions.columns import union_all
from pairsift.functions.grams import get_differing_ngrams
from pairsift.operators.distance import (
    DEFAULT_SIMILARITY_CONFIG,
    Nearness,
    ceil_distance_percent,
    with_distance,
)
from pairsift.operators.ordering import cumulative_counts, with_positions
from pairsift.operators.similarity import candidate_pairs, signature_collisions
from pairsift.sources.tables import read_table, create_small_df


def gram_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each n-gram's posting list sizes, ranked by the `pairs` a naive n-gram join would compare."""
    ngrams = explode_entry_ngrams(
        get_distinct_title_entries(read_table(spark, data_dir, "title_lines"))
    )
    posting_sizes = ngrams.groupBy("gram").agg(
        F.expr("count_if(side = 'X')").alias("x_entries"),
        F.expr("count_if(side = 'Y')").alias("y_entries"),
        F.sum("n").alias("occurrences"),
    )
    pair_counts = posting_sizes.withColumn("pairs", F.expr("x_entries * y_entries"))
    return with_positions(
        pair_counts, F.desc("pairs"), "gram", running_sum_of="pairs"
    ).selectExpr(
        *pair_counts.columns,
        "position AS rank",
        "try_divide(double(running_sum), double(total)) AS running_share",
    )


def title_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (step, row_count) for each matching step and for two naive baselines.

    The baselines, `all_pairs` (a cross join) and `shared_grams` (a join on single n-grams), are derived
    from counts. They can overflow 64 bits on large inputs, so `row_count` is a decimal.
    """
    x_index, y_index = build_title_indexes(read_table(spark, data_dir, "title_lines"))
    entries = x_index.texts.selectExpr("true AS is_x", "text AS entry").union(
        y_index.texts.selectExpr("false", "text")
    )
    pair_count = F.expr(
        "cast(count_if(is_x) AS DECIMAL(17, 0)) * count_if(NOT is_x) AS pairs"
    )
    pairs_per_ngram = explode_entry_ngrams(entries).groupBy("gram").agg(pair_count)
    candidate_counts = with_distance(candidate_pairs(x_index, y_index), "x", "y").agg(
        F.count("*").alias("candidates"),
        F.count_if(DEFAULT_SIMILARITY_CONFIG.accepts() & F.expr(MATCH_CONDITION)).alias(
            "matches"
        ),
    )
    all_pairs = [("all_pairs", x_index.extent.texts * y_index.extent.texts)]
    return union_all(
        step.toDF("step", "row_count")
        for step in (
            create_small_df(spark, all_pairs, "step STRING, row_count DECIMAL(38, 0)"),
            pairs_per_ngram.selectExpr("'shared_grams'", "zeroifnull(sum(pairs))"),
            signature_collisions(x_index, y_index).selectExpr(
                "'shared_signatures'", "count(*)"
            ),
            candidate_counts.unpivot([], candidate_counts.columns, "step", "row_count"),
        )
    )


def given_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of each reviewed title pair; `kept` indicates whether it would be a match."""
    distances = with_distance(
        normalise_reviewed_pairs(read_table(spark, data_dir, "title_reviews")), "x", "y"
    )
    is_match = DEFAULT_SIMILARITY_CONFIG.accepts() & F.expr(MATCH_CONDITION)
    return distances.select(
        "review_id", "common", "union_size", "distance", is_match.alias("kept")
    )


def match_gram_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each n-gram, count the matches whose titles differ in its frequency, to show how spellings vary."""
    matches = match_titles(read_table(spark, data_dir, "title_lines"))
    differences = matches.select(
        F.explode(get_differing_ngrams("x", "y", NGRAM_LENGTH)).alias("gram"),
        "distance",
    )
    return differences.groupBy("gram").agg(
        F.count("*").alias("matches"), F.min("distance").alias("least_distance")
    )


def distance_threshold_sweep(
    spark: SparkSession, data_dir: str, last_percent: int = 25
) -> DataFrame:
    """Count matched pairs, and distinct matched titles per side, at each whole-percent distance threshold.

    The join runs once, at the loosest threshold. Each pair or title is then counted cumulatively
    from the lowest threshold at which it matches.
    """
    loosest_config = Nearness(max_distance=Fraction(last_percent, 100))
    matches = match_titles(read_table(spark, data_dir, "title_lines"), loosest_config)
    min_thresholds = matches.groupingSets([["x", "y"], ["x"], ["y"]], "x", "y").agg(
        F.min(ceil_distance_percent()).alias("max_percent")
    )
    return cumulative_counts(
        min_thresholds,
        "max_percent",
        range(1, last_percent + 1),
        pairs="x IS NOT NULL AND y IS NOT NULL",
        x_entries="y IS NULL",
        y_entries="x IS NULL",
    )
