"""Learn distance thresholds and n-gram weights from manually labelled title pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsift.domain.titles import NGRAM_LENGTH, match_titles, normalise_reviewed_pairs
from pairsift.functions.grams import get_differing_ngrams
from pairsift.operators.distance import ceil_distance_percent, with_distance
from pairsift.operators.joins import lookup_join
from pairsift.operators.ordering import cumulative_counts
from pairsift.sources.publish import is_output_complete, publish_table, read_published
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table

WEIGHT_SCHEMA = "gram STRING, same_reviews BIGINT, other_reviews BIGINT, weight DOUBLE"


def evaluate_thresholds(
    reviews_df: DataFrame, max_threshold_percent: int = 50
) -> DataFrame:
    """Compute the F1 score for each whole-percent distance threshold and flag the top one as `best`."""
    labelled_df = _get_labelled_pairs(reviews_df)
    predicted_counts_df = cumulative_counts(
        with_distance(labelled_df, "x", "y").withColumn(
            "max_percent", ceil_distance_percent()
        ),
        "max_percent",
        range(1, max_threshold_percent + 1),
        true_pos="is_same",
        false_pos="NOT is_same",
    )
    total_positives = labelled_df.select(F.count_if("is_same")).scalar()
    f1 = F.expr(
        "if(true_pos = 0, 0D, 2 * true_pos / (2 * true_pos + false_pos + false_neg))"
    )
    scored_df = predicted_counts_df.withColumn(
        "false_neg", total_positives - F.col("true_pos")
    ).withColumn("f1", f1)
    # An unpartitioned window is safe here because there is only one row per threshold.
    return scored_df.withColumn(
        "best", F.row_number().over(Window.orderBy(F.desc("f1"), "max_percent")) == 1
    )


def compute_ngram_weights(reviews_df: DataFrame) -> DataFrame:
    """Compute the likelihood ratio of each n-gram differing in matching versus non-matching title pairs.

    Counts use add-one (Laplace) smoothing. A `weight` below 1 is evidence of a non-match.
    """
    labelled_df = _get_labelled_pairs(reviews_df)
    match_count, non_match_count = labelled_df.selectExpr(
        "count_if(is_same)", "count_if(NOT is_same)"
    ).first()
    differences_df = labelled_df.select(
        F.explode(get_differing_ngrams("x", "y", NGRAM_LENGTH)).alias("gram"), "is_same"
    )
    counts_df = differences_df.groupBy("gram").agg(
        F.expr("count_if(is_same)").alias("same_reviews"),
        F.expr("count_if(NOT is_same)").alias("other_reviews"),
    )
    weight = ((F.col("same_reviews") + 1) / (match_count + 2)) / (
        (F.col("other_reviews") + 1) / (non_match_count + 2)
    )
    return counts_df.withColumn("weight", weight)


def add_evidence_scores(pairs_df: DataFrame, weights_path: str) -> DataFrame:
    """Add `evidence`, the sum of the log weights of the differing n-grams, to distinct pairs (x, y, ...).

    A positive score favours a match. N-grams without a stored weight are ignored.
    """
    weights_df = read_published(
        pairs_df.sparkSession, weights_path, WEIGHT_SCHEMA
    ).select("gram", "weight")
    differences_df = pairs_df.withColumn(
        "gram", F.explode_outer(get_differing_ngrams("x", "y", NGRAM_LENGTH))
    )
    weighted_df = lookup_join(differences_df, weights_df, "gram", "left")
    return weighted_df.groupBy(pairs_df.columns).agg(
        F.expr("coalesce(sum(ln(weight)), 0D)").alias("evidence")
    )


def learn_distance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distance thresholds by how well they separate matches from non-matches in the reviewed pairs."""
    return evaluate_thresholds(read_table(spark, data_dir, "title_reviews"))


def learn_gram_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn which n-gram differences are spelling variants, and publish the weights for `add_evidence_scores`."""
    weights_df = compute_ngram_weights(read_table(spark, data_dir, "title_reviews"))
    return publish_table(weights_df, output or new_scratch_path(spark, "gram-weights"))


def title_match_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the two title lists and add an `evidence` score to each match using the learned n-gram weights."""
    weights_path = output or new_scratch_path(spark, "gram-weights")
    if not is_output_complete(spark, weights_path):
        learn_gram_weights(spark, data_dir, weights_path)
    matches_df = match_titles(read_table(spark, data_dir, "title_lines"))
    return add_evidence_scores(matches_df.select("x", "y", "distance"), weights_path)


def _get_labelled_pairs(reviews_df: DataFrame) -> DataFrame:
    has_min_length = F.least(F.length("x"), F.length("y")) >= NGRAM_LENGTH
    return normalise_reviewed_pairs(reviews_df.filter("is_same IS NOT NULL")).filter(
        has_min_length
    )
