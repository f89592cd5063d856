"""Classify title pairs as spelling variants or as similar but distinct titles, such as sequels and yearly editions.

N-gram distance alone cannot separate them: a changed digit scores as close as a typo, and an
uppercase variant scores as far as an unrelated title. The model is a logistic regression on
symmetric features derived only from the two titles.
"""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import normalise_reviewed_pairs
from pairsift.functions.columns import evaluate_once
from pairsift.functions.text import folded
from pairsift.operators.distance import with_distance
from pairsift.sources import files
from pairsift.sources.publish import publishing, require_complete_output
from pairsift.sources.scratch import materialize, new_scratch_path
from pairsift.sources.tables import read_table

HOLDOUT_MODULUS = 5
# Levenshtein threshold. Larger distances are not distinguished, which keeps the cost linear in the title length.
MAX_EDITS = 6

# Feature expressions over a pair's raw distance, its normalised titles `_x` and `_y`, and columns derived from them.
_FEATURE_EXPRS = {
    "plain_distance": "_plain",
    "folded_distance": "coalesce(distance, 1D)",
    **{
        f"at_most_{threshold}_edits": f"_edits BETWEEN 0 AND {threshold}"
        for threshold in (0, 1, 2, 4, MAX_EDITS)
    },
    "length_gap": "log1p(abs(length(_x) - length(_y)))",
    "shorter_length": "log1p(least(length(_x), length(_y)))",
    "other_number": "regexp_extract_all(_x, '[0-9]+', 0) <> regexp_extract_all(_y, '[0-9]+', 0)",
    "other_roman_numeral": "regexp_extract(_x, '_[ivx]+$', 0) <> regexp_extract(_y, '_[ivx]+$', 0)",
    "other_word_count": "size(_x_words) <> size(_y_words)",
    "words_only_added": (
        "(size(array_except(_x_words, _y_words)) = 0) <> (size(array_except(_y_words, _x_words)) = 0)"
    ),
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline ROC AUC on the holdout set; `None` unless it contains both classes."""

    model_auc: float | None
    baseline_auc: float | None


@dataclass(frozen=True)
class PairClassifier:
    """A trained logistic regression model: an intercept and one weight per feature, in log-odds."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, features_df: DataFrame) -> PairClassifier:
        """Fit the model on the rows from `add_pair_features` with a non-null `is_same` label.

        If either class is missing, return an intercept-only model that predicts the smoothed base rate.
        """
        num_positive, num_negative = _count_labels(features_df)
        if not (num_positive and num_negative):
            return cls(
                math.log((num_positive + 1) / (num_negative + 1)),
                dict.fromkeys(_FEATURE_EXPRS, 0.0),
            )
        training_df = features_df.filter("is_same IS NOT NULL").select(
            F.expr("double(is_same) AS label"),
            array_to_vector(F.expr("array(traits.*)")).alias("features"),
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.002, tol=1e-3
        ).fit(training_df)
        return cls(
            model.intercept,
            dict(
                zip(_FEATURE_EXPRS, model.coefficients.toArray().tolist(), strict=True)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PairClassifier:
        """Load a model written by `save`."""
        require_complete_output(spark, folder)
        return cls(**files.read_json(spark, f"{folder}/model.json"))

    def save(self, spark: SparkSession, folder: str, evaluation: Evaluation) -> None:
        """Write `model.json` and `evaluation.json` to a new folder."""
        with publishing(spark, folder) as staging_dir:
            files.write_json(spark, f"{staging_dir}/model.json", asdict(self))
            files.write_json(
                spark, f"{staging_dir}/evaluation.json", asdict(evaluation)
            )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the `probability` that both titles refer to the same entity to rows from `add_pair_features`."""
        weighted_sum = " + ".join(
            f"{weight!r}D * traits.{feature}"
            for feature, weight in self.weights.items()
        )
        return features_df.withColumn(
            "probability",
            F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {weighted_sum})))"),
        )

    def evaluate(self, features_df: DataFrame) -> Evaluation:
        """Compute ROC AUC for the model and a raw-distance baseline on labelled holdout pairs."""
        if not all(_count_labels(features_df)):
            return Evaluation(None, None)
        labelled_df = features_df.filter("is_same IS NOT NULL")
        scored_df = self.score(labelled_df).selectExpr(
            "double(is_same) AS label", "probability", "-distance AS baseline"
        )
        evaluators = (
            BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
            for score_col in ("probability", "baseline")
        )
        return Evaluation(*(evaluator.evaluate(scored_df) for evaluator in evaluators))


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add `distance` (1 if undefined) and the `traits` feature struct to title pairs (x, y, ...)."""
    passthrough_columns = [
        name
        for name in pairs.columns
        if name not in ("common", "union_size", "distance")
    ]
    normalised_df = with_distance(pairs.select(passthrough_columns), "x", "y").select(
        *passthrough_columns,
        F.expr("coalesce(distance, 1D)").alias("_plain"),
        *[folded(title_col).alias(f"_{title_col}") for title_col in "xy"],
    )
    tokens = [
        F.regexp_extract_all(title_col, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        for title_col in ("_x", "_y")
    ]
    feature_inputs_df = with_distance(normalised_df, "_x", "_y").withColumns(
        {
            "_edits": evaluate_once(F.levenshtein("_x", "_y", MAX_EDITS)),
            "_x_words": tokens[0],
            "_y_words": tokens[1],
        }
    )
    features = F.struct(
        *[F.expr(f"double({expr}) AS {name}") for name, expr in _FEATURE_EXPRS.items()]
    ).alias("traits")
    return feature_inputs_df.select(
        *passthrough_columns, F.col("_plain").alias("distance"), features
    )


def learn_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on an 80/20 split of the reviews, save the model and its holdout AUC, and score all reviews."""
    pairs = normalise_reviewed_pairs(read_table(spark, data_dir, "title_reviews"))
    is_holdout = F.col("review_id") % HOLDOUT_MODULUS == 0
    features_df = materialize(
        add_pair_features(pairs.withColumn("held_out", is_holdout)).drop("x", "y")
    )
    classifier = PairClassifier.train(features_df.filter("NOT held_out"))
    evaluation = classifier.evaluate(features_df.filter("held_out"))
    logger.info("pair classifier on held-out reviews: %s", evaluation)
    classifier.save(
        spark, output or new_scratch_path(spark, "pair-classifier"), evaluation
    )
    return classifier.score(features_df).select("review_id", "held_out", "probability")


def _count_labels(pairs: DataFrame) -> tuple[int, int]:
    return pairs.selectExpr("count_if(is_same)", "count_if(NOT is_same)").first()
