"""Toxicity scoring with a convolutional network, and filtering with per-language thresholds.

The network is trained on a bounded sample of the labelled documents, with text as its only input.
The remaining labelled documents are used to calibrate its scores and to select the threshold that
minimizes misclassification cost for each language. Scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsift.llm.batches import (
    configure_arrow_batch_size,
    apply_text_udf,
    release_freed_memory,
    iter_text_slices,
    sanitise_utf8_text,
)
from pairsift.llm.labels import get_consistent_labels
from pairsift.llm.logistic import LogisticModel
from pairsift.llm.text_cnn import CnnConfig, HashedTexts, TextCnn
from pairsift.operators.joins import lookup_join
from pairsift.operators.sized_filter import SizedFilter
from pairsift.sources.publish import publishing, require_complete_output
from pairsift.sources.scratch import materialize, new_scratch_path
from pairsift.sources.tables import create_small_df

# L1 penalty on a threshold's distance from the default, so languages with few labels stay close to it.
_THRESHOLD_INERTIA = 5
_MARGIN_BIN_EXPR = "round(least(greatest(margin, -40), 40), 1)"
_WEIGHTS_SCHEMA = "network BINARY, slope DOUBLE, shift DOUBLE, default_threshold DOUBLE"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The network is fitted on at most `sample_rows` full texts, totalling at most `sample_bytes`.

    A false positive costs `threshold` and a false negative costs `1 - threshold`, which makes it the
    optimal threshold for calibrated scores. It is also the default for languages without labels.
    """

    sample_rows: int = 16_000
    sample_bytes: int = 40 * 2**20
    threshold: float = 0.3
    shape: CnnConfig = CnnConfig()

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or min(self.sample_rows, self.sample_bytes) < 1:
            raise ValueError(
                f"the threshold must be between 0 and 1 and the sample's bounds positive: {self}"
            )


DEFAULT_TRAINING_CONFIG = ToxicityTrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, the Platt scaling of its log odds, and a (language, threshold) lookup table."""

    network: TextCnn
    scaling: LogisticModel
    thresholds: DataFrame
    default_threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> ToxicityModel:
        """Train on the documents (doc_id, text, lang) that have a label (doc_id, toxic).

        Null and conflicting labels are ignored. If several texts share an id, the lexicographically
        greatest is used for training. With no labels, every text gets nearly the same low score.
        """
        configure_arrow_batch_size(docs.sparkSession)
        labels = materialize(get_consistent_labels(labels, "toxic", config.shape.seed))
        docs = _prefilter_labelled(docs.select("doc_id", "text", "lang"), labels)
        train_labels = F.broadcast(
            materialize(_sample_labelled_docs(docs, labels, config))
        )
        network = _train(
            docs.select("doc_id", sanitise_utf8_text()).join(train_labels, "doc_id"),
            config.shape,
        )

        holdout_labels = labels.join(train_labels, "doc_id", "left_anti").select(
            "doc_id", "label"
        )
        holdout_df = lookup_join(
            docs.select("doc_id", "text", _language_join_key()),
            holdout_labels,
            "doc_id",
        )
        holdout_df = holdout_df.withColumn(
            "margin", _predict_margin(network)
        ).withColumn("margin", F.expr(_MARGIN_BIN_EXPR))
        histogram = materialize(
            holdout_df.groupBy("language", "margin", "label").count()
        )
        scaling = _fit_platt_scaling(histogram)
        thresholds = _tune_thresholds(
            histogram.withColumn(
                "score", _calibrated_probability(F.col("margin"), scaling)
            ),
            config.threshold,
        )
        return cls(network, scaling, thresholds, config.threshold)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        require_complete_output(spark, path)
        weights_row = spark.read.parquet(f"{path}/weights").first()
        network = TextCnn.from_bytes(weights_row.network)
        scaling = LogisticModel(np.array([weights_row.slope]), weights_row.shift)
        return cls(
            network,
            scaling,
            spark.read.parquet(f"{path}/thresholds"),
            weights_row.default_threshold,
        )

    def save(self, path: str) -> None:
        """Publish the model to a new directory, so later crawls can be scored consistently without retraining."""
        spark = self.thresholds.sparkSession
        scaling_params = float(self.scaling.weights[0]), float(self.scaling.bias)
        weights_df = create_small_df(
            spark,
            [(self.network.to_bytes(), *scaling_params, self.default_threshold)],
            _WEIGHTS_SCHEMA,
        )
        with publishing(spark, path) as staging_path:
            weights_df.write.parquet(f"{staging_path}/weights")
            self.thresholds.write.parquet(f"{staging_path}/thresholds")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return every row of (text, lang, ...) with a `score` from 0 to 1, its `threshold`, and a `rejected` flag.

        These overwrite input columns of the same names; others pass through. The score depends only on
        the full text, so duplicate rows score the same. A null text is treated as empty, a null language
        as a separate language, and a score equal to the threshold is rejected. Empty input produces empty output.
        """
        scored_df = self._judged(docs.drop("score", "threshold", "rejected"))
        return scored_df.selectExpr(
            "document.*", "score", "threshold", "score >= threshold AS rejected"
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `score` does not reject, with all their input columns."""
        return self._judged(docs).filter("score < threshold").select("document.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)
        nested_df = docs.select(F.struct("*").alias("document"), _language_join_key())
        return (
            lookup_join(nested_df, self.thresholds, "language", "left")
            .select("*", "document.text")
            .select(
                "document",
                _calibrated_probability(
                    _predict_margin(self.network), self.scaling
                ).alias("score"),
                F.coalesce("threshold", F.lit(self.default_threshold)).alias(
                    "threshold"
                ),
            )
        )


def _language_join_key() -> Column:
    """Return the language as a null-safe join key."""
    return F.array(F.col("lang").cast("string")).alias("language")


def _predict_margin(network: TextCnn) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(network.margins(HashedTexts.of(texts))), "double"
    )


def _calibrated_probability(margin: Column, scaling: LogisticModel) -> Column:
    return 1 / (1 + F.exp(-(margin * float(scaling.weights[0]) + scaling.bias)))


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out nearly all unlabelled documents before the joins. Scales well beyond the broadcast limit for labels."""
    id_filter = SizedFilter.build(
        labels, "doc_id", new_scratch_path(docs.sparkSession, "labelled-ids")
    )
    return id_filter.screen(docs, "doc_id") if id_filter.fits() else docs


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Return (doc_id, label) for a random sample of labelled documents, within the row and byte limits."""
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(F.zeroifnull(F.octet_length("text"))).alias("bytes")
    )
    eligible_df = labels.filter("NOT calibrates").join(
        doc_sizes.filter(F.col("bytes") <= config.sample_bytes), "doc_id"
    )
    candidates_df = eligible_df.orderBy("draw").limit(config.sample_rows)
    flagged_df = candidates_df.withColumn(
        "fits", F.sum("bytes").over(Window.orderBy("draw")) <= config.sample_bytes
    )
    return flagged_df.filter("fits").select("doc_id", "label")


def _train(sample_df: DataFrame, config: CnnConfig) -> TextCnn:
    """Train in a single executor task, so that only the weights are collected to the driver."""

    def fit_network(batches: Iterable[pa.RecordBatch]) -> TextCnn:
        chunks = (
            (HashedTexts.of(batch["text"]), np.array(batch["label"].to_pylist()))
            for batch in iter_text_slices(batches)
        )
        return TextCnn.fit(chunks, config)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"network": [fit_network(batches).to_bytes()]})
        release_freed_memory()

    train_df = sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    model_rows = (
        train_df.repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"))
        .mapInArrow(train_partition, "network BINARY")
        .collect()
    )
    return TextCnn.from_bytes(model_rows[0].network) if model_rows else fit_network([])


def _fit_platt_scaling(histogram: DataFrame) -> LogisticModel:
    """Fit Platt scaling across all languages, regularized to stay near the identity when there are few labels."""
    bins = histogram.groupBy("margin", "label").sum("count").toArrow()
    bins = bins.sort_by([("margin", "ascending"), ("label", "ascending")])
    margins, labels, counts = (column.to_numpy() for column in bins.columns)
    return LogisticModel.fit(
        margins[:, None], labels, counts, penalty=25.0, prior=LogisticModel(np.ones(1))
    )


def _tune_thresholds(histogram: DataFrame, default_threshold: float) -> DataFrame:
    candidates = F.explode(
        F.lit(
            sorted({default_threshold, *(percent / 100 for percent in range(1, 100))})
        )
    )
    false_positive_cost = F.when(
        F.col("score") >= F.col("threshold"), (1 - F.col("label")) * default_threshold
    )
    error_cost = F.sum(
        F.col("count")
        * false_positive_cost.otherwise(F.col("label") * (1 - default_threshold))
    )
    cost = F.round(
        error_cost + _THRESHOLD_INERTIA * F.abs(F.col("threshold") - default_threshold),
        6,
    ).alias("cost")
    costs_df = (
        histogram.withColumn("threshold", candidates)
        .groupBy("language", "threshold")
        .agg(cost)
    )
    return costs_df.groupBy("language").agg(
        F.expr("min_by(threshold, struct(cost, threshold)) AS threshold")
    )
