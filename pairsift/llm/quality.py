"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, COLT 1998).

There is one logistic model per view (see `quality_views`). In each round both models score all unlabelled
documents, pass their most confident predictions to each other as pseudo-labels, and are refitted.
Held-out labels are then used to calibrate the two views and combine them into a single score.

The texts are read once; all later passes run over the compact extracted features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsift.llm.labels import get_consistent_labels
from pairsift.llm.logistic import LogisticModel, sigmoid
from pairsift.llm.quality_views import (
    CONTENT_BUCKETS,
    VIEWS,
    extract_features,
    build_feature_matrix,
)
from pairsift.operators.skew import chunked_join
from pairsift.sources.scratch import materialize

_VIEW_PENALTIES = {"content": 30.0, "metadata": 3.0}
_SCORE_SCHEMA = (
    "doc_id BIGINT, content_score DOUBLE, metadata_score DOUBLE, score DOUBLE"
)
_CANDIDATE_SCHEMA = "key BIGINT, pupil STRING, label INT, certainty DOUBLE"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters. At most `sample_rows` labelled documents are used.

    In each of the `exchanges` rounds, a view pseudo-labels at most `pseudo_labels` documents, stratified by
    the class ratio. Each needs a predicted probability of at least `confidence` and gets the sample weight
    `pseudo_weight` relative to a manual label. Documents are deduplicated so that copies cannot fill the quota.

    The content view hashes words and trigrams into `content_buckets` buckets each. Increase it for a large
    vocabulary; fitting time grows quadratically with it.
    """

    sample_rows: int = 16_000
    exchanges: int = 3
    pseudo_labels: int = 1000
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    seed: int = 0
    content_buckets: int = CONTENT_BUCKETS

    def __post_init__(self) -> None:
        counts = self.sample_rows, self.pseudo_labels, self.content_buckets
        if not 0.5 < self.confidence < 1 or min(counts) < 1 or self.exchanges < 0:
            raise ValueError(
                f"the confidence must be between 0.5 and 1 and the counts positive: {self}"
            )


DEFAULT_CO_TRAINING_CONFIG = CoTrainingConfig()


class ViewModel(NamedTuple):
    """A logistic model for a single feature view."""

    view: str
    buckets: int
    model: LogisticModel

    @classmethod
    def fit(
        cls,
        view: str,
        labelled: pa.Table,
        pseudo_labelled: pa.Table,
        config: CoTrainingConfig,
    ) -> ViewModel:
        """Fit on standardised features, and fold the standardisation into the weights."""
        rows = pa.concat_tables(
            [
                labelled,
                pseudo_labelled.select(labelled.column_names).cast(labelled.schema),
            ]
        )
        buckets = config.content_buckets
        matrix = build_feature_matrix(rows, view, buckets)
        if not len(matrix):
            return cls(view, buckets, LogisticModel(np.zeros(matrix.shape[1])))
        mean = matrix.mean(axis=0)
        std = matrix.std(axis=0) + np.float32(0.01)
        matrix -= mean
        matrix /= std
        sample_weights = np.where(
            np.arange(len(rows)) < len(labelled), 1.0, config.pseudo_weight
        )
        weights, bias = LogisticModel.fit(
            matrix,
            rows["label"].to_numpy(),
            sample_weights,
            penalty=_VIEW_PENALTIES[view],
        )
        return cls(
            view,
            buckets,
            LogisticModel(weights / std, float(bias - weights / std @ mean)),
        )

    def margins(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the log odds of good quality for each feature row."""
        return self.model.margins(
            build_feature_matrix(rows, self.view, self.buckets).astype(np.float64)
        )

    def calibrated(self, rows: pa.Table) -> ViewModel:
        """Return a copy of the model calibrated by Platt scaling on held-out labelled rows."""
        margins = self.margins(rows)[:, None]
        labels = rows["label"].to_numpy()
        (slope,), intercept = LogisticModel.fit(
            margins, labels, penalty=10.0, prior=LogisticModel(np.ones(1))
        )
        return self._replace(
            model=LogisticModel(
                slope * self.model.weights, slope * self.model.bias + intercept
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """The calibrated view models, the model that combines their log odds, and the pseudo-label count per view."""

    views: tuple[ViewModel, ...]
    combination: LogisticModel
    received: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, with the same output schema as `score_quality`."""
        return self.score_described(extract_features(docs, self.views[0].buckets))

    def score_described(self, features: DataFrame) -> DataFrame:
        """Score feature rows produced by `extract_features`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                margins = np.column_stack([view.margins(rows) for view in self.views])
                scores = {
                    f"{name}_score": sigmoid(view_margins)
                    for name, view_margins in zip(VIEWS, margins.T)
                }
                combined = sigmoid(self.combination.margins(margins))
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].cast(pa.int64()),
                        **scores,
                        "score": combined,
                    }
                )

        return features.mapInArrow(score_batches, _SCORE_SCHEMA)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = DEFAULT_CO_TRAINING_CONFIG,
) -> tuple[DataFrame, QualityModel]:
    """Train the classifier and return (doc_id, content_score, metadata_score, score) for every row, plus the model.

    Scores are probabilities of label 1. `docs` has (doc_id, text, source, lang) and `labels` has
    (doc_id, quality); other columns are ignored, as are null and conflicting labels. Texts are not
    truncated, and a null text is treated as empty. A null source or language is its own category, and a
    row with a null id is unlabelled. Duplicate rows are all kept and get the same score. With no labels
    every score is 0.5, and with no documents the result is empty.
    """
    labels = get_consistent_labels(labels, "quality", config.seed)
    features = extract_features(docs, config.content_buckets)
    # `draw` is null for unlabelled rows, so unlabelled duplicates hash to the same key.
    key = F.xxhash64("draw", *features.drop("doc_id").columns)
    features = materialize(
        chunked_join(features, labels, "doc_id", "left", like=docs).withColumn(
            "key", key
        )
    )
    sample = (
        features.filter("label IS NOT NULL")
        .orderBy("draw", "key")
        .limit(config.sample_rows)
        .select("key")
    )
    sample = (
        features.join(F.broadcast(sample), "key", "left_semi")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    holdout = sample.filter(sample["calibrates"])
    labelled = sample.filter(pc.invert(sample["calibrates"]))

    pseudo_labelled = dict.fromkeys(VIEWS, labelled[:0])
    views = [
        ViewModel.fit(name, labelled, pseudo_labelled[name], config) for name in VIEWS
    ]
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
    for _ in range(config.exchanges):
        selected = _select_most_confident(
            features.filter("label IS NULL"),
            views,
            pseudo_labelled,
            positive_rate,
            config,
        )
        if not len(selected):
            break
        for name in VIEWS:
            new_rows = selected.filter(pc.equal(selected["pupil"], name)).select(
                labelled.column_names
            )
            pseudo_labelled[name] = pa.concat_tables(
                [pseudo_labelled[name], new_rows.cast(labelled.schema)]
            )
        views = [
            ViewModel.fit(name, labelled, pseudo_labelled[name], config)
            for name in VIEWS
        ]

    views = tuple(view.calibrated(holdout) for view in views)
    margins = np.column_stack([view.margins(holdout) for view in views])
    combination = LogisticModel.fit(
        margins,
        holdout["label"].to_numpy(),
        penalty=10.0,
        prior=LogisticModel(np.full(2, 0.5)),
    )
    model = QualityModel(
        views, combination, {name: len(rows) for name, rows in pseudo_labelled.items()}
    )
    return model.score_described(features), model


def _select_most_confident(
    unlabelled: DataFrame,
    views: list[ViewModel],
    pseudo_labelled: dict[str, pa.Table],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Return each view's most confident rows, with the predicted `label` and the other view's name in `pupil`."""
    seen_keys = {name: rows["key"].to_numpy() for name, rows in pseudo_labelled.items()}

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = rows["key"].to_numpy()
            for source_model, target_view in zip(views, reversed(VIEWS)):
                margins = source_model.margins(rows)
                is_candidate = (
                    sigmoid(np.abs(margins)) >= config.confidence
                ) & ~np.isin(keys, seen_keys[target_view])
                margins = margins[is_candidate]
                predictions = {
                    "label": (margins > 0).astype(np.int32),
                    "certainty": np.abs(margins).round(6),
                }
                yield pa.record_batch(
                    {
                        "key": keys[is_candidate],
                        "pupil": pa.repeat(target_view, len(margins)),
                        **predictions,
                    }
                )

    candidates = unlabelled.mapInArrow(generate_candidates, _CANDIDATE_SCHEMA)
    candidates = materialize(
        candidates.groupBy("key", "pupil", "label").agg(
            F.max("certainty").alias("certainty")
        )
    )
    selected = F.broadcast(
        _apply_label_quota(candidates, positive_rate, config.pseudo_labels)
    )
    return (
        unlabelled.drop("label")
        .join(selected, "key")
        .dropDuplicates(["key", "pupil"])
        .toArrow()
        .sort_by("key")
    )


def _apply_label_quota(
    candidates: DataFrame, positive_rate: float, max_per_view: int
) -> DataFrame:
    """Return (key, pupil, label) for at most `max_per_view` top candidates per view, stratified by `positive_rate`.

    Candidates are first counted per confidence bin, and only the bins needed to fill the quota are ranked.
    """
    quota = max_per_view * F.when(F.col("label") == 1, float(positive_rate)).otherwise(
        float(1 - positive_rate)
    )
    window = Window.partitionBy("pupil", "label")
    binned = candidates.withColumn("level", F.floor(F.log("certainty") * 100))
    bin_counts = binned.groupBy("pupil", "label", "level").count()
    bin_counts = bin_counts.withColumn(
        "surer", F.sum("count").over(window.orderBy(F.desc("level"))) - F.col("count")
    )
    top_bins = F.broadcast(bin_counts.filter(F.col("surer") < quota))
    shortlist = binned.join(top_bins, ["pupil", "label", "level"], "left_semi")
    ranked = shortlist.withColumn(
        "place", F.row_number().over(window.orderBy(F.desc("certainty"), "key"))
    )
    # If the last bin is large, the constant limit lets each task prune its rows before the shuffle.
    return ranked.filter(
        (F.col("place") <= max_per_view) & (F.col("place") <= quota)
    ).select("key", "pupil", "label")
