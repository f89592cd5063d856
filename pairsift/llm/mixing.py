"""Mix sources according to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling: the budget is split by weight, sources that would exceed
the epoch cap are clamped, and the excess is redistributed among the others until none exceeds it.
Each source is then repeated for a whole number of epochs plus one partial epoch, which takes its
documents in a seeded random order up to the cutoff closest to the target.

Every step is a Spark aggregation or join, so this scales to both very large and very many sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsift.llm.words import WORD_PATTERN
from pairsift.operators.joins import lookup_join
from pairsift.operators.ordering import with_positions
from pairsift.sources.scratch import materialize, materialize_with_metrics

# Bit shifts for radix selection, which resolves one more byte of the random draw per pass.
_BIN_SHIFTS = range(56, -1, -8)
_NAMED, _UNNAMED = "=", "~"


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. Sizes are in words, and the budget is `budget_share` times the corpus size.

    `weights` is either a mapping from source (None included) to weight, where unlisted sources get 0, or
    a sequence that is cycled over the sources in code point order, nulls last. If the caps make the
    budget unreachable, every source with a positive weight is repeated `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget_share, self.max_epochs) < 0:
            raise ValueError(
                f"a recipe needs weights, and nothing in it may be negative: {self}"
            )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, copies, source) for every row of (doc_id, text, source).

    `taken` is `copies * size`, and its sum per source is within half a document of `target`.
    Null sources are grouped as one source, and null text has size 0. A source with no words gets no copies.
    The sampling order depends only on the seed, id and text, so reruns are deterministic. Duplicate rows
    all count, get the same number of copies and act as one document in the bound above. Other columns
    are ignored. Empty input gives an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    allocations = lookup_join(
        doc_sizes, _build_sampling_plan(doc_sizes, config), "key"
    ).withColumn("copies", _num_copies())
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row as many times as `allocate_copies` assigns, numbering the copies from 1 in `epoch`.

    All input columns are preserved, except that an existing `epoch` column is replaced.
    """
    keyed_docs = docs.drop("epoch").select(
        F.struct("*").alias("document"), _source_sort_key(), _random_draw(config)
    )
    sampled_docs = lookup_join(
        keyed_docs,
        _build_sampling_plan(_compute_doc_sizes(docs, config), config),
        "key",
    ).filter(_num_copies() > 0)
    return sampled_docs.select(
        "document.*",
        F.explode(F.sequence(F.lit(1), _num_copies().cast("int"))).alias("epoch"),
    )


def _source_sort_key() -> Column:
    """Encode the source as a non-null string key that sorts in code point order, nulls last."""
    prefixed_source = F.concat(
        F.lit(_NAMED), F.collate(F.col("source").cast("string"), "UTF8_BINARY")
    )
    return F.coalesce(prefixed_source, F.lit(_UNNAMED)).alias("key")


def _random_draw(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1
    ).alias("draw")


def _num_copies() -> Column:
    return F.expr("epochs + if(draw <= last_draw, 1, 0)")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    return materialize(
        docs.select("doc_id", "source", _source_sort_key(), size, _random_draw(config))
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return (key, source_size, target, epochs, last_draw). Rows get `epochs` copies, plus one if `draw <= last_draw`."""
    source_sizes = materialize(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    cap = F.col("source_size") * float(config.max_epochs)
    sources = materialize(_with_weights(source_sizes, config).withColumn("cap", cap))
    words_per_weight = _solve_words_per_weight(sources, config.budget_share)
    target = F.when(
        F.col("weight") > 0, F.least(F.col("cap"), F.col("weight") * words_per_weight)
    ).otherwise(0.0)
    targets = sources.select("key", "source_size", target.alias("target"))
    targets = targets.withColumn(
        "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
    )
    remainders = targets.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    return targets.join(_find_draw_cutoffs(doc_sizes, remainders), "key", "left")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        keys = [
            _UNNAMED if source is None else _NAMED + source for source in config.weights
        ]
        weight_by_key = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in config.weights.values()])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_by_key, F.col("key")))
        )
    weight_index = F.pmod(F.col("position") - 1, F.lit(len(config.weights))).cast("int")
    weight = F.get(F.lit([float(weight) for weight in config.weights]), weight_index)
    return with_positions(sources, "key").withColumn("weight", weight)


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Return the words per unit of weight for unclamped sources. Each pass clamps more sources and raises the value."""
    words_per_weight, prev_num_clamped = 0.0, None
    while True:
        is_clamped = F.col("weight") * words_per_weight > F.col("cap")
        num_clamped, clamped_words, unclamped_weight, total_words = sources.agg(
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_clamped, F.col("weight"))),
            F.sum("source_size"),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget_share * total_words - clamped_words) / unclamped_weight,
        )
        prev_num_clamped = num_clamped


def _find_draw_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Return (key, last_draw), the cutoff at which each source's cumulative word count is closest to its `rest`.

    Uses radix selection. Each pass sums a source's words into 256 bins and keeps the bin where the running
    total crosses the remainder, until that bin holds a single draw. Only bin totals are sorted, never documents.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bin")
    ) - F.col("size")
    candidates = doc_sizes.filter("size > 0")
    for shift in _BIN_SHIFTS:
        binned = candidates.select(
            "key", F.shiftright("draw", shift).alias("bin"), "draw", "size"
        )
        bins = binned.groupBy("key", "bin").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
        bin_remainders = (
            bins.withColumn("before", preceding_size)
            .join(remainders, "key")
            .withColumn("rest", F.expr("rest - before"))
        )
        cutoff_bins, metrics = materialize_with_metrics(
            bin_remainders.filter("0 <= rest AND rest < size"),
            undecided=F.expr("count_if(least < greatest)"),
        )
        if not metrics["undecided"]:
            break
        remainders = cutoff_bins.select("key", "rest")
        candidates = materialize(
            lookup_join(
                binned, cutoff_bins.select("key", "bin"), ["key", "bin"], "left_semi"
            )
        )
    return cutoff_bins.selectExpr(
        "key", "if(size / 2 < rest, least, least - 1) AS last_draw"
    )
