"""Estimate join cardinality at a fraction of the cost of the join. Results do not depend on row order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.similarity import near_pairs
from pairsift.operators.sketches import build_distinct_sketches
from pairsift.operators.text_index import TextIndex
from pairsift.sources.scratch import materialize
from pairsift.sources.tables import create_small_df

# A left text with at least this many matches in the right sample is a hub (heavy hitter), which the left sample would likely miss.
HUB_MIN_SAMPLE_HITS = 20


@dataclass(frozen=True)
class AccuracyConfig:
    """Error bound for an estimate: `share` of the true value plus `slack`, which must cover `standard_errors` standard errors.

    Sampling starts with `first_texts` texts per side and grows until the bound holds.
    """

    share: float = 0.1
    slack: float = 5
    standard_errors: float = 3.5
    first_texts: int = 4000
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.share, self.slack, self.standard_errors, self.first_texts) <= 0:
            raise ValueError(f"all bounds must be positive: {self}")


DEFAULT_ACCURACY = AccuracyConfig()


def estimate_join_sizes(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return (left_table, right_table, join_rows) for the equi-join of each pair of named tables.

    Counts the rows per join key in a single scan and sums the products of the counts. Partial aggregation
    reduces a hot key to one row per task before the shuffle. Sizes are capped at the maximum BIGINT value.
    """
    table_names = list(tables)
    keys_df = union_all(
        table.select(F.col(key).alias("key"), F.lit(i).alias("source")).dropna()
        for i, table in enumerate(tables.values())
    )
    row_counts = [
        F.count_if(F.col("source") == i).cast("decimal(18, 0)").alias(f"rows_{i}")
        for i in range(len(table_names))
    ]
    join_sizes = [
        F.struct(
            F.lit(table_names[i]).alias("left_table"),
            F.lit(table_names[j]).alias("right_table"),
            F.expr(
                f"bigint(least(zeroifnull(sum(rows_{i} * rows_{j})), {2**63 - 1}))"
            ).alias("join_rows"),
        )
        for i, j in combinations(range(len(table_names)), 2)
    ]
    return (
        keys_df.groupBy("key")
        .agg(*row_counts)
        .agg(F.array(*join_sizes).alias("joins"))
        .select(F.inline("joins"))
    )


def estimate_key_overlaps(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return (left_table, right_table, left_ids, right_ids, shared_ids) for each pair of named tables.

    Builds one theta sketch per table in a single pass, accurate to about 0.4%. No keys are shuffled.
    """
    keys_df = union_all(
        table.select(key, F.lit(name).alias("source")) for name, table in tables.items()
    )
    sketches_by_source = F.map_from_entries(
        F.collect_list(F.struct("source", "sketch"))
    ).alias("sketches")
    sketches_df = build_distinct_sketches(keys_df, key, ["source"]).agg(
        sketches_by_source
    )
    table_pairs = [
        F.struct(F.lit(left).alias("left_table"), F.lit(right).alias("right_table"))
        for left, right in combinations(tables, 2)
    ]

    def estimate_distinct(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    left_sketch, right_sketch = (
        F.try_element_at("sketches", F.col(side))
        for side in ("left_table", "right_table")
    )
    return sketches_df.select("sketches", F.inline(F.array(*table_pairs))).select(
        "left_table",
        "right_table",
        estimate_distinct(left_sketch).alias("left_ids"),
        estimate_distinct(right_sketch).alias("right_ids"),
        F.least(
            *map(
                estimate_distinct,
                (
                    left_sketch,
                    right_sketch,
                    F.theta_intersection(left_sketch, right_sketch),
                ),
            )
        ).alias("shared_ids"),
    )


def estimate_near_pairs(
    x_index: TextIndex, y_index: TextIndex, accuracy: AccuracyConfig = DEFAULT_ACCURACY
) -> DataFrame:
    """Estimate the number of similar pairs with a distance above 0, and of distinct left texts among them.

    Returns one row (pairs, x_entries, pairs_error, x_share).

    Hash-based samples of each side are matched against the full other side. The estimate comes from the left
    sample, except for hubs, which are counted from the right sample (end-biased sampling: Estan and Naughton,
    ICDE 2006). The samples grow until the standard error, `pairs_error`, is small enough; `x_share` is the
    final fraction of left texts sampled. More matches therefore mean fewer comparisons. If there are too
    few matches to estimate from, all left texts are compared and the result is exact.
    """
    indexes = (x_index, y_index)
    previous_rates = [0.0, 0.0]
    match_count_dfs = []
    rates = [accuracy.first_texts / max(1, index.extent.texts) for index in indexes]
    while True:
        rates = rates if sum(rates) < 1 else [1.0, previous_rates[1]]
        match_count_dfs.append(
            materialize(
                _count_slice_matches(*indexes, previous_rates, rates, accuracy.seed)
            )
        )
        estimates = _extrapolate(union_all(match_count_dfs), *rates)
        growth_factor = (
            1 if rates[0] == 1 else _required_sample_growth(estimates, rates, accuracy)
        )
        if growth_factor <= 1:
            row = (
                round(estimates.pairs),
                round(estimates.x_entries),
                round(math.sqrt(estimates.variance), 1),
                rates[0],
            )
            schema = (
                "pairs BIGINT, x_entries BIGINT, pairs_error DOUBLE, x_share DOUBLE"
            )
            return create_small_df(x_index.texts.sparkSession, [row], schema)
        previous_rates, rates = rates, [rate * 1.25 * growth_factor for rate in rates]


def _count_slice_matches(
    x_index: TextIndex,
    y_index: TextIndex,
    previous_rates: Sequence[float],
    rates: Sequence[float],
    seed: int,
) -> DataFrame:
    """Count each left text's matches found from the new left sample slice (`partners`) and the new right one (`sightings`)."""

    def union_sides(x_block_index: TextIndex, y_block_index: TextIndex) -> DataFrame:
        tagged_df = x_block_index.texts.selectExpr("true AS of_x", "text").union(
            y_block_index.texts.selectExpr("false", "text")
        )
        return tagged_df if rates[1] > previous_rates[1] else tagged_df.filter("of_x")

    sample_df = union_sides(
        x_index.sample(rates[0], 2 * seed - 1, previous_rates[0]),
        y_index.sample(rates[1], 2 * seed, previous_rates[1]),
    )
    full_index = replace(
        x_index.under(x_index.scheme),
        texts=union_sides(y_index, x_index),
        extent=x_index.extent.plus(y_index.extent),
        block=("of_x",),
    )
    matches_df = near_pairs(
        TextIndex.of(sample_df, "text", full_index.scheme, full_index.block), full_index
    ).filter("distance > 0")
    return matches_df.groupBy(F.expr("if(of_x, x, y) AS text")).agg(
        F.expr("count_if(of_x) AS partners"), F.expr("count_if(NOT of_x) AS sightings")
    )


def _extrapolate(match_counts_df: DataFrame, x_rate: float, y_rate: float) -> Row:
    """Scale sample counts up to estimates. The pair count's `variance` is the larger of the two samples' estimates."""
    counts_per_text_df = match_counts_df.groupBy("text").agg(
        *(F.sum(name).cast("double").alias(name) for name in ("partners", "sightings"))
    )
    x_sample_hits = F.col("partners")
    y_sample_hits = F.col("sightings")
    is_hub = (y_sample_hits >= HUB_MIN_SAMPLE_HITS) & F.lit(x_rate < 1)
    x_weight, y_weight = 1 / x_rate, 1 / (y_rate or 1)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    y_sum_of_squares = (
        sum_if(~is_hub, y_sample_hits * (y_sample_hits - 1)) * y_weight**2
        + sum_if(~is_hub, y_sample_hits) * y_weight
    )
    sum_of_squares = F.greatest(
        sum_if(~is_hub, x_sample_hits * x_sample_hits) * x_weight, y_sum_of_squares
    )
    hub_pairs = sum_if(is_hub, y_sample_hits) * y_weight
    return counts_per_text_df.agg(
        (hub_pairs + sum_if(~is_hub, x_sample_hits) * x_weight).alias("pairs"),
        (
            sum_if(is_hub, F.lit(1)) + sum_if(~is_hub, F.sign(x_sample_hits)) * x_weight
        ).alias("x_entries"),
        (hub_pairs * (y_weight - 1) + sum_of_squares * (x_weight - 1)).alias(
            "variance"
        ),
    ).first()


def _required_sample_growth(
    estimates: Row, rates: Sequence[float], accuracy: AccuracyConfig
) -> float:
    """Return the factor by which the samples must grow to cover both the observed variance and any missed matches."""
    x_rate = rates[0]
    z_score = accuracy.standard_errors

    def allowed_error(estimate: float) -> float:
        return (accuracy.share * estimate + accuracy.slack) / (1 + accuracy.share)

    def growth_for_variance(variance: float, estimate: float) -> float:
        variance_ratio = variance * (z_score / allowed_error(estimate)) ** 2
        return variance_ratio / (1 - x_rate + x_rate * variance_ratio)

    # Pair count of the largest clique of matching texts that both samples miss with the bound's failure probability.
    unseen_pairs = (z_score**2 / 2) ** 2 / (4 * math.prod(rates))
    return max(
        growth_for_variance(estimates.variance, estimates.pairs),
        growth_for_variance(
            estimates.x_entries * (1 / x_rate - 1), estimates.x_entries
        ),
        math.sqrt(unseen_pairs / allowed_error(estimates.pairs)),
        z_score**2 / 2 / x_rate / allowed_error(estimates.x_entries),
    )
