"""Jaccard distance between two texts: 1 - |intersection| / |union| of their q-gram bags (multisets)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import evaluate_once
from pairsift.functions.grams import bag_size, count_common_ngrams
from pairsift.operators.gram_tokens import cache_sized_slices, intersection_sizes

# Keeps products of a bag size and the threshold's denominator within 64 bits.
_MAX_DENOMINATOR = 10**9


@dataclass(frozen=True)
class Nearness:
    """Similarity settings for matching texts: the q-gram length and the maximum distance (inclusive).

    The threshold is stored as a fraction and compared using integer arithmetic, so 17 shared q-grams
    out of 20 are within 0.15 even though `1 - 17 / 20` is slightly larger in floating point.
    """

    q: int = 2
    max_distance: Fraction | float | str = Fraction(3, 20)

    def __post_init__(self) -> None:
        threshold = Fraction(self.max_distance).limit_denominator(_MAX_DENOMINATOR)
        if self.q < 1:
            raise ValueError(f"the gram length must be at least 1, not {self.q}")
        if not 0 <= threshold < 1:
            raise ValueError(
                f"the distance threshold must be in [0, 1), not {self.max_distance}"
            )
        object.__setattr__(self, "max_distance", threshold)

    def accepts(self) -> Column:
        """Return a predicate for `with_distance` rows within the threshold, including 0; false if the distance is null."""
        numerator, denominator = self.max_distance.as_integer_ratio()
        return F.expr(
            f"common > 0 AND (union_size - common) * {denominator}L <= union_size * {numerator}L"
        )

    def allowed_differences(self, x_size: str, y_size: str) -> str:
        """Return SQL for the largest symmetric difference that bags of these sizes can have within the threshold."""
        numerator, denominator = self.max_distance.as_integer_ratio()
        return f"((bigint({x_size}) + {y_size}) * {numerator} div {2 * denominator - numerator})"


DEFAULT_SIMILARITY_CONFIG = Nearness()


def with_distance(
    pairs_df: DataFrame, x_col: str, y_col: str, q: int = DEFAULT_SIMILARITY_CONFIG.q
) -> DataFrame:
    """Add `common`, `union_size` and `distance` columns. The distance is null if either text has no q-grams."""
    intersection_size = evaluate_once(count_common_ngrams(x_col, y_col, q))
    return _with_union_and_distance(
        pairs_df.withColumn("common", intersection_size), x_col, y_col, q
    )


def with_distance_in_batches(pairs_df: DataFrame, q: int) -> DataFrame:
    """Like `with_distance` for non-null x and y, using an Arrow UDF. The overhead pays off for many or long texts."""

    @F.arrow_udf("int")
    def intersection_size_udf(x: pa.Array, y: pa.Array) -> pa.Array:
        counts = [
            intersection_sizes(x[row_slice].to_pylist(), y[row_slice].to_pylist(), q)
            for row_slice in cache_sized_slices(x)
        ]
        return pa.array(np.concatenate(counts))

    # Marked as non-deterministic only so that Catalyst does not copy the call into later filters.
    with_common_df = pairs_df.withColumn(
        "common",
        intersection_size_udf.asNondeterministic()(*map(F.make_valid_utf8, "xy")),
    )
    return _with_union_and_distance(with_common_df, "x", "y", q)


def with_distance_from_bags(pairs_df: DataFrame, q: int) -> DataFrame:
    """Like `with_distance` for rows (x, y, x_bag, y_bag), where each bag maps a q-gram to its count."""
    min_counts_sql = "map_values(map_zip_with(x_bag, y_bag, (gram, a, b) -> least(zeroifnull(a), zeroifnull(b))))"
    intersection_size = evaluate_once(
        F.expr(f"aggregate({min_counts_sql}, 0, (total, n) -> total + n)")
    )
    return _with_union_and_distance(
        pairs_df.select("x", "y", intersection_size.alias("common")), "x", "y", q
    )


def ceil_distance_percent() -> Column:
    """Return the distance of a `with_distance` row, rounded up to a whole percentage."""
    return F.expr("int((100L * (union_size - common) + union_size - 1) div union_size)")


def _with_union_and_distance(
    pairs_df: DataFrame, x_col: str, y_col: str, q: int
) -> DataFrame:
    x_size = bag_size(x_col, q)
    y_size = bag_size(y_col, q)
    intersection_size = F.col("common")
    union_size = x_size - intersection_size + y_size
    distance = F.when(
        F.least(x_size, y_size) > 0, (union_size - intersection_size) / union_size
    )
    return pairs_df.withColumns({"union_size": union_size, "distance": distance})
