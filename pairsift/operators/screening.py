"""Pre-filter rows that have no matching join key, so the join does not have to shuffle them.

Filters are always built from the tables being joined, and the join compares the keys again.
An undersized filter therefore only increases the shuffle size and never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import Condition, to_condition
from pairsift.operators.joins import filtered_join
from pairsift.operators.prime_filter import (
    LARGE_PRIMES,
    MEDIUM_PRIMES,
    TINY_PRIMES,
    FilterSet,
    PrimeFilter,
    Primes,
    filter_size,
)
from pairsift.operators.sized_filter import SizedFilter
from pairsift.operators.skew import chunked_join
from pairsift.sources.scratch import materialize_with_metrics, new_scratch_path

ScreeningMode = Literal["one_way", "mutual", "qualified"]
DEFAULT_PRIMES: dict[ScreeningMode, Primes] = {
    "one_way": TINY_PRIMES,
    "mutual": MEDIUM_PRIMES,
    "qualified": LARGE_PRIMES,
}


@dataclass(frozen=True)
class Screening:
    """Configures which join sides are pre-filtered with fixed-size filters, and which primes those use.

    - `one_way`: filter the left side by the right side's keys
    - `mutual`: filter each side by the other side's keys
    - `qualified`: filter each side by the keys of the other side's rows that satisfy that side's condition

    `primes` defaults to the mode's entry in `DEFAULT_PRIMES`.
    """

    mode: ScreeningMode
    primes: Primes | None = None

    def __post_init__(self) -> None:
        if self.mode not in DEFAULT_PRIMES:
            raise ValueError(
                f"the screening mode must be one of {list(DEFAULT_PRIMES)}, not {self.mode!r}"
            )
        primes = (
            DEFAULT_PRIMES[self.mode] if self.primes is None else tuple(self.primes)
        )
        filter_size(primes)
        object.__setattr__(self, "primes", primes)

    def apply(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        left_where: Condition = None,
        right_where: Condition = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return both sides after pre-filtering. Within a side, rows with the same key are all kept or all dropped."""

        def select_filter_keys(
            df: DataFrame, side: str, condition: Condition
        ) -> DataFrame:
            source_df = (
                df.filter(to_condition(condition)) if self.mode == "qualified" else df
            )
            return source_df.select(F.lit(side).alias("_side"), key)

        keys_df = select_filter_keys(right, "right", right_where)
        if self.mode != "one_way":
            keys_df = keys_df.union(select_filter_keys(left, "left", left_where))
        filters_path = new_scratch_path(left.sparkSession, "filters")
        filters = FilterSet.build(keys_df, key, [self.primes], filters_path, ["_side"])
        size = max(self.primes)
        if self.mode != "one_way":
            right = filters.get(size, _side="left").screen(right, key)
        return filters.get(size, _side="right").screen(left, key), right


def screened_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_where: Condition = None,
    right_where: Condition = None,
    *,
    screening: Screening | None = None,
) -> DataFrame:
    """Return the same rows as `filtered_join`, optimized for a large left side with few matching rows.

    By default the left side is pre-filtered with a filter sized for the right side's qualifying keys.
    It takes a few bytes per key, so it can be broadcast even when the table itself is far too large.
    """
    if screening is not None:
        left, right = screening.apply(left, right, key, left_where, right_where)
        return filtered_join(left, right, key, left_where, right_where)
    left = left.filter(to_condition(left_where))
    right = right.filter(to_condition(right_where))
    keys_of_common_type = left.select(key).limit(0).union(right.select(key))
    right_filter = SizedFilter.build(
        keys_of_common_type, key, new_scratch_path(right.sparkSession, "filter")
    )
    return chunked_join(right_filter.screen(left, key), right, key, like=left)


def screen_until_stable(
    left: DataFrame, right: DataFrame, key: str, primes: Primes
) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Filter each side's distinct keys by the other's, rebuilding both filters until no more keys are removed.

    Fewer keys make the filters sparser, which in turn lowers the false positive rate. Returns the remaining
    left and right keys, and their counts at the start and after each iteration that removed any.
    """
    left = left.select(key).dropna().distinct()
    right = right.select(key).dropna().distinct()
    count_history: list[tuple[int, int]] = []
    while True:
        keys_df = left.withColumn("_left", F.lit(True)).union(
            right.withColumn("_left", F.lit(False))
        )
        materialized_df, metrics = materialize_with_metrics(
            keys_df, left=F.count_if("_left")
        )
        left = materialized_df.filter("_left").select(key)
        right = materialized_df.filter("NOT _left").select(key)
        key_counts = metrics["left"], metrics["rows"] - metrics["left"]
        if count_history and key_counts == count_history[-1]:
            return left, right, count_history
        count_history.append(key_counts)
        left_filter = PrimeFilter.of(left, key, primes)
        right_filter = PrimeFilter.of(right, key, primes)
        left = right_filter.screen(left, key)
        right = left_filter.screen(right, key)
