"""Time-varying values: as-of joins and the validity periods of a condition.

A window partitioned only by key would send all events of a heavy key to one task, so heavy keys are
split into time slices. Each slice is aggregated to one row, a small window over those rows carries
state forward from earlier slices, and the event-level windows are partitioned by key and slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pairsift.functions.columns import Condition, ColumnNames, to_name_list, is_true
from pairsift.operators.skew import ChunkPlan, chunked_join, sample_rows
from pairsift.session import get_shuffle_partitions
from pairsift.sources.scratch import materialize

SLICES_PER_PARTITION = 2

# Order-preserving numeric conversions, independent of the session time zone. Other types are cast directly.
_NUMERIC_TIME_EXPRS = {
    "timestamp_ntz": "cast(since - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6))",
    "date": "unix_date(since)",
}


@dataclass(frozen=True)
class Timeline:
    """Change events (*key, since, _rank, *values). A value is valid for its key until a later event overwrites it."""

    events: DataFrame
    key: tuple[str, ...]
    values: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: ColumnNames,
        time_col: str,
        rank: str | None = None,
        **values: Column,
    ) -> Timeline:
        """Build a timeline in which each row is an event that sets the named values.

        A null value leaves the previous value unchanged, so wrap nullable values in a struct.
        Null timestamps sort first. Timestamp ties are resolved by the highest integer `rank`; events
        that also tie on rank must be exact duplicates. Rows with a null key are dropped.
        """
        key_cols = tuple(to_name_list(key))
        rank_expr = F.coalesce(
            F.col(rank) if rank else F.lit(None), F.lit(-(2**63))
        ).alias("_rank")
        value_exprs = (value.alias(name) for name, value in values.items())
        events = rows.dropna(subset=key_cols).select(
            *key_cols, F.col(time_col).alias("since"), rank_expr, *value_exprs
        )
        return cls(events, key_cols, tuple(values))

    def join(self, other: Timeline) -> Timeline:
        """As-of join two timelines, so that each key has the values of both at any point in time."""
        if other.key != self.key or set(self.values) & set(other.values):
            raise ValueError(
                "joined timelines need the same key and differently named values"
            )
        events = self.events.unionByName(other.events, allowMissingColumns=True)
        return Timeline(events, self.key, self.values + other.values)

    def states(self) -> DataFrame:
        """Return (*key, since, *values) for each key and event time. Values not yet set are null."""
        return self._steps(TimeSlices.of(self.events, self.key)).select(
            *self.key, "since", *self.values
        )

    def as_of(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Join each row to the values of its key as of `time_col`, including events at exactly that time."""
        states = self.join(Timeline.of(rows, self.key, time_col)).states()
        # Wrap timestamps in arrays to make the join null-safe.
        states = states.select(
            *self.key, F.array("since").alias("_moment"), *self.values
        )
        joined = chunked_join(
            rows.withColumn("_moment", F.array(time_col)),
            states,
            [*self.key, "_moment"],
            "left",
        )
        return joined.select(*rows.columns, *self.values)

    def from_cuts(self, cutoffs: DataFrame) -> Timeline:
        """Keep the keys in `cutoffs` (*key, cut) and compact each key's earlier events into one with a null timestamp.

        Values from the cutoff onward are unchanged. Events before the cutoff are aggregated map-side.
        """
        joined = chunked_join(
            self.events, cutoffs.select(*self.key, F.col("cut").alias("_cut")), self.key
        )
        is_past = precedes("since", "_cut")
        order = F.struct("since", "_rank")
        latest_exprs = (_last_non_null(name, order).alias(name) for name in self.values)
        compacted = (
            joined.filter(is_past)
            .groupBy(*self.key)
            .agg(F.max("_rank").alias("_rank"), *latest_exprs)
        )
        return replace(
            self,
            events=joined.filter(~is_past)
            .drop("_cut")
            .unionByName(compacted, allowMissingColumns=True),
        )

    def periods(self, condition: Condition) -> DataFrame:
        """Return (*key, period, valid_from, valid_to) for each maximal interval in which the condition is true.

        Periods are numbered from 1 per key. `valid_from` is inclusive, `valid_to` is exclusive, and null
        means unbounded. Events with the same timestamp are applied together, so no period is empty.
        """
        slices = TimeSlices.of(self.events, self.key)
        base_cols = [*self.key, "_slice", "since"]
        evaluated = self._steps(slices).select(
            *base_cols, is_true(condition).alias("_holds"), "_before.*"
        )
        transitions = evaluated.filter(
            F.col("_holds") != is_true(condition)
        ).selectExpr(*base_cols, "int(_holds) AS starts")
        transitions = slices.with_earlier(
            materialize(transitions) if slices.cuts else transitions,
            ["starts"],
            F.sum,
            F.sum,
        )
        period = F.sum("starts").over(slices.window) + F.zeroifnull("_earlier.starts")
        return (
            transitions.withColumn("period", period.cast("int"))
            .groupBy(*self.key, "period")
            .agg(
                F.expr("max(since) FILTER (WHERE starts = 1) AS valid_from"),
                F.expr("max(since) FILTER (WHERE starts = 0) AS valid_to"),
            )
        )

    def _steps(self, slices: TimeSlices) -> DataFrame:
        """Return one row per key and timestamp, with forward-filled values and the previous values in `_before`."""
        latest_exprs = (
            _last_non_null(name, F.col("_rank")).alias(name) for name in self.values
        )
        per_timestamp = slices.with_earlier(
            slices.assign(self.events.groupBy(*self.key, "since").agg(*latest_exprs)),
            self.values,
            lambda name: _last_non_null(name, F.struct("since")),
            lambda name: F.last(name, ignorenulls=True),
        )
        window = slices.window.rowsBetween(Window.unboundedPreceding, -1)
        previous = (
            F.coalesce(F.last(name, True).over(window), f"_earlier.{name}").alias(name)
            for name in self.values
        )
        current = {name: F.coalesce(name, f"_before.{name}") for name in self.values}
        return per_timestamp.withColumn("_before", F.struct(*previous)).withColumns(
            current
        )


@dataclass(frozen=True)
class TimeSlices:
    """Time boundaries for range-partitioning heavy keys. They are sampled and never affect results."""

    plan: ChunkPlan
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(cls, events: DataFrame, key: ColumnNames) -> TimeSlices:
        """Detect heavy keys in `events` (*key, since) and use quantiles of their timestamps as boundaries."""
        sample = sample_rows(events.select(*to_name_list(key), "since"))
        slices = cls(ChunkPlan.from_samples(key, sample))
        if not slices.plan.chunks:
            return slices
        total_chunks = sum(chunks for chunks, _ in slices.plan.chunks.values())
        num_slices = min(
            total_chunks,
            SLICES_PER_PARTITION * get_shuffle_partitions(events.sparkSession),
        )
        times = sample.filter(slices.plan.is_heavy()).select(
            _time_as_double(events).alias("time")
        )
        quantiles = times.approxQuantile(
            "time", [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
        )
        return replace(
            slices, cuts=tuple(sorted(set(filter(math.isfinite, quantiles))))
        )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and slice, ordered by time."""
        return Window.partitionBy(*self.plan.key.names, "_slice").orderBy("since")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `_slice` index, which increases with time for heavy keys and is 0 for all other keys."""
        if not self.cuts:
            return rows.withColumn("_slice", F.lit(0))
        time_expr = F.coalesce(
            F.when(self.plan.is_heavy(), _time_as_double(rows)), F.lit(-math.inf)
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_time",
            outputCol="_slice",
        )
        sliced = bucketizer.setHandleInvalid("keep").transform(
            rows.withColumn("_time", time_expr)
        )
        return sliced.select(*rows.columns, F.col("_slice").cast("int"))

    def with_earlier(
        self,
        rows: DataFrame,
        cols: Sequence[str],
        slice_agg: Callable[[str], Column],
        merge_agg: Callable[[str], Column],
    ) -> DataFrame:
        """Add the `_earlier` struct, which aggregates `cols` over the key's preceding slices.

        `slice_agg` aggregates within each slice, and `merge_agg` combines the per-slice results.
        """
        if not self.cuts:
            return rows.withColumn("_earlier", F.when(F.lit(False), F.struct(*cols)))
        key = self.plan.key.names
        per_slice = (
            rows.filter(self.plan.is_heavy())
            .groupBy(*key, "_slice")
            .agg(*(slice_agg(c).alias(c) for c in cols))
        )
        preceding_window = (
            Window.partitionBy(key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        earlier = F.struct(
            *(merge_agg(name).over(preceding_window).alias(name) for name in cols)
        ).alias("_earlier")
        return rows.join(
            per_slice.select(*key, "_slice", earlier), [*key, "_slice"], "left"
        )


def filter_valid_at(periods: DataFrame, timestamp: Column) -> DataFrame:
    """Return the rows of `Timeline.periods` that are valid at `timestamp`."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    return periods.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )


def precedes(left_col: str, right_col: str) -> Column:
    """Return whether the time in `left_col` is before the time in `right_col`, with nulls sorting first."""
    return F.array(left_col) < F.array(right_col)


def _last_non_null(name: str, order: Column) -> Column:
    return F.max_by(name, F.when(F.isnotnull(name), order))


def _time_as_double(rows: DataFrame) -> Column:
    return F.expr(_NUMERIC_TIME_EXPRS.get(dict(rows.dtypes)["since"], "since")).cast(
        "double"
    )
