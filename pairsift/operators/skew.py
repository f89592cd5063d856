"""Skew-aware equi-joins that use salting to spread each hot key across many tasks.

A hot key's left rows are split into `l` chunks and its right rows into `r`. Each of the `l * r`
combinations is a tile with its own salted join key. A row is replicated to every tile of its
chunk, so each pair of rows is still joined exactly once. All other keys have a single tile.

Hot keys are detected while a table is materialized, or else from a sample. Detection affects only
partitioning, never the join result. A row's chunk is derived from a hash of its values plus its source
partition ID. Identical rows therefore stay as widely distributed as they were in the input, and a
retried task assigns every row to the same chunk regardless of read order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pairsift.functions.columns import ColumnNames, to_name_list, is_in_integers
from pairsift.session import is_auto_broadcast, get_shuffle_partitions
from pairsift.sources.scratch import materialize_with_metrics

CHUNK_ROWS = 5000
# Many-to-many joins use smaller chunks because each tile outputs the cross product of its two chunks.
MANY_TO_MANY_CHUNK_ROWS = 1000
SAMPLE_FRACTION = 0.01
TILES_PER_PARTITION = 16
MIN_OBSERVED_CHUNK_ROWS = 100
# Every task reports a hot-key sketch, so it must stay small, which limits the partition count it can resolve.
MOST_OBSERVED_PARTITIONS = 512

_LEFT_JOINS = ("left", "left_semi", "left_anti")
_TILE_COL = "_tile"
_TASK_COL = "_task"


def sample_rows(df: DataFrame, seed: int = 1) -> DataFrame:
    """Sample `df` at the fraction that `ChunkPlan.from_samples` expects."""
    return df.sample(fraction=SAMPLE_FRACTION, seed=seed)


@dataclass(frozen=True)
class ChunkPlan:
    """A salting plan: the join key schema and the (left, right) chunk counts for each hot key's hash."""

    key: StructType
    chunks: dict[int, tuple[int, int]] = field(default_factory=dict)
    many_to_many: bool = False

    @classmethod
    def of(
        cls,
        on: ColumnNames,
        left: DataFrame,
        right: DataFrame | None = None,
        *,
        chunk_rows: int = CHUNK_ROWS,
    ) -> ChunkPlan:
        """Build a plan by sampling `left` for hot keys. Pass `right` if that side can also be skewed.

        The inputs only need a key distribution similar to that of the tables joined later, so a raw
        scan can be used in place of a table that is expensive to compute.
        """
        right_sample = None if right is None else sample_rows(right)
        return cls.from_samples(
            on, sample_rows(left), right_sample, chunk_rows=chunk_rows
        )

    @classmethod
    def from_samples(
        cls,
        on: ColumnNames,
        left: DataFrame,
        right: DataFrame | None = None,
        *,
        chunk_rows: int = CHUNK_ROWS,
    ) -> ChunkPlan:
        """Like `of`, for inputs already sampled at `SAMPLE_FRACTION`."""
        key_cols = to_name_list(on)
        keys_df = left.select(*key_cols, F.lit(True).alias("_left"))
        if right is not None:
            keys_df = keys_df.unionByName(
                right.select(*key_cols, F.lit(False).alias("_left"))
            )
        sampled_per_chunk = chunk_rows * SAMPLE_FRACTION
        chunk_counts_df = keys_df.groupBy(F.xxhash64(*key_cols).alias("key_hash")).agg(
            F.expr(f"greatest(1D, ceil(count_if(_left) / {sampled_per_chunk}))").alias(
                "l"
            ),
            F.expr(
                f"greatest(1D, ceil(count_if(NOT _left) / {sampled_per_chunk}))"
            ).alias("r"),
        )
        hot_keys = (
            chunk_counts_df.filter("l * r > 1")
            .orderBy(F.expr("l * r").desc())
            .take(_max_tiles_per_key(left))
        )
        return cls.from_loads(
            keys_df.select(key_cols),
            {key: loads for key, *loads in hot_keys},
            many_to_many=right is not None,
        )

    @classmethod
    def from_loads(
        cls,
        keys_df: DataFrame,
        loads: Mapping[int, Sequence[float]],
        *,
        many_to_many: bool,
    ) -> ChunkPlan:
        """Build a plan for the key columns in `keys_df`. `loads` maps key hashes to (left, right) sizes in chunks."""
        chunk_counts = {
            key: [max(1, math.ceil(load)) for load in sides]
            for key, sides in loads.items()
            if max(sides) > 1
        }
        hot_keys = sorted(chunk_counts, key=lambda key: -math.prod(chunk_counts[key]))[
            : _max_tiles_per_key(keys_df)
        ]
        shrink_factor = max(
            1.0,
            sum(math.prod(chunk_counts[key]) for key in hot_keys)
            / _max_tiles_per_key(keys_df),
        )
        return cls(
            keys_df.schema,
            {
                key: _shrink_tile_grid(*chunk_counts[key], shrink_factor)
                for key in hot_keys
            },
            many_to_many,
        )

    def is_heavy(self) -> Column:
        """Return a predicate matching rows with a hot key. The key columns must have the plan's types."""
        return is_in_integers(
            f"xxhash64({', '.join(f'`{name}`' for name in self.key.names)})",
            self.chunks,
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        *,
        tasks: int | None = None,
        route: Column | None = None,
    ) -> DataFrame:
        """Return the same rows as `left.join(right, key, how)`, using `tasks` partitions if given.

        `route` is a partitioning expression that must depend only on the join key. Keys with the same
        value are colocated in one task, unless they are split into tiles.
        """
        if how != "inner" and (how not in _LEFT_JOINS or self.many_to_many):
            raise ValueError(
                f"rows that a '{how}' join must keep cannot be copied to several tiles"
            )
        key_cols = self.key.names
        if not self.chunks or not self._hashes_agree(left, right):
            if route is not None:
                return _join_by_partition_id(left, right, key_cols, how, tasks, route)
            if tasks:
                left = left.repartition(tasks, *key_cols)
                right = right.repartition(tasks, *key_cols)
            return left.join(right, key_cols, how)
        left_tiled = self._with_chunks(left).withColumn(
            _TILE_COL,
            F.expr(
                "explode(sequence(pmod(_row, _l) * _r, pmod(_row, _l) * _r + _r - 1))"
            ),
        )
        right_tiled = self._with_chunks(right).withColumn(
            _TILE_COL, F.expr("explode(sequence(pmod(_row, _r), _l * _r - 1, _r))")
        )
        left_tiled = left_tiled.select(*left.columns, _TILE_COL)
        right_tiled = right_tiled.select(*right.columns, _TILE_COL)
        if route is not None:
            return _join_by_partition_id(
                left_tiled,
                right_tiled,
                [*key_cols, _TILE_COL],
                how,
                tasks,
                route,
                F.col(_TILE_COL),
            ).drop(_TILE_COL)
        if self.many_to_many or tasks:
            # Tiles have small inputs but large outputs, which adaptive query execution cannot predict:
            # it would coalesce them into a few partitions or broadcast the replicated rows.
            num_partitions = tasks or get_shuffle_partitions(left.sparkSession)
            left_tiled = left_tiled.repartition(num_partitions, *key_cols, _TILE_COL)
            right_tiled = right_tiled.repartition(
                num_partitions, *key_cols, _TILE_COL
            ).hint("merge")
        return left_tiled.join(right_tiled, [*key_cols, _TILE_COL], how).drop(_TILE_COL)

    def _hashes_agree(self, left: DataFrame, right: DataFrame) -> bool:
        """Return whether equal keys have equal hashes, which may not hold under a non-default string collation."""
        key_types = [
            df.schema[name].dataType for df in (left, right) for name in self.key.names
        ]
        return all(
            dtype == StringType()
            for dtype in key_types
            if isinstance(dtype, StringType)
        )

    def _with_chunks(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(
            *[
                F.col(key_field.name).try_cast(key_field.dataType)
                for key_field in self.key
            ]
        )
        hashable_cols = [
            column.name
            for column in df.schema
            if "map<" not in column.dataType.simpleString()
        ]
        salt = F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id()
        hashed_df = df.withColumns({"_key": key_hash, "_row": salt})
        return hashed_df.withColumns(
            {"_l": self._chunk_count(0), "_r": self._chunk_count(1)}
        )

    def _chunk_count(self, side: int) -> Column:
        keys_by_count = defaultdict(list)
        for key_hash, counts in self.chunks.items():
            keys_by_count[counts[side]].append(f"{key_hash}L")
        cases = (
            f"WHEN _key IN ({', '.join(keys)}) THEN {n}L"
            for n, keys in keys_by_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1L END")


@dataclass(frozen=True)
class ProfiledTable:
    """A materialized table, the metrics observed while writing it, and the row counts of its most frequent keys."""

    rows: DataFrame
    measured: dict[str, Any]
    loads: dict[tuple[str, ...], dict[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, *join_keys: ColumnNames, **metric_exprs: Column
    ) -> ProfiledTable:
        """Like `materialize_with_metrics`, but also build a frequent-items sketch per join key in the same pass."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        observed_keys = [
            tuple(to_name_list(key))
            for key in join_keys
            if num_partitions <= MOST_OBSERVED_PARTITIONS
        ]
        # With m counters the sketch error is below 3.5 / m of the rows: here, a quarter of the mean partition size.
        top_k_args = (F.lit(4 * num_partitions), F.lit(14 * num_partitions))
        key_hashes = (F.xxhash64(*key) for key in observed_keys)
        sketches = {
            f"_{i}": F.call_function("approx_top_k", key_hash, *top_k_args)
            for i, key_hash in enumerate(key_hashes)
        }
        materialized_df, metrics = materialize_with_metrics(
            df, **sketches, **metric_exprs
        )
        return cls(
            materialized_df,
            metrics,
            {
                key: dict(metrics.pop(name) or ())
                for key, name in zip(observed_keys, sketches)
            },
        )

    def plan(self, on: ColumnNames) -> ChunkPlan:
        """Plan chunks of up to half the mean partition size. Fall back to sampling if the key was not profiled."""
        key_cols = to_name_list(on)
        if tuple(key_cols) not in self.loads:
            return ChunkPlan.of(key_cols, self.rows)
        mean_partition_rows = self.measured["rows"] / get_shuffle_partitions(
            self.rows.sparkSession
        )
        chunk_rows = max(MIN_OBSERVED_CHUNK_ROWS, mean_partition_rows / 2)
        hot_keys = {
            key: count
            for key, count in self.loads[tuple(key_cols)].items()
            if count > chunk_rows
        }
        key_schema = StructType([self.rows.schema[name] for name in key_cols])
        return ChunkPlan(
            key_schema,
            {
                key: (math.ceil(count / chunk_rows), 1)
                for key, count in hot_keys.items()
            },
        )

    def join(self, right: DataFrame, on: ColumnNames, how: str = "inner") -> DataFrame:
        """Run `chunked_join` with this table as the left side."""
        return chunked_join(self.rows, right, on, how, like=self)


def chunked_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    like: DataFrame | ProfiledTable | None = None,
) -> DataFrame:
    """Join a possibly skewed table to one with few rows per key.

    If given, `like` is a cheaper table with a similar key distribution that is used to detect hot keys.
    Detection is skipped if Spark will broadcast the right side, since the left side is then not shuffled.
    """
    if is_auto_broadcast(right):
        return left.join(right, to_name_list(on), how)
    plan = (
        like.plan(on)
        if isinstance(like, ProfiledTable)
        else ChunkPlan.of(on, left if like is None else like)
    )
    return plan.join(left, right, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: ColumnNames, *, like: DataFrame | None = None
) -> DataFrame:
    """Inner join two tables, either or both of which may be skewed. See `chunked_join` for `like`."""
    plan = ChunkPlan.of(
        on, left if like is None else like, right, chunk_rows=MANY_TO_MANY_CHUNK_ROWS
    )
    return plan.join(left, right)


def _join_by_partition_id(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    tasks: int | None,
    *route: Column,
) -> DataFrame:
    """Join with explicit partition IDs. After a `repartition` on only part of its key, a join would shuffle again."""
    num_partitions = tasks or get_shuffle_partitions(left.sparkSession)
    partition_id = F.pmod(F.hash(*route), F.lit(num_partitions))
    left, right = (
        df.withColumn(_TASK_COL, partition_id).repartitionById(
            num_partitions, _TASK_COL
        )
        for df in (left, right)
    )
    return left.join(right.hint("merge"), [*on, _TASK_COL], how).drop(_TASK_COL)


def _max_tiles_per_key(df: DataFrame) -> int:
    """Return the tile budget. It also caps the hot keys: any lower-ranked key has less than one tile's work."""
    return TILES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _shrink_tile_grid(
    left: float, right: float, shrink_factor: float
) -> tuple[int, int]:
    """Shrink a tile grid by `shrink_factor`, keeping the tiles as square as possible."""
    num_tiles = math.ceil(left * right / shrink_factor)
    left_chunks = min(num_tiles, math.ceil(left / math.sqrt(shrink_factor)))
    return left_chunks, min(int(right), math.ceil(num_tiles / left_chunks))
