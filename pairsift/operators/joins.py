"""Equi-joins with per-side filters and selectable join strategies."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pairsift.functions.columns import (
    Condition,
    ColumnNames,
    to_condition,
    to_name_list,
)
from pairsift.operators.skew import ChunkPlan, chunked_join, many_to_many_join
from pairsift.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20

JoinStrategy = Literal["chunked", "many_to_many", "broadcast", "merge", "shuffle_hash"]


def filtered_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    left_where: Condition = None,
    right_where: Condition = None,
    *,
    strategy: JoinStrategy = "chunked",
) -> DataFrame:
    """Filter each side by its condition and inner join the results. Duplicate join keys produce every match.

    Filters are applied before any shuffle. All strategies return the same rows:

    - `chunked` lets Spark broadcast a small right side, and otherwise splits keys that are skewed on the left
    - `many_to_many` splits keys that are skewed on either side
    - `broadcast` broadcasts the right side if its measured size is small enough, else falls back to `chunked`
    - `merge` and `shuffle_hash` apply the corresponding join hint, and also split skewed left keys
    """
    left = left.filter(to_condition(left_where))
    right = right.filter(to_condition(right_where))
    if strategy in ("merge", "shuffle_hash"):
        return ChunkPlan.of(on, left).join(left, right.hint(strategy))
    join_functions = {
        "chunked": chunked_join,
        "many_to_many": many_to_many_join,
        "broadcast": lookup_join,
    }
    if strategy not in join_functions:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return join_functions[strategy](left, right, on)


def lookup_join(
    table: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast `lookup` to avoid shuffling `table` if it fits in `max_bytes`; otherwise use a chunked join."""
    lookup, is_small = broadcast_if_small(lookup, max_bytes)
    return (
        table.join(lookup, to_name_list(on), how)
        if is_small
        else chunked_join(table, lookup, on, how)
    )


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Materialize a table and return (table, is_small), with a broadcast hint if it fits in `max_bytes`."""
    row_bytes = reduce(
        add, map(_estimate_field_bytes, table.schema), F.lit(8).cast("bigint")
    )
    materialized, metrics = materialize_with_metrics(table, size=F.sum(row_bytes))
    is_small = (metrics["size"] or 0) <= max_bytes
    return (F.broadcast(materialized) if is_small else materialized), is_small


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size: one 8-byte word, plus the payload for variable-length types."""
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return (
            F.coalesce(
                F.octet_length(F.to_json(field.name)) * F.lit(4).cast("bigint"),
                F.lit(0),
            )
            + 8
        )
    return F.lit(8)
