"""Deduplication by key and key uniqueness checks.

These use aggregates rather than window functions, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import ColumnNames, to_name_list


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def keep_last(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls sort first), plus any named aggregates."""
    return _keep_one_per_key(df, key, order_by, F.max_by, aggregates)


def keep_first(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by` (nulls sort first), plus any named aggregates."""
    return _keep_one_per_key(df, key, order_by, F.min_by, aggregates)


def find_duplicate_keys(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the keys that occur more than once, with their `count`."""
    return df.groupBy(to_name_list(key)).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return `df` if its keys are unique; otherwise raise `DuplicateKeyError` with an example."""
    raise_on_duplicates(find_duplicate_keys(df, key))
    return df


def raise_on_duplicates(duplicates: DataFrame) -> None:
    """Raise `DuplicateKeyError` with an example row if `duplicates` is not empty."""
    example = duplicates.first()
    if example is not None:
        raise DuplicateKeyError(f"repeated key: {example.asDict()}")


def _keep_one_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    select_by: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    key_cols = to_name_list(key)
    payload = F.struct(*[name for name in df.columns if name not in key_cols])
    selected_row = select_by(payload, F.struct(*to_name_list(order_by))).alias(
        "_chosen"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(key_cols)
        .agg(selected_row, *agg_exprs)
        .select(*key_cols, "_chosen.*", *aggregates)
    )
