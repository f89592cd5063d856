"""Helpers for working with column names and filter conditions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]
Condition = Column | str | None


def to_name_list(names: ColumnNames) -> list[str]:
    """Normalise one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def to_condition(condition: Condition) -> Column:
    """Convert a Column or SQL string to a Column predicate; `None` matches every row."""
    if condition is None:
        return F.lit(True)
    return F.expr(condition) if isinstance(condition, str) else condition


def is_true(condition: Condition) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(to_condition(condition), F.lit(False))


def is_in_integers(expr: str, values: Iterable[int]) -> Column:
    """Check whether a SQL expression is in a list of integers. Unlike `isin`, this makes a single JVM call."""
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return F.expr(f"{expr} IN ({literals})") if literals else F.lit(False)


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot
    do that across a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return F.explode(F.array(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
