"""Single-pass, bounded-memory sketches of a key column.

Each input task builds a partial sketch. These are merged in two stages, so the final task reads at
most `FAN_IN` sketches regardless of the number of input tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

FAN_IN = 256


def build_distinct_sketches(
    df: DataFrame, key: str, group_cols: Sequence[str] = (), precision: int = 16
) -> DataFrame:
    """Return (*group_cols, sketch) with a theta sketch of each group's non-null keys.

    The sketch is exact up to `2 ** precision` keys; beyond that its standard error is `2 ** (-precision / 2)`.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(key), precision).alias("sketch")
    partial_df = _group_by_salted_key(df, key, group_cols).agg(sketch)
    return partial_df.groupBy(*group_cols).agg(
        F.theta_union_agg("sketch", precision).alias("sketch")
    )


def frequent_keys(
    df: DataFrame, key: str, min_support: float, tolerance: float
) -> DataFrame:
    """Return (key, count) for every key that occurs in at least a `min_support` fraction of the non-null rows.

    Keys below `min_support - tolerance` are never reported. As a fraction of the rows, the count error is
    below `tolerance`, because a frequent-items sketch with m counters has an error below 3.5 / m.
    """
    if not 0 < tolerance <= min_support < 1:
        raise ValueError("share and tolerance must satisfy 0 < tolerance <= share < 1")
    num_counters = math.ceil(10 / tolerance)
    cutoff = min_support - tolerance / 2
    partial_df = _group_by_salted_key(df, key, ()).agg(
        F.expr(f"approx_top_k_accumulate(`{key}`, {num_counters})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no row.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k_df = merged_df.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / cutoff)}))"
    )
    return top_k_df.filter(F.col("count") >= F.col("rows") * cutoff).select(
        F.col("item").alias(key), "count"
    )


def _group_by_salted_key(
    df: DataFrame, key: str, group_cols: Sequence[str]
) -> GroupedData:
    salted_df = df.filter(F.col(key).isNotNull()).withColumn(
        "_lane", F.spark_partition_id() % FAN_IN
    )
    return salted_df.groupBy(*group_cols, "_lane")
