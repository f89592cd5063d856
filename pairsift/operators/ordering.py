"""Global sorting, row numbering and running sums without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsift.functions.columns import (
    Condition,
    ColumnNames,
    to_condition,
    to_name_list,
)
from pairsift.session import get_shuffle_partitions
from pairsift.sources.scratch import checkpoint_partitions

# Part file names use a five-digit index, so any more files would no longer sort correctly by name.
MAX_ORDERED_FILES = 100_000


def sort_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort across partitions. End `order_by` with a unique column so that a hot key can span partitions."""
    if get_shuffle_partitions(df.sparkSession) <= MAX_ORDERED_FILES:
        return df.orderBy(*order_by)
    return df.repartitionByRange(MAX_ORDERED_FILES, *order_by).sortWithinPartitions(
        *order_by
    )


def with_positions(
    df: DataFrame, *order_by: Column | str, running_sum_of: str | None = None
) -> DataFrame:
    """Add a 1-based global row number, `position`, in the given order.

    Each range partition is numbered locally and offset by the row count of the preceding partitions.
    The result stays sorted and ready to write unless `running_sum_of` names a column. In that case,
    its inclusive `running_sum` and its `total` are also added, as decimals to avoid overflow.
    """
    partitioned = checkpoint_partitions(
        sort_globally(df, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    amount = (F.col(running_sum_of) if running_sum_of else F.lit(0)).cast(
        "decimal(28, 0)"
    )
    # One row per partition, so it is small enough for an unpartitioned window and a broadcast.
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"),
        F.min("_row").alias("first"),
        F.sum(amount).alias("amount"),
    )
    running_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("rows").over(running_window) - F.col("rows") - F.col("first") + 1).alias(
            "_shift"
        ),
        (F.sum("amount").over(running_window) - F.col("amount")).alias("_carried"),
        F.sum("amount").over(full_window).alias("total"),
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    new_cols = [(F.col("_row") + F.col("_shift")).alias("position")]
    if running_sum_of:
        local_running_sum = F.sum(amount).over(
            Window.partitionBy("_range").orderBy("_row")
        )
        new_cols += [
            (F.col("_carried") + local_running_sum).alias("running_sum"),
            F.col("total"),
        ]
    return with_offsets.select(*df.columns, *new_cols)


def with_chunks(
    df: DataFrame, group_key: ColumnNames, row_key: ColumnNames, chunk_rows: int
) -> DataFrame:
    """Split each group into chunks of exactly `chunk_rows` rows, with any remainder in the last chunk.

    Adds a 0-based `chunk` column. Each group is first salted across all partitions by a hash of `row_key`, which
    must be unique within the group. Each salt bucket is numbered locally and offset by the preceding buckets.
    """
    group_cols = to_name_list(group_key)
    row_key_cols = to_name_list(row_key)
    salt = F.pmod(
        F.xxhash64(*row_key_cols), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted = df.withColumn("_hand", salt)
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_cols).orderBy("_hand")
    ) - F.col("count")
    offsets = (
        salted.groupBy(*group_cols, "_hand")
        .count()
        .select(*group_cols, "_hand", bucket_offset.alias("_before"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*group_cols, "_hand").orderBy(row_key_cols)
        )
        - 1
    )
    chunk = F.expr(f"int((_before + _in_hand) div {chunk_rows})")
    numbered = salted.withColumn("_in_hand", index_in_bucket).join(
        offsets, [*group_cols, "_hand"]
    )
    return numbered.select(*df.columns, chunk.alias("chunk"))


def cumulative_counts(
    df: DataFrame, step_col: str, steps: range, **conditions: Condition
) -> DataFrame:
    """For each value in the consecutive `steps`, count the rows whose `step_col` is at most that value.

    Returns one count column per named condition, and one row per step even if `df` is empty.
    """
    first_step, last_step = steps[0], steps[-1]
    step_counts = (
        df.filter(F.col(step_col) <= last_step)
        .groupBy(F.greatest(step_col, F.lit(first_step)).alias(step_col))
        .agg(
            *[
                F.count_if(to_condition(condition)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    zero_row = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(first_step), *[F.lit(0)] * len(conditions)
    )
    exploded = step_counts.union(zero_row).withColumn(
        step_col, F.explode(F.sequence(step_col, F.lit(last_step)))
    )
    return exploded.groupBy(step_col).agg(
        *[F.sum(name).alias(name) for name in conditions]
    )
