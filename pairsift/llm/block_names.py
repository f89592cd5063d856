"""Collision-free IDs for byte strings of any length (Karp, Miller and Rosenberg, STOC 1972).

Each string is split into fixed-size blocks. All blocks are sorted and assigned their rank as an ID, so
two blocks share an ID if and only if their bytes are equal. Adjacent IDs are then paired, and the pairs
are sorted and ranked in turn. Each level halves a string's length until a single ID remains.

Hashes are only used for partitioning; equality is always checked on the values themselves.
The content is shuffled once, at most one block per row, and every step runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.joins import MAX_BROADCAST_BYTES
from pairsift.session import choose_task_count
from pairsift.sources.scratch import materialize_with_metrics, releasing_shuffles

BLOCK_BYTES = 1024
# Per-row sort overhead of a block or an ID pair, excluding the block's content.
PIECE_BYTES = 96

_LEAST_TASK_BYTES, _MOST_TASK_BYTES = 2**20, 2**25
_BUCKETS_PER_TASK = 64
_HOT_KEYS_PER_TASK = 16
_SAMPLE_INTERVAL = 100


def assign_content_ids(
    df: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the non-null binary `content` of materialised rows (row, content, ...) with an ID (`level`, `name`).

    Two rows share an ID if and only if their contents are equal. `row` must be unique, other columns should
    be narrow, and `total_bytes` is the approximate size of all contents. IDs are only comparable within one call.
    """
    if block_bytes < 1:
        raise ValueError(f"a block holds at least one byte, not {block_bytes}")
    passthrough_cols = [col_name for col_name in df.columns if col_name != "content"]
    blocks_df = _split_into_blocks(df, passthrough_cols, block_bytes)
    row_bytes = block_bytes + PIECE_BYTES
    completed_dfs = []
    total_bytes += total_bytes // block_bytes * PIECE_BYTES
    with releasing_shuffles(df.sparkSession):
        while True:
            ids_df, metrics = materialize_with_metrics(
                _assign_value_ids(blocks_df, total_bytes, row_bytes),
                open=F.expr("count_if(pieces > 1)"),
            )
            completed_dfs.append(
                ids_df.filter("pieces = 1").select(
                    *passthrough_cols, F.lit(len(completed_dfs)).alias("level"), "name"
                )
            )
            if not metrics["open"]:
                return union_all(completed_dfs)
            blocks_df, row_bytes = (
                _pair_adjacent_ids(ids_df.filter("pieces > 1"), passthrough_cols),
                PIECE_BYTES,
            )
            total_bytes = metrics["open"] * PIECE_BYTES // 2


def _split_into_blocks(
    df: DataFrame, passthrough_cols: list[str], block_bytes: int
) -> DataFrame:
    """Return one row (*passthrough_cols, pieces, place, value) per block. An empty string yields one empty block."""
    block_count_sql = (
        f"greatest(1, (bigint(length(content)) + {block_bytes - 1}) div {block_bytes})"
    )
    exploded_df = df.selectExpr(
        "*",
        f"{block_count_sql} AS pieces",
        f"explode(sequence(0, {block_count_sql} - 1)) AS place",
    )
    block_sql = f"substring(content, place * {block_bytes} + 1, {block_bytes})"
    return exploded_df.selectExpr(
        *passthrough_cols, "pieces", "place", f"{block_sql} AS value"
    )


def _pair_adjacent_ids(ids_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Pair adjacent IDs to form the next level's blocks. A trailing unpaired ID is padded with null."""
    pair_aggs = [
        F.expr(f"max(name) FILTER (WHERE place % 2 = {side}) AS half_{side}")
        for side in (0, 1)
    ]
    paired_df = ids_df.groupBy(
        *passthrough_cols,
        F.expr("(pieces + 1) div 2 AS pairs"),
        F.expr("place div 2 AS pair"),
    ).agg(*pair_aggs)
    return paired_df.selectExpr(
        *passthrough_cols,
        "pairs AS pieces",
        "pair AS place",
        "struct(half_0, half_1) AS value",
    )


def _assign_value_ids(
    blocks_df: DataFrame, total_bytes: int, row_bytes: int
) -> DataFrame:
    """Replace each `value` with an ID (`name`) built from its bucket and its dense rank within that bucket.

    To avoid skew, hot keys are assigned negative IDs up front, so their rows can be spread across all
    buckets without their payload. Any other value accounts for only a small fraction of one task's rows.
    """
    num_tasks = choose_task_count(
        blocks_df.sparkSession, total_bytes, _LEAST_TASK_BYTES, _MOST_TASK_BYTES
    )
    hot_keys_df = _assign_hot_key_ids(
        blocks_df, min(num_tasks * _HOT_KEYS_PER_TASK, MAX_BROADCAST_BYTES // row_bytes)
    )
    bucket_hash_sql = "if(name IS NULL, xxhash64(value), xxhash64(row, place))"
    bucketed_df = blocks_df.join(F.broadcast(hot_keys_df), "value", "left").withColumns(
        {
            "bucket": F.expr(
                f"pmod({bucket_hash_sql}, {num_tasks * _BUCKETS_PER_TASK})"
            ),
            "value": F.expr("if(name IS NULL, value, NULL)"),
        }
    )
    rank_id = F.shiftleft("bucket", 32) + F.dense_rank().over(
        Window.partitionBy("bucket").orderBy("value")
    )
    return (
        bucketed_df.repartition(num_tasks, "bucket")
        .withColumn("name", F.coalesce("name", rank_id))
        .drop("bucket", "value")
    )


def _assign_hot_key_ids(blocks_df: DataFrame, max_keys: int) -> DataFrame:
    """Return (value, name) for up to `max_keys` of the most frequent repeated values in a sample."""
    sample_counts_df = (
        blocks_df.filter(F.xxhash64("row", "place") % _SAMPLE_INTERVAL == 0)
        .groupBy("value")
        .count()
    )
    hot_keys_df = (
        sample_counts_df.filter("count > 1")
        .orderBy(F.desc("count"), "value")
        .limit(max_keys)
    )
    return hot_keys_df.select(
        "value",
        (-F.row_number().over(Window.orderBy("value"))).cast("bigint").alias("name"),
    )
