"""Bloom filters sized from the number of distinct keys, for keys of any type.

These are split-block Bloom filters (Putze, Sanders and Singler, 2007): a key hashes to one 256-bit
block and sets one bit in each of its eight lanes. A filter is a table with one row per block, so it
is built with an aggregation, probed with a single equi-join, and need not fit on one machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
)
from pairsift.operators.sketches import build_distinct_sketches
from pairsift.operators.skew import chunked_join
from pairsift.sources import files
from pairsift.sources.publish import publishing, read_published, require_complete_output
from pairsift.sources.scratch import materialize_with_metrics

WORD_COLUMNS = ("_w0", "_w1", "_w2", "_w3")
LANES = 8
LANE_BITS = 32
BLOCK_BYTES_IN_MEMORY = 56
# The distinct-count sketch has a standard error of 1.6%, so filters are oversized by 5% as a safety margin.
COUNT_PRECISION = 12
HEADROOM = 1.05

_METADATA_FILE = "_filter.json"


def false_positive_rate(keys_per_block: float) -> float:
    """Return the false positive rate, assuming block loads are Poisson-distributed with the given mean."""
    rate, probability = 0.0, math.exp(-keys_per_block)
    for num_keys in range(1, int(keys_per_block * 3) + 50):
        probability *= keys_per_block / num_keys
        rate += probability * (1 - (1 - 1 / LANE_BITS) ** num_keys) ** LANES
    return rate


def max_block_load(target_fpp: float) -> float:
    """Return the highest mean number of keys per block that keeps the false positive rate within `target_fpp`."""
    if not 0 < target_fpp < 1:
        raise ValueError(
            f"the false positive rate must be between 0 and 1, not {target_fpp}"
        )
    load = 256.0
    while false_positive_rate(load) > target_fpp:
        load *= 0.98
    return load


@dataclass(frozen=True)
class SizedFilter:
    """A single persisted Bloom filter."""

    blocks: DataFrame
    block_count: int
    key_type: str

    @classmethod
    def build(
        cls, df: DataFrame, key: str, path: str, fpp: float = 0.01
    ) -> SizedFilter:
        """Build a filter sized for the distinct non-null keys of `df` and write it to a new directory."""
        sketch_df = build_distinct_sketches(df, key, precision=COUNT_PRECISION)
        block_count = sketch_df.select(_blocks_needed(fpp)).first()[0]
        key_type = df.schema[key].dataType.simpleString()
        blocks_df = _build_blocks(
            df.withColumn("_blocks", F.lit(block_count)), key, key_type, []
        )
        _save(blocks_df, path, block_count=block_count, key_type=key_type)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SizedFilter:
        """Load a previously saved filter."""
        return cls(**_load(spark, path))

    def fits(self, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
        """Return whether the filter is small enough to broadcast, so that `screen` needs no shuffle."""
        return self.block_count * BLOCK_BYTES_IN_MEMORY <= max_bytes

    def screen(
        self, df: DataFrame, key: str, *, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return the rows whose key may be in the filter. Filters larger than `max_bytes` use a shuffle join."""
        probe_df = _with_block_and_hash(
            df.withColumn("_blocks", F.lit(self.block_count)), key, self.key_type
        )
        if self.fits(max_bytes):
            joined_df = probe_df.join(F.broadcast(self.blocks), "_block")
        else:
            joined_df = chunked_join(probe_df, self.blocks, "_block")
        return joined_df.filter(_all_bits_set()).select(df.columns)


@dataclass(frozen=True)
class GroupFilters:
    """One persisted Bloom filter per value of a grouping column, each sized for that group's keys."""

    blocks: DataFrame
    group: str
    block_counts: list[int]
    key_type: str

    @classmethod
    def build(
        cls, df: DataFrame, key: str, group_col: str, path: str, fpp: float = 0.01
    ) -> GroupFilters:
        """Build a filter over the non-null keys of each non-null group and write them to a new directory.

        Sizes are rounded up on a log scale with four steps per doubling, so there are at most 252 distinct
        sizes, and `candidate_groups` computes a key's block once per size instead of once per group.
        """
        rounded_size = F.ceil(F.pow(2, F.ceil(F.log2(_blocks_needed(fpp)) * 4) / 4))
        sizes_df, metrics = materialize_with_metrics(
            build_distinct_sketches(df, key, [group_col], COUNT_PRECISION).select(
                group_col, rounded_size.alias("_blocks")
            ),
            block_counts=F.sort_array(F.collect_set("_blocks")),
        )
        key_type = df.schema[key].dataType.simpleString()
        blocks_df = _build_blocks(
            lookup_join(df.select(group_col, key), sizes_df, group_col),
            key,
            key_type,
            [group_col, "_blocks"],
        )
        _save(
            blocks_df,
            path,
            group=group_col,
            block_counts=list(metrics["block_counts"]),
            key_type=key_type,
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupFilters:
        """Load previously saved filters."""
        return cls(**_load(spark, path))

    def candidate_groups(self, df: DataFrame, key: str) -> DataFrame:
        """Pair each row with every group that may contain its key. If `df` is small, the filters are not shuffled."""
        sizes = F.explode(F.lit(self.block_counts).cast("array<bigint>"))
        probe_df, is_small = broadcast_if_small(
            _with_block_and_hash(df.withColumn("_blocks", sizes), key, self.key_type)
        )
        joined_df = (probe_df if is_small else probe_df.hint("merge")).join(
            self.blocks, ["_blocks", "_block"]
        )
        return joined_df.filter(_all_bits_set()).select(*df.columns, self.group)


def _blocks_needed(fpp: float) -> Column:
    num_keys = F.theta_sketch_estimate("sketch")
    return F.greatest(F.ceil(num_keys * (HEADROOM / max_block_load(fpp))), F.lit(1))


def _with_block_and_hash(df: DataFrame, key: str, key_type: str) -> DataFrame:
    """Drop null keys, then add the block index `_block` (modulo `_blocks`) and the hash that selects the key's bits."""
    typed_key = F.col(key).try_cast(key_type)
    return df.filter(typed_key.isNotNull()).withColumns(
        {
            "_block": F.pmod(F.xxhash64(typed_key), "_blocks"),
            "_pattern": F.xxhash64(typed_key, F.lit(1)),
        }
    )


def _key_mask_expr(word_index: int) -> str:
    """Return SQL for a key's two-bit mask in a 64-bit word. Five bits of `_pattern` select the bit in each lane."""
    low, high = (
        f"int(shiftright(_pattern, {5 * lane}) & 31)"
        for lane in (2 * word_index, 2 * word_index + 1)
    )
    return f"(shiftleft(1L, {low}) | shiftleft(1L, {LANE_BITS} + {high}))"


def _build_blocks(
    df: DataFrame, key: str, key_type: str, group_cols: list[str]
) -> DataFrame:
    word_aggs = [
        F.expr(f"bit_or({_key_mask_expr(i)})").alias(name)
        for i, name in enumerate(WORD_COLUMNS)
    ]
    return (
        _with_block_and_hash(df, key, key_type)
        .groupBy(*group_cols, "_block")
        .agg(*word_aggs)
    )


def _all_bits_set() -> Column:
    return F.expr(
        " AND ".join(
            f"({_key_mask_expr(i)} & ~{name}) = 0"
            for i, name in enumerate(WORD_COLUMNS)
        )
    )


def _save(blocks_df: DataFrame, path: str, **metadata: Any) -> None:
    spark = blocks_df.sparkSession
    with publishing(spark, path) as staging_path:
        blocks_df.write.mode("append").parquet(staging_path)
        metadata["schema"] = blocks_df.schema.jsonValue()
        files.write_json(spark, f"{staging_path}/{_METADATA_FILE}", metadata)


def _load(spark: SparkSession, path: str) -> dict[str, Any]:
    require_complete_output(spark, path)
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    schema = StructType.fromJson(metadata.pop("schema"))
    return {"blocks": read_published(spark, path, schema), **metadata}
