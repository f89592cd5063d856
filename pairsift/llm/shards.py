"""Pack documents into compressed shards for operators that make multiple passes over the text.

These operators emit keys from the texts and join the responses back. Sharding keeps that join
cheap and balanced: a shard has a bounded size regardless of skew in ids or texts, is shuffled
in compressed form, and gives every row a unique number even if ids are null or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.llm.arrays import lengths_to_offsets
from pairsift.llm.batches import (
    ROW_OVERHEAD_BYTES,
    Columns,
    ResultLayout,
    map_batches,
    release_freed_memory,
    estimate_row_sizes,
    iter_text_slices,
    sanitise_utf8_text,
)
from pairsift.llm.words import TextBatch
from pairsift.session import repartition_to_all_cores, choose_task_count
from pairsift.sources.scratch import checkpoint_partitions

SHARD_BYTES = 2 * 2**20
# A row number packs the input partition id, the shard index within that partition, and the row index within the shard.
SHARD_BITS = 18
ROW_BITS = 20
MAX_ID = np.iinfo(np.int64).max

# Below this many bytes per core, task overhead outweighs the gain from parallelism.
_MIN_GROUP_BYTES = 2**19


class Shard(NamedTuple):
    """The rows of one shard."""

    number: int
    rows: pa.RecordBatch

    def texts(self) -> TextBatch:
        """Return the texts, treating nulls as empty."""
        return TextBatch.of(self.rows["text"])

    def doc_ids(self) -> np.ndarray:
        """Return the document ids, replacing nulls with `MAX_ID`."""
        return self.rows["doc_id"].cast(pa.int64()).fill_null(MAX_ID).to_numpy()

    def row_numbers(self) -> np.ndarray:
        """Return globally unique row numbers that increase in table order."""
        return (self.number << ROW_BITS) + np.arange(len(self.rows))

    def places_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Convert global row numbers to indices within this shard."""
        return row_numbers - (self.number << ROW_BITS)


@dataclass(frozen=True)
class RoundRobinPartitioner:
    """Assigns shards to `tasks` tasks round-robin. Hash partitioning would give some tasks several times the average load.

    Shard numbers have gaps, so `earlier` stores the number of shards preceding each input partition. With one
    row per partition, it is smaller than Spark's own partition metadata.
    """

    tasks: int
    earlier: DataFrame

    @classmethod
    def of(cls, shards_df: DataFrame, tasks: int) -> RoundRobinPartitioner:
        """Build a partitioner from the shard count of each input partition."""
        counts_df = shards_df.groupBy(
            F.shiftright("shard", SHARD_BITS).alias("_partition")
        ).count()
        partition_ids, shard_counts = counts_df.toArrow().sort_by("_partition").columns
        partition_offsets = pa.table(
            {
                "_partition": partition_ids.to_numpy(),
                "_earlier": lengths_to_offsets(shard_counts.to_numpy())[:-1],
            }
        )
        return cls(tasks, shards_df.sparkSession.createDataFrame(partition_offsets))

    def grouped(self, df: DataFrame, shard_col: str) -> GroupedData:
        """Repartition and group rows by `_turn`, the dense index of the shard in `shard_col`."""
        keyed_df = df.withColumn("_partition", F.shiftright(shard_col, SHARD_BITS))
        shard_index = (
            (F.col("_earlier") + F.col(shard_col) % 2**SHARD_BITS)
            .cast("int")
            .alias("_turn")
        )
        indexed_df = keyed_df.join(F.broadcast(self.earlier), "_partition").select(
            *df.columns, shard_index
        )
        return indexed_df.repartitionById(self.tasks, "_turn").groupBy("_turn")


@dataclass(frozen=True)
class ShardedTable:
    """A checkpointed (shard, bundle) table, with the schema of its serialized rows and its text size in bytes."""

    table: DataFrame
    columns: StructType
    size: int
    deal: RoundRobinPartitioner | None = None

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedTable:
        """Pack documents (doc_id, text, ...) into shards."""
        return cls.of_bytes(docs.withColumn("text", sanitise_utf8_text()), shard_bytes)

    @classmethod
    def of_bytes(cls, df: DataFrame, shard_bytes: int) -> ShardedTable:
        """Pack rows into shards within their existing partitions, without a shuffle. `text` may be binary."""
        if not 0 < shard_bytes <= ROW_OVERHEAD_BYTES << ROW_BITS:
            raise ValueError(
                f"a shard holds between 1 and {ROW_OVERHEAD_BYTES << ROW_BITS} bytes, not {shard_bytes}"
            )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << SHARD_BITS
            for shard_id, shard_rows in enumerate(
                iter_text_slices(batches, shard_bytes), first_shard_id
            ):
                size = estimate_row_sizes(shard_rows["text"]).sum()
                yield pa.record_batch(
                    {
                        "shard": [shard_id],
                        "bundle": [_serialize_rows(shard_rows)],
                        "size": [size],
                    }
                )
            release_freed_memory()

        observation = Observation()
        shards_df = map_batches(
            df, build_shards, "shard BIGINT, bundle BINARY, size BIGINT"
        )
        checkpointed_df = checkpoint_partitions(
            shards_df.observe(observation, F.sum("size").alias("size")).drop("size")
        )
        return cls(checkpointed_df, df.schema, observation.get["size"] or 0)

    def groups(self, bytes_per_group: int) -> int:
        """Return the number of groups to use for work that scales with text size."""
        return choose_group_count(self.table, self.size, bytes_per_group)

    def in_tasks_of(self, bytes_per_task: int) -> ShardedTable:
        """Return a copy that joins responses in tasks of about `bytes_per_task` of text, overriding the session's partition count."""
        num_tasks = choose_task_count(
            self.table.sparkSession, self.size, _MIN_GROUP_BYTES, bytes_per_task
        )
        return replace(self, deal=RoundRobinPartitioner.of(self.table, num_tasks))

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard and return the combined results."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield from func(_deserialize_shard(batch[row_idx:])).to_batches()
            release_freed_memory()

        return repartition_to_all_cores(self.table).mapInArrow(
            process_partition, schema
        )

    def map_with(
        self,
        responses_df: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like `map`, but also pass the rows of `responses_df` whose `target` equals the shard number."""

        def process_cogroup(
            serialized_shards: pa.Table, responses: pa.Table
        ) -> pa.Table:
            result = func(_deserialize_shard(serialized_shards), responses)
            release_freed_memory()
            return result

        group_by_shard = (
            self.deal.grouped
            if self.deal
            else lambda df, shard_col: df.groupBy(shard_col)
        )
        return (
            group_by_shard(self.table, "shard")
            .cogroup(group_by_shard(responses_df, "target"))
            .applyInArrow(process_cogroup, schema)
        )

    def with_results(
        self,
        responses_df: DataFrame,
        compute: Callable[[Shard, pa.Table], Columns],
        result_schema: str,
    ) -> DataFrame:
        """Return the original rows with the columns that `compute` derives from each shard and its responses."""
        layout = ResultLayout(self.columns, result_schema)

        def attach_results(shard: Shard, responses: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [layout.attach(shard.rows, compute(shard, responses))]
            )

        return self.map_with(responses_df, attach_results, layout.schema)


def choose_group_count(df: DataFrame, total_bytes: int, bytes_per_group: int) -> int:
    """Choose one group per core if there is enough data, or more if groups would exceed `bytes_per_group`."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, total_bytes // _MIN_GROUP_BYTES),
        math.ceil(total_bytes / bytes_per_group),
    )


def with_target_shard(df: DataFrame) -> DataFrame:
    """Add a `target` column that routes each row to the shard containing its `row` number."""
    return df.withColumn("target", F.shiftright("row", ROW_BITS))


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_shard(serialized_shards: pa.Table | pa.RecordBatch) -> Shard:
    """Deserialize the shard stored in the first row."""
    stream = pa.ipc.open_stream(
        serialized_shards["bundle"][0].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return Shard(serialized_shards["shard"][0].as_py(), stream.read_next_batch())
