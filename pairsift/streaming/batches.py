"""A `foreachBatch` runner and two exactly-once sinks: an append-only table and an upsert table."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pairsift.functions.columns import Condition
from pairsift.sources import files
from pairsift.sources.publish import is_output_complete, publish_table, read_published
from pairsift.sources.scratch import new_scratch_path, scratch_scope, write_with_metrics
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import create_small_df

BatchHandler = Callable[[DataFrame, int], None]


def start_batches(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_id)` for each non-empty micro-batch.

    With a trigger `interval` such as "1 minute" the query keeps running; without one it processes the
    available data and stops. After a crash, the last batch is replayed with the same id.

    Each batch is first staged in scratch space. This runs the stream's stateful operators exactly once,
    whatever the handler does, and lets adaptive query execution plan the handler's joins from actual sizes.
    """
    spark = stream_df.sparkSession

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark, "batch")
            _, metrics = write_with_metrics(batch_df, staging_path)
            if metrics["rows"]:
                handler(
                    spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
                )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(stage_and_process_batch).start()


class BatchTable:
    """An append-only Parquet table with one partition folder, `batch=<id>`, per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Publish a batch unless an earlier attempt already did, and return the stored rows."""
        folder = f"{self.folder}/batch={batch_id}"
        if not is_output_complete(self.spark, folder):
            publish_table(rows, folder, redo=True)
        return read_published(self.spark, folder, self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not files.exists(self.spark, self.folder):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


class UpsertTable:
    """A table, keyed by its first column, that each micro-batch updates atomically.

    The last batch id is committed with the rows, so a replayed batch is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.store = VersionedStore(spark, folder)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the batches so far."""
        return self.store.notes

    def merge(
        self, rows: DataFrame, batch_id: int, *, delete_where: Condition = "false"
    ) -> None:
        """Upsert a batch by key, treating rows that match `delete_where` as deletes."""
        if self._is_new(batch_id):
            with self.store.commit(batch=batch_id):
                self.store.merge(
                    "rows",
                    rows.select(self.columns),
                    self.columns[0],
                    delete_where=delete_where,
                )

    def replace(self, rows: DataFrame, batch_id: int, **notes: Any) -> None:
        """Overwrite the table with a batch's rows."""
        if self._is_new(batch_id):
            with self.store.commit(batch=batch_id, **notes):
                self.store.replace("rows", rows.select(self.columns), self.columns[0])

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch, even if another process runs the stream."""
        snapshot = VersionedStore(self.store.spark, self.store.folder)
        return (
            create_small_df(snapshot.spark, [], self.schema)
            if snapshot.is_empty
            else snapshot.read("rows")
        )

    def _is_new(self, batch_id: int) -> bool:
        return batch_id > self.store.notes.get("batch", -1)
