"""Maintain the honour roll history from the student change and score sheet streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsift.incremental.history import HonourRollHistory
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table, stream_table
from pairsift.streaming.batches import start_batches


class LiveRollHistory:
    """Corrects past periods when late data arrives, with no watermark to limit how late it can be.

    The stream is stateless. The history tracks the events it has applied, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        changes: DataFrame,
        sheets: DataFrame,
        students: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on both streams, with `students` as the snapshot before any change."""
        history = self.history()
        if history.store.is_empty:
            history.create(students)
        streams = {"change": changes, "sheet": sheets}
        change_events, sheet_events = (
            df.select(F.struct("*").alias(name)) for name, df in streams.items()
        )

        def apply_batch(batch_df: DataFrame, _: int) -> None:
            history.apply(
                *(batch_df.dropna(subset=name).select(f"{name}.*") for name in streams)
            )

        return start_batches(
            change_events.unionByName(sheet_events, allowMissingColumns=True),
            self.folder,
            apply_batch,
            interval,
        )

    def history(self) -> HonourRollHistory:
        """Open the history as of the last committed batch, even if another process runs the stream."""
        return HonourRollHistory(self.spark, f"{self.folder}/history")


def stream_honour_roll_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available student changes and sheets, and return every honour roll period."""
    job = LiveRollHistory(spark, output or new_scratch_path(spark, "live-history"))
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("student_changes", "score_sheets")
    )
    job.start(*streams, read_table(spark, data_dir, "students")).awaitTermination()
    return job.history().read()
