"""Maintain the deduplicated title catalogue from the title change and review streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsift.incremental.catalogue import TitleCatalogue
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table, stream_table
from pairsift.streaming.batches import start_batches


class LiveCatalogue:
    """Applies changes and reviews to the catalogue, with no watermark so that they can be late or out of order.

    The stream is stateless. The catalogue tracks the changes and votes it has applied, so replaying
    a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        changes: DataFrame,
        reviews: DataFrame,
        lines: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on both streams, with `lines` as the snapshot of the title lists before any change."""
        catalogue = self.catalogue()
        if catalogue.store.is_empty:
            catalogue.create(lines)
        streams = {"change": changes, "review": reviews}
        change_events, review_events = (
            df.select(F.struct("*").alias(name)) for name, df in streams.items()
        )

        def apply_batch(batch_df: DataFrame, _: int) -> None:
            catalogue.apply(
                *(batch_df.dropna(subset=name).select(f"{name}.*") for name in streams)
            )

        return start_batches(
            change_events.unionByName(review_events, allowMissingColumns=True),
            self.folder,
            apply_batch,
            interval,
        )

    def catalogue(self) -> TitleCatalogue:
        """Open the catalogue as of the last committed batch, even if another process runs the stream."""
        return TitleCatalogue(self.spark, f"{self.folder}/catalogue")


def stream_title_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available changes and reviews, and return (title, canonical, line_count) for every listed title."""
    job = LiveCatalogue(spark, output or new_scratch_path(spark, "live-catalogue"))
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("title_changes", "title_reviews")
    )
    job.start(*streams, read_table(spark, data_dir, "title_lines")).awaitTermination()
    return job.catalogue().read()
