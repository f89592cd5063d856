"""Archive score sheets partitioned by date received, and look them up by student id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.sources.archive import DayArchive
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table


def open_sheet_archive(spark: SparkSession, folder: str) -> DayArchive:
    """Open the sheet archive at `folder`, which need not exist yet."""
    return DayArchive(spark, folder, key="id", row_id="sheet_id")


def archive_sheets(sheets: DataFrame, folder: str) -> DayArchive:
    """Append sheets not already in the archive, partitioned by the date each was first received."""
    archive = open_sheet_archive(sheets.sparkSession, folder)
    day = F.col("received_at").cast("date").alias("day")
    archive.add(
        sheets.select("sheet_id", "id", day, *sheets.drop("sheet_id", "id").columns)
    )
    return archive


def archive_sheet_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the sheets, then fetch those for every id ever deleted, pruning partitions that cannot contain them."""
    folder = output or new_scratch_path(spark, "sheet-archive")
    archive = archive_sheets(read_table(spark, data_dir, "score_sheets"), folder)
    return archive.fetch(
        read_table(spark, data_dir, "student_changes").filter("op = 'delete'")
    )
