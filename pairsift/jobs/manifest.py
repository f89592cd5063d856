"""Build a manifest of the two input folders to preview which files a run will use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.roster import get_roster_join_side
from pairsift.domain.titles import get_title_join_side
from pairsift.sources.text import read_text_folder


def build_folder_manifest(
    spark: SparkSession, roster_folder: str, titles_folder: str
) -> DataFrame:
    """Return (folder, file_name, side, line_count, byte_count) per non-empty file; `side` is null for ignored files.

    `byte_count` sums each line's UTF-8 length plus one byte for the line terminator.
    """

    def summarise_folder(label: str, folder: str, side: Column) -> DataFrame:
        file_stats = (
            read_text_folder(spark, folder)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(F.octet_length("line") + 1).alias("byte_count"),
            )
        )
        return file_stats.select(
            F.lit(label).alias("folder"),
            "file_name",
            side.alias("side"),
            "line_count",
            "byte_count",
        )

    return summarise_folder("roster", roster_folder, get_roster_join_side()).union(
        summarise_folder("titles", titles_folder, get_title_join_side())
    )
