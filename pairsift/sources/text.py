"""Readers and writers for line-oriented text.

Wherever a text file is expected, a folder with the same name is also accepted. Its part files, in
name order, are treated as the file's content, so inputs can be written in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.functions.text import substring_after
from pairsift.sources import files
from pairsift.sources.publish import require_complete_output
from pairsift.sources.tables import create_small_df


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file as (line, place), where `place` is a sort key for the original line order."""
    return _scan_text(spark, path).select(_line_column(), _line_position_column())


def read_text_folder(
    spark: SparkSession, folder: str, *, with_place: bool = False
) -> DataFrame:
    """Read all files in a folder as (file_name, line), skipping names that start with `_` or `.`."""
    name_pattern = (
        rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, folder)}}}/([^/]+)"
    )
    extracted_name = F.nullif(
        F.regexp_extract("_metadata.file_path", name_pattern, 1), F.lit("")
    )
    encoded_name = F.replace(
        F.coalesce(extracted_name, "_metadata.file_name"), F.lit("+"), F.lit("%2B")
    )
    position_cols = [_line_position_column()] if with_place else []
    return _scan_text(spark, folder).select(
        F.url_decode(encoded_name).alias("file_name"), _line_column(), *position_cols
    )


def read_named_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files in a folder as (file_name, line), treating missing files as empty."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    file_dfs = [
        _scan_text(spark, f"{folder}/{name}").select(
            F.lit(name).alias("file_name"), _line_column()
        )
        for name in file_names
        if files.exists(spark, f"{folder}/{name}")
    ]
    return (
        union_all(file_dfs)
        if file_dfs
        else create_small_df(spark, [], "file_name STRING, line STRING")
    )


def file_tag(tags_by_file: Mapping[str, str], default: str | None = None) -> Column:
    """Map each row's `file_name` to its tag, falling back to `default` for other files."""
    tag_col = F.lit(default).cast("string")
    for file_name, tag in tags_by_file.items():
        tag_col = F.when(F.col("file_name") == file_name, tag).otherwise(tag_col)
    return tag_col


def read_keyed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read unquoted, headerless CSV with the given schema, failing on a malformed line."""
    return spark.read.csv(
        path, schema=schema, mode="FAILFAST", quote="", recursiveFileLookup=True
    )


def write_lines(df: DataFrame, line_col: Column | str, staging_dir: str) -> None:
    """Write one text line per row to a staging folder. Part files are named in partition order."""
    df.select(line_col).write.mode("append").text(staging_dir)


def read_keyed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed keyed text output as (id, payload, line), splitting on the first tab."""
    require_complete_output(spark, folder)
    return spark.read.text(folder).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("id"),
        substring_after("value", "\t").alias("payload"),
        F.col("value").alias("line"),
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)


def _line_column() -> Column:
    return F.make_valid_utf8("value").alias("line")


def _line_position_column() -> Column:
    """Build a line-order sort key. One task reads each file split sequentially, so a row counter orders its lines."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    ).alias("place")
