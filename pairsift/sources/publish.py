"""Atomic publishing of output directories."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairsift.sources import files

SUCCESS_MARKER = "_SUCCESS"


class IncompleteOutputError(FileNotFoundError):
    """Raised when a required output directory is missing or was never committed."""


def is_output_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a success marker."""
    return files.exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete_output(spark: SparkSession, folder: str) -> None:
    """Raise `IncompleteOutputError` unless the directory contains a success marker."""
    if not is_output_complete(spark, folder):
        raise IncompleteOutputError(f"{folder} is missing or unfinished")


@contextmanager
def publishing(
    spark: SparkSession, folder: str, *, redo: bool = False
) -> Iterator[str]:
    """Yield an empty, hidden staging directory and commit it to `folder` with a single rename on success.

    Committed output is never overwritten. Any other non-empty `folder` is also rejected, unless
    `redo` marks it as partial output from an interrupted run. In that case it is moved to a sibling
    directory prefixed with `_unfinished`.
    """
    if is_output_complete(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished result")
    if not redo and files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    parent_dir = files.parent(spark, folder)
    with files.temporary_folder(spark, parent_dir, "_draft") as staging_dir:
        yield staging_dir
        if not is_output_complete(spark, staging_dir):
            files.write_bytes(spark, f"{staging_dir}/{SUCCESS_MARKER}", b"")
        if files.exists(spark, folder) and not is_output_complete(spark, folder):
            files.rename(
                spark, folder, files.make_unique_path(parent_dir, "_unfinished")
            )
        files.rename(spark, staging_dir, folder)


def publish_table(df: DataFrame, folder: str, *, redo: bool = False) -> DataFrame:
    """Publish `df` atomically as Parquet and return a DataFrame that reads the published files."""
    with publishing(df.sparkSession, folder, redo=redo) as staging_dir:
        df.write.mode("append").parquet(staging_dir)
    return read_published(df.sparkSession, folder, df.schema)


def read_published(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a published Parquet table, failing if it is missing or incomplete."""
    require_complete_output(spark, folder)
    return spark.read.schema(schema).parquet(folder)
