"""Input table schemas and readers. Each table is `<folder>/<name>.parquet`, a file or a folder of part files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "roster_lines": "line_id BIGINT, file_name STRING, line STRING",
    "students": "id BIGINT, name STRING, byear INT",
    "scores": "line_id BIGINT, id BIGINT, s1 INT, s2 INT, s3 INT, extra STRING",
    "score_sheets": (
        "sheet_id BIGINT, id BIGINT, name STRING, byear INT, s1 INT, s2 INT, s3 INT,"
        " sat_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "student_changes": (
        "change_id BIGINT, id BIGINT, op STRING, name STRING, byear INT,"
        " changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "title_lines": "line_id BIGINT, file_name STRING, line STRING",
    "title_changes": (
        "change_id BIGINT, file_name STRING, op STRING, line STRING,"
        " changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "title_searches": "search_id BIGINT, phrase STRING, searched_at TIMESTAMP_NTZ",
    "title_reviews": "review_id BIGINT, title_x STRING, title_y STRING, is_same BOOLEAN",
    "documents": "doc_id BIGINT, text STRING",
    "customer": "c_custkey BIGINT, c_name STRING, c_mktsegment STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderpriority STRING",
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_returnflag STRING"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, *, batch_bytes: int = 100 * 2**30
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new part files as they arrive.

    A backlog is processed in micro-batches of at most `batch_bytes`, which limits reprocessing after a crash.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job's counters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
