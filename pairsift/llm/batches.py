"""Arrow helpers that split Spark rows into bounded slices for NumPy and convert the results to columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsift.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from pairsift.llm.words import TextBatch

# Small enough that a slice's per-word arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Added to each row's text size so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
# A batch sent to Python is copied several times in off-heap memory, which cannot spill to disk.
BATCH_BYTES = 8_000_000
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array]


class ResultLayout:
    """An input schema with result columns appended. A result column replaces any input column of the same name."""

    def __init__(self, source: StructType, result_ddl: str) -> None:
        result_schema = StructType.fromDDL(result_ddl)
        result_names = {name.lower() for name in result_schema.names}
        self._added = result_schema.names
        self._kept = [
            index
            for index, name in enumerate(source.names)
            if name.lower() not in result_names
        ]
        self.schema = StructType(
            [*(source[index] for index in self._kept), *result_schema]
        )
        self._arrow_schema = to_arrow_schema(self.schema)

    def attach(self, batch: pa.RecordBatch, results: Columns) -> pa.RecordBatch:
        """Return the batch with the result columns appended."""
        columns = [
            *map(batch.column, self._kept),
            *(results[name] for name in self._added),
        ]
        return pa.record_batch(columns, schema=self._arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow`, working around its lack of support for column names that need quoting."""
    configure_arrow_batch_size(df.sparkSession)
    column_names = df.columns

    def apply_with_original_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(batch.rename_columns(column_names) for batch in batches)

    return df.toDF(*(f"_{index}" for index in range(len(column_names)))).mapInArrow(
        apply_with_original_names, schema
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about `BATCH_BYTES`, unless a limit is already configured.

    The setting is not restored because Spark only reads it at execution time. Oversized rows are still sent whole.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused Python workers would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitise_utf8_text() -> Column:
    """Cast the `text` column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices of about `slice_bytes` bytes of text, independent of the input batch boundaries."""

    def iter_indexed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(estimate_row_sizes(batch["text"]))
            slice_ids = offsets[:-1] // slice_bytes
            bytes_seen = offsets[-1]
            for start, length in zip(*find_runs(slice_ids)):
                yield slice_ids[start], batch.slice(start, length)

    for _, chunks in groupby(iter_indexed_chunks(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes, for use in splitting work."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one slice at a time."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_bounded_slices(
                    estimate_row_sizes(texts), SLICE_BYTES
                )
            ]
        )

    return F.arrow_udf(run, return_type)(sanitise_utf8_text())


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Group a batch's sorted spans into one `SPANS_TYPE` value per text, relative to its start, and sum their lengths."""
    list_offsets = np.searchsorted(starts, offsets)
    text_ids = lengths_to_segment_ids(np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_ids], ends - offsets[text_ids]], ["start", "end"]
    )
    total_lengths = np.bincount(text_ids, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans), total_lengths


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Serialise matrix rows to a binary column, which Spark transfers much faster than an array column."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_column_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialise a column produced by `matrix_to_binary_column` back into a matrix."""
    return TextBatch.of(column).data.view(dtype).reshape(len(column), width)
