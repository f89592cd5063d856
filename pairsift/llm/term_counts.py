"""Term frequency and document frequency per group of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.llm.arrays import find_runs
from pairsift.llm.batches import (
    map_batches,
    release_freed_memory,
    iter_text_slices,
    sanitise_utf8_text,
)
from pairsift.llm.words import TextBatch

# Counts are pre-aggregated over this many bytes of text before they are returned to Spark.
_COUNT_BATCH_BYTES = 2**23
# Lowercases A-Z and maps every non-letter ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_TERM_COUNT_SCHEMA = "term STRING, occurrences BIGINT, documents BIGINT"


def count_terms(docs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return (*group_cols, term, occurrences, documents) over the full texts. `group_cols` must not contain nulls.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms are compared
    as strings. Each task shuffles a common term once per group, however many texts contain it.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _COUNT_BATCH_BYTES):
            yield _count_slice(batch, group_cols)
        release_freed_memory()

    schema = StructType(
        [*docs.select(group_cols).schema, *StructType.fromDDL(_TERM_COUNT_SCHEMA)]
    ).toNullable()
    partial_counts = map_batches(
        docs.select(*group_cols, sanitise_utf8_text()), count_partition, schema
    ).filter("term <> ''")
    return partial_counts.groupBy(*group_cols, "term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "documents"))
    )


def _count_slice(batch: pa.RecordBatch, group_cols: list[str]) -> pa.RecordBatch:
    """Count the terms in one batch. Texts that do not start or end with a term also yield the empty term."""
    batch = batch.sort_by([(name, "ascending") for name in group_cols])
    group_starts, group_sizes = find_runs(
        *(batch[name].dictionary_encode().indices.to_numpy() for name in group_cols)
    )
    tokens = pc.ascii_split_whitespace(
        TextBatch.of(batch["text"])
        .translated(_NORMALIZATION_TABLE)
        .to_arrow()
        .view(pa.string())
    )
    terms = tokens.flatten().dictionary_encode()

    term_doc_pairs = (
        terms.indices.to_numpy().astype(np.int64) << 32
        | pc.list_parent_indices(tokens).to_numpy()
    )
    term_doc_pairs.sort()
    run_starts, term_freqs = find_runs(term_doc_pairs)
    term_ids = term_doc_pairs[run_starts] >> 32
    group_ids = group_starts.repeat(group_sizes)[term_doc_pairs[run_starts] & 2**32 - 1]
    run_starts, doc_freqs = find_runs(term_ids, group_ids)
    keys = {
        **{name: batch[name].take(group_ids[run_starts]) for name in group_cols},
        "term": terms.dictionary.take(term_ids[run_starts]),
    }
    return pa.record_batch(
        {
            **keys,
            "occurrences": np.add.reduceat(term_freqs, run_starts),
            "documents": doc_freqs,
        }
    )
