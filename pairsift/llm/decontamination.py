"""Find and drop documents that contain benchmark items.

The benchmark is measured and indexed in blocks of bounded size. Each block's index is sent to the
tasks that scan the documents, so the corpus is never shuffled, regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.llm.batches import (
    ROW_OVERHEAD_BYTES,
    map_batches,
    iter_text_slices,
    sanitise_utf8_text,
)
from pairsift.llm.containment import MultiWidthIndex
from pairsift.operators.joins import lookup_join
from pairsift.sources.scratch import checkpoint_partitions, materialize

_LEAKS_SCHEMA = "doc_id BIGINT, item_id BIGINT, shared_shingles BIGINT, item_shingles BIGINT, containment DOUBLE"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for matching documents against benchmark items.

    A document contains an item if it has at least a `threshold` fraction of the item's distinct word
    shingles. Words are lowercased and stripped of ASCII punctuation, so reformatted copies still match.
    `miss_rate` bounds the false negative probability for an item whose containment is exactly at the
    threshold. `block_bytes` is the amount of benchmark text indexed at a time and does not affect results.
    """

    threshold: Fraction | float | str = Fraction(4, 5)
    shingle_words: int = 5
    miss_rate: float = 1e-7
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.block_bytes) > 0
        ):
            raise ValueError(
                f"shares must be between 0 and 1 and counts positive: {self}"
            )


DEFAULT_CONTAINMENT = ContainmentConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = DEFAULT_CONTAINMENT,
) -> DataFrame:
    """Return (doc_id, item_id, shared_shingles, item_shingles, containment) for each item found in a document.

    `benchmark` has columns (item_id, text). Duplicate benchmark rows count once, while duplicate documents
    are each reported. Texts are never truncated. Null texts and texts without words match nothing, and an
    item shorter than a shingle matches wherever its words appear consecutively. Null ids are preserved.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitise_utf8_text())
    block_leaks = []
    for item_ids, index, is_last in _iter_indexed_blocks(benchmark, containment):
        leaks = _find_block_leaks(docs, item_ids, index)
        block_leaks.append(leaks if is_last else checkpoint_partitions(leaks))
    return union_all(block_leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = DEFAULT_CONTAINMENT,
) -> DataFrame:
    """Return the rows with no `find_leaks` match, keeping all columns. Rows are filtered by text, not by id."""
    docs = docs.withColumn("text", sanitise_utf8_text())
    contaminated_digests = []
    for _, index, is_last in _iter_indexed_blocks(benchmark, containment):
        if not is_last:
            contaminated_digests.append(
                materialize(
                    _drop_block_leaks(docs.select("text"), index, leaking=True).select(
                        _hash_text()
                    )
                )
            )
    clean_docs = _drop_block_leaks(docs, index, leaking=False)
    if not contaminated_digests:
        return clean_docs
    hashed_docs = clean_docs.select(F.struct("*").alias("document"), _hash_text())
    return lookup_join(
        hashed_docs, union_all(contaminated_digests).distinct(), "digest", "left_anti"
    ).select("document.*")


def _hash_text() -> Column:
    """Return the SHA-256 digest of `text`, the join key for texts that matched an earlier benchmark block."""
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _iter_indexed_blocks(
    benchmark: DataFrame, containment: ContainmentConfig
) -> Iterator[tuple[pa.Array, MultiWidthIndex, bool]]:
    """Yield (item_ids, index, is_last) for each benchmark block. Finish processing a block before advancing."""
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), sanitise_utf8_text())
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = max(1, math.ceil(total_bytes / containment.block_bytes))
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = MultiWidthIndex(
            block["text"],
            containment.threshold,
            containment.shingle_words,
            containment.miss_rate,
        )
        yield block["item_id"].combine_chunks(), index, block_id == num_blocks - 1


def _find_block_leaks(
    docs: DataFrame, item_ids: pa.Array, index: MultiWidthIndex
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            doc_indices, item_indices, shared_shingles = index.search(batch["text"]).T
            ids = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": item_ids.take(item_indices),
            }
            item_shingles = index.sizes[item_indices]
            counts = {
                "shared_shingles": shared_shingles,
                "item_shingles": item_shingles,
            }
            yield pa.record_batch(
                {**ids, **counts, "containment": shared_shingles / item_shingles}
            )

    return docs.mapInArrow(search_batches, _LEAKS_SCHEMA)


def _drop_block_leaks(
    docs: DataFrame, index: MultiWidthIndex, *, leaking: bool
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield batch.filter(
                np.isin(
                    np.arange(len(batch)),
                    index.search(batch["text"])[:, 0],
                    invert=not leaking,
                )
            )

    return map_batches(docs, filter_batches, docs.schema)
