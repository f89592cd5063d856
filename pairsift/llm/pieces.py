"""Process long texts in chunks to bound memory usage.

Arrays with one element per byte or word take tens of times the size of their text. Additive metrics are
therefore computed one chunk at a time, so that a task needs little more memory than the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

from pairsift.llm.arrays import factorize
from pairsift.llm.words import TextBatch

PIECE_BYTES = 2**20

ValueCounts = tuple[np.ndarray, np.ndarray]


def piece_spans(texts: TextBatch, separators: bytes = b"") -> Iterator[tuple[int, int]]:
    """Yield consecutive spans of `PIECE_BYTES` bytes. With `separators`, extend each to the end of its last word."""
    start, size = 0, len(texts.data)
    while start < size:
        end = min(size, start + PIECE_BYTES)
        if separators:
            text_end = int(texts.offsets[np.searchsorted(texts.offsets, end)])
            separator_match = re.compile(b"[%s]" % re.escape(separators)).search(
                memoryview(texts.data), end, text_end
            )
            end = separator_match.start() if separator_match else text_end
        yield start, end
        start = end


def clip_texts(texts: TextBatch, start: int, end: int) -> TextBatch:
    """Clip every text to the batch's byte range [start, end). Texts outside the range become empty."""
    return TextBatch(texts.data[start:end], texts.offsets.clip(start, end) - start)


def pieces(texts: TextBatch, separators: bytes) -> Iterator[TextBatch]:
    """Yield the batch clipped to each of its spans. A batch with no bytes yields a single empty chunk."""
    spans = piece_spans(texts, separators) if len(texts.data) else [(0, 0)]
    return (clip_texts(texts, *span) for span in spans)


def isolate_long_texts(texts: TextBatch) -> Iterator[tuple[TextBatch, bool]]:
    """Yield (sub-batch, is_long) in order, grouping consecutive short texts and isolating each one over `PIECE_BYTES`."""
    is_long = texts.lengths > PIECE_BYTES
    long_indices = np.flatnonzero(is_long)
    bounds = np.unique(
        np.concatenate([[0, len(is_long)], long_indices, long_indices + 1])
    )
    for start, end in zip(bounds, bounds[1:]):
        offsets = texts.offsets[start : end + 1]
        yield TextBatch(
            texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        ), bool(is_long[start])


def count_distinct_values(batches: Iterable[np.ndarray]) -> ValueCounts:
    """Return the distinct values of one or more batches and their counts. Memory scales with the distinct count."""
    partial_counts, num_pending_keys = [], 0
    for values in batches:
        keys, codes = factorize(values)
        partial_counts.append((keys, np.bincount(codes)))
        num_pending_keys += len(keys)
        if num_pending_keys > len(partial_counts[0][0]):
            partial_counts = [_added(partial_counts)]
            num_pending_keys = 0
    return _added(partial_counts)


def _added(partial_counts: list[ValueCounts]) -> ValueCounts:
    values, counts = map(np.concatenate, zip(*partial_counts))
    keys, codes = factorize(values)
    return keys, np.bincount(codes, counts).astype(np.int64)
