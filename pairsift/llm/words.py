"""Vectorized word tokenization and hashing for batches of texts stored in a single byte array."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairsift.llm.arrays import (
    GOLDEN_GAMMA,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TextBatch(NamedTuple):
    """Concatenated byte strings, where text i is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        binary_array = column.cast(pa.large_binary()).fill_null(b"")
        binary_array = (
            binary_array.combine_chunks()
            if isinstance(binary_array, pa.ChunkedArray)
            else binary_array
        )
        if not len(binary_array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextBatch:
        """Extract byte spans, which may overlap, into a new batch with one text per span."""
        return TextBatch(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the texts with byte spans removed. Spans must be sorted, disjoint and each within one text."""
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBatch(
            self.data[~spans_to_mask(len(self.data), starts, ends)],
            self.offsets - removed_bytes,
        )

    def translated(self, table: bytes) -> TextBatch:
        """Return the texts with each byte mapped through a 256-entry lookup table."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )


class WordBatch(NamedTuple):
    """The words of a text batch in order, where text i contains words `offsets[i] : offsets[i + 1]`."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: bytes = WHITESPACE) -> WordBatch:
        """Tokenize the texts into maximal runs of non-separator bytes."""
        is_word_byte = texts.translated(
            bytes(byte not in separators for byte in range(256))
        ).data.view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        hashes = hash_spans(texts.data, starts, ends - starts)
        return cls(texts, starts, ends, hashes, np.searchsorted(starts, texts.offsets))

    @classmethod
    def folded(cls, column: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Lowercase a string column and tokenize it on whitespace and ASCII punctuation."""
        return cls.of(TextBatch.of(pc.utf8_lower(column)), WHITESPACE_AND_PUNCTUATION)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return self.offsets[1:].repeat(self.counts) - np.arange(len(self.hashes))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and the shingle count of each text.

        A text with fewer than `width` words has one shingle of all its words. A text without words has none.
        """
        word_counts = self.counts
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            len(self.hashes) + (width - 1) * len(word_counts), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = self.hashes
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return (
            rolling_hashes(padded_hashes, width)[
                concat_ranges(padded_starts, shingle_counts)
            ],
            shingle_counts,
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the lowest `num_bytes` bytes (at most eight) of values read by `sliding_uint64`."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    windows = sliding_uint64(data)
    hashes = mix64(
        mask_low_bytes(windows[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = long_spans[lengths_to_segment_ids(extra_block_counts)]
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = mask_low_bytes(
        windows[starts[span_ids] + block_offsets], lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks - block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return hashes
