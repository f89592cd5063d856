"""NumPy q-gram multisets for batches of texts, used by the two join stages that process every q-gram."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 2**16
_GRAM_BITS = 44
MAX_TEXTS = 2 ** (64 - _GRAM_BITS)
# Fibonacci hashing constant: the odd number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class GramTokens(NamedTuple):
    """Q-gram multisets encoded as sets of 64-bit tokens, one token per q-gram occurrence.

    Text i has `sizes[i]` tokens starting at `starts[i]`. Hash collisions can only overestimate
    similarity, so they cause no false negatives.
    """

    tokens: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], q: int) -> GramTokens:
        """Tokenize at most `MAX_TEXTS` texts, each at least q code points long."""
        sizes = np.fromiter(map(len, texts), np.int64) - (q - 1)
        starts = sizes.cumsum() - sizes
        text_ids = np.arange(len(texts)).repeat(sizes)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        gram_hashes = hash_rows(
            *(
                code_points[offset : len(code_points) - (q - 1) + offset]
                for offset in range(q)
            )
        )
        indices = np.arange(len(text_ids))
        keys = np.sort(
            text_ids.view(np.uint64) << _GRAM_BITS
            | gram_hashes[indices + (q - 1) * text_ids] >> 64 - _GRAM_BITS
        )
        run_start = np.maximum.accumulate(
            indices * np.append(True, keys[1:] != keys[:-1])
        )
        return cls(
            hash_rows(keys & 2**_GRAM_BITS - 1, indices - run_start), starts, sizes
        )

    def sketches(self) -> np.ndarray:
        """Return a 64-bit sketch per text, where each bit is the parity of the token count in one hash bucket."""
        return np.bitwise_xor.reduceat(
            np.uint64(1) << (self.tokens >> 16 & 63), self.starts
        ).view(np.int64)


def intersection_sizes(
    x_texts: Sequence[str], y_texts: Sequence[str], q: int
) -> np.ndarray:
    """Return each pair's exact multiset intersection size. Q-grams are dictionary-encoded, not hashed."""
    text_ids, codes = _encode_grams([*x_texts, *y_texts], q, scopes=len(x_texts))
    is_y, pair_ids = np.divmod(text_ids, len(x_texts))
    y_counts = np.bincount(codes, is_y)
    pair_by_code = np.empty(len(y_counts), np.int64)
    pair_by_code[codes] = pair_ids
    return np.bincount(
        pair_by_code, np.minimum(np.bincount(codes) - y_counts, y_counts), len(x_texts)
    ).astype(np.int32)


def intersection_sizes_by_index(
    texts: Sequence[str], x_indices: np.ndarray, y_indices: np.ndarray, q: int
) -> np.ndarray:
    """Like `intersection_sizes`, for pairs of indices into `texts`. Each text's q-grams are counted only once."""
    text_ids, codes = _encode_grams(texts, q, scopes=1)
    boundaries = np.searchsorted(text_ids, np.arange(1, len(texts)))
    multisets = [
        np.unique(text_codes, return_counts=True)
        for text_codes in np.split(codes, boundaries)
    ]
    x_counts = np.zeros(len(codes), np.int64)
    overlaps = np.empty(len(x_indices), np.int32)
    for x_index, pair_ids in groupby(np.argsort(x_indices).tolist(), x_indices.item):
        x_counts[multisets[x_index][0]] = multisets[x_index][1]
        for pair_id in pair_ids:
            y_codes, y_counts = multisets[y_indices[pair_id]]
            overlaps[pair_id] = np.minimum(x_counts[y_codes], y_counts).sum()
        x_counts[multisets[x_index][0]] = 0
    return overlaps


def _encode_grams(
    texts: Sequence[str], q: int, scopes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each q-gram's text index and dense code. Equal q-grams share a code if the indices match modulo `scopes`."""
    lengths = np.fromiter(map(len, texts), np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_ids, positions = expand_counts(np.maximum(lengths - (q - 1), 0))
    starts = (lengths.cumsum() - lengths)[text_ids] + positions
    codes = text_ids % scopes
    base = int(code_points.max(initial=0)) + 1
    for offset in range(q):
        if codes.max(initial=0) >= 2**62 // base:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + code_points[starts + offset]
    return text_ids, np.unique(codes, return_inverse=True)[1]


def cache_sized_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a column into slices whose q-grams fit in the CPU cache."""
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // _BATCH_BYTES
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with 0 <= j < `counts[i]`, in order, as two arrays."""
    outer_indices = np.arange(len(counts)).repeat(counts)
    return outer_indices, np.arange(len(outer_indices)) - (
        counts.cumsum() - counts
    ).repeat(counts)
