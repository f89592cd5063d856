"""NumPy utilities for hashing, run-length encoding and span operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(
    first_column: np.ndarray, *other_columns: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = mix64(first_column.astype(np.uint64) + GOLDEN_GAMMA)
    for column in other_columns:
        hashes = mix64(hashes + np.atleast_1d(column).astype(np.uint64) * GOLDEN_GAMMA)
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of `width` values starting at each position, zero-padding past the end."""
    window_hashes = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    for multiplier in hash_tuples(np.arange((width - 1).bit_length()), seed) | 1:
        step = min(current_width, width - current_width)
        window_hashes = window_hashes[:-step] * multiplier + window_hashes[step:]
        current_width += step
    return mix64(window_hashes)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to `num_buckets` buckets using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    indices = (starts - lengths.cumsum() + lengths).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.arange(len(lengths)).repeat(lengths)


def find_runs_from_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths from a mask of run starts. The first element must be marked."""
    starts = is_start.nonzero()[0]
    lengths = np.empty_like(starts)
    lengths[:-1], lengths[-1:] = starts[1:], len(is_start)
    lengths -= starts
    return starts, lengths


def find_runs(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_start = np.empty(len(first_column), bool)
    is_start[:1] = True
    np.not_equal(first_column[1:], first_column[:-1], out=is_start[1:])
    for column in other_columns:
        is_start[1:] |= column[1:] != column[:-1]
    return find_runs_from_mask(is_start)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans, but never across a boundary in `offsets`."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.isin(starts, offsets)
    is_start[1:] &= starts[1:] == max_ends[:-1]
    is_start[1:] |= starts[1:] > max_ends[:-1]
    is_start[:1] = True
    run_starts, run_lengths = find_runs_from_mask(is_start)
    return starts[run_starts], max_ends[run_starts + run_lengths - 1]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return (np.arange(len(boundaries) - 1) % 2 == 1).repeat(np.diff(boundaries))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_indices(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `lookup_table`, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(lookup_table))
        .fill_null(-1)
        .to_numpy()
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is less than `limit`."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))
