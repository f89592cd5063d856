"""A size-partitioned MinHash index that finds short items inside long texts.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long text even when it is fully
contained. Containment can only be converted to similarity if both sizes are known (Zhu et al., "LSH
Ensemble", VLDB 2016). Items are therefore partitioned by size, texts are split into segments as long as a
partition's largest item, and each partition uses as many hash functions as its worst case requires.

If a text contains a fraction t of an item's q shingles, spread over any number of segments of length s,
then for one hash function the item's MinHash value equals that of some segment with probability at least
t * q / (q + s). A single collision makes the item a candidate, whose containment is then verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairsift.llm.arrays import (
    hash_tuples,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from pairsift.llm.bagminhash import WeightedSets
from pairsift.llm.words import WordBatch

MIN_SEGMENT_LENGTH = 16
_SLOTS_PER_KEY = 16


class _SizePartition(NamedTuple):
    """Sorted MinHash values for the items in one size range. `slots` is a bitmap prefilter on their middle bits."""

    segment: int
    hashes: int
    keys: np.ndarray
    items: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, segment_length: int, item_ids: np.ndarray, minhashes: np.ndarray
    ) -> _SizePartition:
        order = np.argsort(minhashes.ravel())
        slots = np.zeros(1 << (_SLOTS_PER_KEY * minhashes.size).bit_length(), bool)
        slots[_get_slot_indices(minhashes, slots)] = True
        return cls(
            segment_length,
            len(minhashes),
            minhashes.ravel()[order],
            np.tile(item_ids, len(minhashes))[order],
            slots,
        )

    def agreements(
        self, minhashes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text ID, item IDs) for each text with a segment that shares a MinHash value with those items."""
        minhashes = minhashes[: self.hashes].ravel()
        probe_indices = np.flatnonzero(
            self.slots[_get_slot_indices(minhashes, self.slots)]
        )
        key_starts, key_ends = (
            np.searchsorted(self.keys, minhashes[probe_indices], side)
            for side in ("left", "right")
        )
        hits = np.unique(
            np.column_stack(
                [
                    text_ids[probe_indices % len(text_ids)],
                    key_starts,
                    key_ends - key_starts,
                ]
            )[key_ends > key_starts],
            axis=0,
        )
        for run_start, run_length in zip(*find_runs(hits[:, 0])):
            hit_text_ids, key_starts, key_counts = hits[
                run_start : run_start + run_length
            ].T
            yield hit_text_ids[0], np.unique(
                self.items[concat_ranges(key_starts, key_counts)]
            )


class ContainmentIndex:
    """A containment index over a string column, with each item stored as a set of normalised word shingles."""

    def __init__(
        self,
        items: pa.ChunkedArray,
        threshold: Fraction,
        shingle_words: int,
        miss_rate: float,
    ) -> None:
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.shingles, _, self.offsets = WeightedSets.of(
            *WordBatch.folded(items).shingles(shingle_words)
        )
        self.sizes = np.diff(self.offsets)
        segment_lengths = np.where(
            self.sizes > 0,
            np.maximum(1 << np.frexp(self.sizes - 1)[1], MIN_SEGMENT_LENGTH),
            0,
        )
        self.partitions = []
        for segment_length in np.unique(segment_lengths[segment_lengths > 0]).tolist():
            item_ids = np.flatnonzero(segment_lengths == segment_length)
            sizes = self.sizes[item_ids]
            min_size = self.sizes[item_ids].min()
            num_hashes = math.ceil(
                math.log(
                    miss_rate,
                    1 - float(threshold) * min_size / (min_size + segment_length),
                )
            )
            item_shingles, starts = (
                self.shingles[concat_ranges(self.offsets[item_ids], sizes)],
                lengths_to_offsets(sizes)[:-1],
            )
            minhashes = np.stack(
                [
                    np.minimum.reduceat(item_shingles * multiplier, starts)
                    for multiplier in _generate_hash_multipliers(num_hashes)
                ]
            )
            self.partitions.append(
                _SizePartition.of(segment_length, item_ids, minhashes)
            )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return rows (text ID, item ID, shared shingle count) for pairs whose containment meets the threshold."""
        shingles, counts = WordBatch.folded(texts).shingles(self.shingle_words)
        matches = [np.zeros((0, 3), np.int64)]
        offsets = lengths_to_offsets(counts)
        for text_id, item_ids in self._candidates(shingles, counts):
            sizes = self.sizes[item_ids]
            text_shingles = shingles[offsets[text_id] : offsets[text_id + 1]]
            is_in_text = np.isin(
                self.shingles[concat_ranges(self.offsets[item_ids], sizes)],
                text_shingles,
            )
            shared_counts = np.bincount(
                lengths_to_segment_ids(sizes)[is_in_text], minlength=len(item_ids)
            )
            is_contained = (
                shared_counts * self.threshold.denominator
                >= sizes * self.threshold.numerator
            )
            matches.append(
                np.column_stack(
                    [np.full(len(item_ids), text_id), item_ids, shared_counts]
                )[is_contained]
            )
        return np.concatenate(matches)

    def _candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidates per text, hashing the shortest segments once and merging their signatures for longer ones."""
        if not self.partitions or not len(shingles):
            return
        indices, counts = _split_into_segments(counts, MIN_SEGMENT_LENGTH)
        segment_shingles = shingles[indices]
        segment_length = MIN_SEGMENT_LENGTH
        multipliers = _generate_hash_multipliers(
            max(partition.hashes for partition in self.partitions)
        )
        minhashes = np.stack(
            [(segment_shingles * multiplier).min(axis=0) for multiplier in multipliers]
        )
        for partition in self.partitions:
            while segment_length < partition.segment:
                (left, right), counts = _split_into_segments(counts, 2)
                minhashes = np.minimum(
                    minhashes.take(left, axis=1), minhashes.take(right, axis=1)
                )
                segment_length = 2 * segment_length
            yield from partition.agreements(minhashes, lengths_to_segment_ids(counts))


class MultiWidthIndex:
    """One containment index per shingle width. An item shorter than `shingle_words` becomes a single shingle."""

    def __init__(
        self,
        items: pa.ChunkedArray,
        threshold: Fraction,
        shingle_words: int,
        miss_rate: float,
    ) -> None:
        widths = np.minimum(WordBatch.folded(items).counts, shingle_words)
        self.sizes = np.zeros(len(widths), np.int64)
        self._indexes = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_ids = np.flatnonzero(widths == width)
            index = ContainmentIndex(items.take(item_ids), threshold, width, miss_rate)
            self.sizes[item_ids] = index.sizes
            self._indexes.append((item_ids, index))

    def search(self, texts: pa.Array) -> np.ndarray:
        """Search every index and return the matches in the same format as `ContainmentIndex.search`."""
        matches = [np.zeros((0, 3), np.int64)]
        for item_ids, index in self._indexes:
            text_ids, local_item_ids, shared_counts = index.search(texts).T
            matches.append(
                np.column_stack([text_ids, item_ids[local_item_ids], shared_counts])
            )
        return np.concatenate(matches)


def _split_into_segments(
    counts: np.ndarray, segment_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive lists into segments, returning a column of indices per segment and the segment count per list.

    The last segment of each list is padded by repeating its last index.
    """
    segment_counts = -(-counts // segment_length)
    offsets = lengths_to_offsets(counts)
    starts = offsets[:-1].repeat(segment_counts) + segment_length * concat_ranges(
        0, segment_counts
    )
    return (
        np.minimum(
            starts + np.arange(segment_length)[:, None],
            offsets[1:].repeat(segment_counts) - 1,
        ),
        segment_counts,
    )


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a different permutation of well-mixed hashes."""
    return hash_tuples(np.arange(count)) | 1


def _get_slot_indices(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return values.view(np.int64) >> 16 & len(slots) - 1
