"""Weighted MinHash signatures whose components collide with probability equal to the weighted Jaccard similarity.

This implements BagMinHash (Ertl, KDD 2018). Weights are discretised into levels 1, 2, 3, ... Each
(element, level) pair has a rate-1 Poisson process, seeded only by the element, and each of its points
is assigned to a random component. A component of a bag's signature is the minimum arrival time of
its points, taken over the levels up to each element's weight.

The processes are hierarchical, so a weight of w needs log w processes instead of w: levels are grouped
into the octaves 1, 2, 3-4, 5-8, ..., one process generates all points of an octave, and uniform random
bits select each point's path down the binary tree over the octave's levels. A process stops once its time
reaches the maximum of its bag's signature, which for all but the smallest bags is after its first point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pairsift.llm.arrays import (
    GOLDEN_GAMMA,
    assign_buckets,
    factorize,
    hash_tuples,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

INFINITE_TIME = np.iinfo(np.int64).max

# Times are fixed-point integers so that sums of inter-arrival times do not depend on the batch size.
_TICKS_PER_UNIT = 2.0**40
_POINTS_PER_STEP = 2**16


class WeightedSets(NamedTuple):
    """A batch of weighted sets. Bag i has the distinct `elements[offsets[i] : offsets[i + 1]]`, with weights >= 1."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> WeightedSets:
        """Build bags from consecutive hashes, `counts[i]` of them for bag i, weighted by frequency."""
        bag_ids = lengths_to_segment_ids(counts)
        keys, codes = factorize(hashes + bag_ids.view(np.uint64) * GOLDEN_GAMMA)
        source_indices = np.empty(len(keys), np.int64)
        source_indices[codes] = np.arange(len(codes))
        return cls(
            hashes[source_indices],
            np.bincount(codes),
            np.searchsorted(bag_ids[source_indices], np.arange(len(counts) + 1)),
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one token per unit of weight, and the bag offsets. Intersection sizes are preserved."""
        tokens = hash_tuples(
            self.elements.repeat(self.weights), concat_ranges(0, self.weights)
        )
        return tokens, lengths_to_offsets(self.weights)[self.offsets]

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                hash_tuples(self.elements, self.weights, seed).cumsum(),
            ]
        )
        return np.diff(prefix_sums[self.offsets])


def signatures(bags: WeightedSets, num_components: int) -> np.ndarray:
    """Return one row of `num_components` arrival times per bag. Rows of empty bags are all `INFINITE_TIME`."""
    min_times = np.full((len(bags.offsets) - 1, num_components), INFINITE_TIME)
    octave_counts = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    element_ids = lengths_to_segment_ids(octave_counts)
    octave_ids = concat_ranges(0, octave_counts)
    level_offsets = 1 << octave_ids >> 1
    level_counts = np.maximum(level_offsets, 1)
    remaining_weights = bags.weights[element_ids] - level_offsets
    bag_ids = lengths_to_segment_ids(np.diff(bags.offsets))[element_ids]
    rng_state = hash_tuples(bags.elements[element_ids], octave_ids)
    current_times = np.zeros(len(rng_state), np.int64)

    while len(rng_state):
        num_points = np.clip(_POINTS_PER_STEP // len(rng_state), 1, num_components)
        next_states = (
            rng_state
            + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        random_bits = mix64(next_states)
        uniform = ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
        times = current_times + (
            np.log(uniform) * (-_TICKS_PER_UNIT / level_counts)
        ).astype(np.int64).cumsum(axis=0)
        point_hashes = mix64(random_bits)
        level_indices = point_hashes.view(np.int64) & level_counts - 1
        masked_times = np.where(level_indices < remaining_weights, times, INFINITE_TIME)
        flat_indices = bag_ids * num_components + assign_buckets(
            point_hashes, num_components
        )
        np.minimum.at(min_times.reshape(-1), flat_indices.ravel(), masked_times.ravel())

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        rng_state = next_states[-1][active]
        current_times = times[-1][active]
        bag_ids = bag_ids[active]
        level_counts = level_counts[active]
        remaining_weights = remaining_weights[active]
    return min_times
