"""A forest of random-projection trees, searched best-first with a shared priority queue.

Each tree level projects onto a random direction, and each node splits at the median of the
sample vectors that reach it (Hyvönen et al., "Fast nearest neighbor search through sparse random
projections and voting", 2016). Vectors are augmented with an extra coordinate that equalises their
norms, which reduces maximum inner product search to nearest neighbour search (Bachrach et al., RecSys 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from pairsift.llm.arrays import find_runs


@dataclass(frozen=True)
class ProjectionForest:
    """Trees stored as projection vectors `directions[tree, level]` and thresholds `splits[tree, node]`.

    The root is node 1 and node n has children 2n and 2n + 1. Leaf ids run consecutively across all trees.
    """

    directions: np.ndarray
    splits: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Fit the trees on a sample of vectors whose norms are at most `radius`."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1] + 1
        directions = rng.standard_normal((trees, dim, depth))
        if depth <= dim:
            directions = np.linalg.qr(directions).Q
        directions = (
            directions / np.linalg.norm(directions, axis=1, keepdims=True)
        ).transpose(0, 2, 1)
        forest = cls(directions, np.zeros((trees, 1 << depth)), radius)
        augmented = forest._lifted(sample)
        for splits, tree_directions in zip(forest.splits, directions):
            nodes = np.ones(len(sample), np.int64)
            for projections in tree_directions @ augmented.T:
                order = np.lexsort([projections, nodes])
                starts, counts = find_runs(nodes[order])
                lower_median_idx = order[starts + (counts - 1) // 2]
                upper_median_idx = order[starts + counts // 2]
                splits[nodes[lower_median_idx]] = (
                    projections[lower_median_idx] + projections[upper_median_idx]
                ) / 2
                nodes = 2 * nodes + (projections > splits[nodes])
        return forest

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        trees, leaves_per_tree = self.splits.shape
        tree_ids = np.arange(trees)
        nodes = np.ones((len(vectors), trees), np.int64)
        augmented = self._lifted(vectors)
        for level in range(self.depth):
            nodes = 2 * nodes + (
                augmented @ self.directions[:, level].T > self.splits[tree_ids, nodes]
            )
        return (tree_ids - 1) * leaves_per_tree + nodes

    def walks(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Yield one iterator per query over all leaf ids of the forest, in best-first order."""
        scaled_queries = queries * (
            self.radius / np.linalg.norm(queries, axis=1, keepdims=True)
        )
        splits = self.splits.tolist()
        return (
            _walk(splits, (self.directions[:, :, :-1] @ query).tolist())
            for query in scaled_queries
        )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        squared_padding = np.maximum(self.radius**2 - np.square(vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(squared_padding)])


def _walk(splits: list[list[float]], projections: list[list[float]]) -> Iterator[int]:
    """Yield leaf ids best-first across all trees, queuing each skipped branch by the sum of squared margins crossed to reach it."""
    leaves_per_tree = len(splits[0])
    queue = [(0.0, tree, 1) for tree in range(len(splits))]
    while queue:
        distance, tree, node = heappop(queue)
        while node < leaves_per_tree:
            margin = projections[tree][node.bit_length() - 1] - splits[tree][node]
            node = 2 * node + (margin > 0)
            heappush(queue, (distance + margin * margin, tree, node ^ 1))
        yield (tree - 1) * leaves_per_tree + node
