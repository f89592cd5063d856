"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, and each of the 255 possible bit prefixes has a
context tree over the preceding bytes. A node counts the zeros and ones seen in its context. Its
weighted probability is the mean of its own Krichevsky-Trofimov (KT) probability and the product of
its children's weighted probabilities, which mixes all context depths. A prediction blends the node
estimates from leaf to root, weighting each by the KT term's share of that node's weighted probability.

An n-gram packs a byte and its context into one integer, with the oldest byte least significant and the
predicted byte most significant. A node's key is a leading 1, then the bit prefix, then the context
from newest to oldest byte, so `key >> 8` is the parent's key.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from pairsift.llm.arrays import factorize

# Levels at this depth and deeper split into independent subtrees. The levels above have at most 255 * 257 nodes.
SUBTREE_DEPTH = 2
DEPTHS = range(SUBTREE_DEPTH, 7)


class TreeLevel(NamedTuple):
    """The tree nodes at one depth, sorted by key."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> TreeLevel:
        """Build a level by aggregating entries by key. If `log_children` is omitted, the nodes are leaves."""
        keys, codes = np.unique(keys, return_inverse=True)
        zeros = np.bincount(codes, zeros)
        ones = np.bincount(codes, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, np.bincount(codes, log_children))
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parents(self) -> TreeLevel:
        """Aggregate these nodes into their parent level."""
        return TreeLevel.of(self.keys >> 8, self.zeros, self.ones, self.log_weighted)

    def blend(
        self, keys: np.ndarray, bits: np.ndarray, child_probability: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit by mixing its node's KT estimate with `child_probability`."""
        node_indices = np.searchsorted(self.keys, keys)
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        kt_weight = self.own_share[node_indices]
        return (
            kt_weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - kt_weight) * child_probability
        )


def build_subtree_roots(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> TreeLevel:
    """Build the nodes at `SUBTREE_DEPTH` from all n-grams in their subtrees and their training counts."""
    roots = [
        _build_subtree_levels(
            *_get_bit_decisions(ngrams, depth, prefix_length), counts, depth
        )[-1]
        for prefix_length in range(8)
    ]
    return TreeLevel(*map(np.concatenate, zip(*roots)))


def compute_code_lengths(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, top_levels: list[TreeLevel]
) -> np.ndarray:
    """Return the code length in bits of each predicted byte. `top_levels` lists the levels above the subtrees, root last."""
    code_lengths = np.zeros(len(ngrams))
    for prefix_length in range(8):
        keys, bits = _get_bit_decisions(ngrams, depth, prefix_length)
        probability = 0.0
        for height, level in enumerate(
            [*_build_subtree_levels(keys, bits, counts, depth), *top_levels]
        ):
            probability = level.blend(keys >> 8 * height, bits, probability)
        code_lengths -= np.log2(probability)
    return code_lengths


def _get_bit_decisions(
    ngrams: np.ndarray, depth: int, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf key and the bit that follows the first `prefix_length` bits of its predicted byte."""
    byte, context = np.divmod(ngrams, 256**depth)
    return (
        256 + byte
    ) >> 8 - prefix_length << 8 * depth | context, byte >> 7 - prefix_length & 1


def _build_subtree_levels(
    keys: np.ndarray, bits: np.ndarray, counts: np.ndarray, depth: int
) -> list[TreeLevel]:
    levels = [TreeLevel.of(keys, counts * (1 - bits), counts * bits)]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, codes = factorize(values)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[codes]
