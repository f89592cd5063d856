"""Build a shared grammar for many sequences with Re-Pair (Larsson and Moffat, "Offline dictionary-based compression")."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

Pair = tuple[int, int]

_BORDER, _ABSORBED = -1, -2


class Grammar(NamedTuple):
    """A grammar stored as arrays indexed by symbol: terminals first, then rules that each join two earlier symbols.

    `lengths` is the number of terminals a symbol expands to, and `heights` is the height of its parse tree.
    `roots[i]` is the symbol that expands to sequence i.
    """

    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    heights: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]], num_terminals: int) -> Grammar:
        """Compress hashable, non-empty sequences of integers below `num_terminals`.

        Once no pair repeats, the remaining symbols of each sequence are merged pairwise into a single root.
        """
        roots = dict.fromkeys(sequences)
        rules, reduced_sequences = re_pair(roots, num_terminals)

        def merge_symbols(symbols: tuple[int, ...]) -> int:
            if len(symbols) == 1:
                return symbols[0]
            rules.append(symbols)
            return num_terminals + len(rules) - 1

        for sequence, reduced in zip(roots, reduced_sequences, strict=True):
            while len(reduced) > 1:
                reduced = [merge_symbols(symbols) for symbols in batched(reduced, 2)]
            roots[sequence] = reduced[0]
        lengths = [1] * num_terminals
        heights = [0] * num_terminals
        for left, right in rules:
            lengths.append(lengths[left] + lengths[right])
            heights.append(1 + max(heights[left], heights[right]))
        left, right = np.array([(0, 0)] * num_terminals + rules).T
        return cls(
            left,
            right,
            np.array(lengths),
            np.array(heights),
            np.array([roots[seq] for seq in sequences]),
        )


def re_pair(
    sequences: Iterable[Sequence[int]], num_terminals: int
) -> tuple[list[Pair], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Returns the rules and the reduced sequences. Symbols are stored in a doubly linked list with an index of
    each pair's positions, so a replacement only touches that pair's occurrences and their neighbours.
    """
    symbols = [_BORDER]
    for sequence in sequences:
        symbols += [*sequence, _BORDER]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: dict[Pair, set[int]] = defaultdict(set)
    heap: list[tuple[int, Pair]] = []
    rules: list[Pair] = []

    def pair_at(pos: int) -> Pair:
        return symbols[pos], symbols[next_pos[pos]]

    def index_pairs(starts: Iterable[int]) -> None:
        updated_pairs = set()
        for pos in starts:
            if min(pair := pair_at(pos)) >= 0:
                pair_positions[pair].add(pos)
                updated_pairs.add(pair)
        for pair in updated_pairs:
            heapq.heappush(heap, (-len(pair_positions[pair]), pair))

    index_pairs(range(len(symbols) - 1))
    while heap and heap[0][0] < -1:
        neg_count, pair = heapq.heappop(heap)
        if len(pair_positions[pair]) < -neg_count:
            heapq.heappush(heap, (-len(pair_positions[pair]), pair))
            continue
        changed_positions = []
        for pos in sorted(pair_positions[pair]):
            if pair_at(pos) == pair:
                right_pos = next_pos[pos]
                for start in prev_pos[pos], pos, right_pos:
                    pair_positions[pair_at(start)].discard(start)
                symbols[pos], symbols[right_pos] = num_terminals + len(rules), _ABSORBED
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                changed_positions += [prev_pos[pos], pos]
        rules.append(pair)
        index_pairs(changed_positions)
    remaining = (symbol for symbol in symbols if symbol != _ABSORBED)
    return rules, [
        list(group)
        for is_border, group in groupby(remaining, _BORDER.__eq__)
        if not is_border
    ]
