"""Minimum-cost paths through sequences of min-plus matrices, computed once per grammar rule.

Cell (s, t) of a symbol's matrix describes the optimal path through the symbol from state s to state t.
It stores `cost * NUM_STATES + rank`, where the rank orders the edit scripts of the row's cells. No script
in a row is a prefix of another, so comparing ranks breaks ties the same way as comparing full scripts.

Edit scripts are not materialized during the bottom-up pass. Each is stored as a rope: a rule's cell
records the intermediate state between its two children, which identifies one cell of each child.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pairsift.llm.arrays import lengths_to_offsets, find_runs
from pairsift.llm.grammar import Grammar

NUM_STATES = 4
NUM_CELLS = NUM_STATES * NUM_STATES
INFINITE_COST = 2**60


class TransferMatrices:
    """Transfer matrices and backpointers for every grammar rule of a batch of sequences, given the terminal matrices."""

    def __init__(
        self, terminal_matrices: np.ndarray, sequences: Sequence[Sequence[int]]
    ) -> None:
        self.grammar = grammar = Grammar.of(sequences, len(terminal_matrices))
        self._matrices = np.empty(
            (len(grammar.heights), NUM_STATES, NUM_STATES), np.int64
        )
        self._middles = np.zeros_like(self._matrices, np.int8)
        self._matrices[: len(terminal_matrices)] = terminal_matrices.reshape(
            -1, NUM_STATES, NUM_STATES
        )
        rules_by_height = np.argsort(grammar.heights, kind="stable")[
            len(terminal_matrices) :
        ]
        for start, count in zip(*find_runs(grammar.heights[rules_by_height])):
            rules = rules_by_height[start : start + count]
            child_matrices = (
                self._matrices[grammar.left[rules]],
                self._matrices[grammar.right[rules]],
            )
            self._matrices[rules], self._middles[rules] = _min_plus_products(
                *child_matrices
            )

    def matrices(self) -> np.ndarray:
        """Return each sequence's matrix flattened to a row, with cell (s, t) at index `s * NUM_STATES + t`."""
        return self._matrices[self.grammar.roots].reshape(-1, NUM_CELLS)

    def paths(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack from one cell per sequence, returning the cell used at each terminal and the sequence offsets."""
        left, right, lengths, heights, roots = self.grammar
        offsets = lengths_to_offsets(lengths[roots])
        path_cells = np.empty(offsets[-1], np.int32)
        pending = np.stack([roots, offsets[:-1], *np.divmod(cells, NUM_STATES)])
        while pending.size:
            is_terminal = heights[pending[0]] == 0
            _, position, from_state, to_state = pending[:, is_terminal]
            path_cells[position] = from_state * NUM_STATES + to_state
            rule, position, from_state, to_state = pending[:, ~is_terminal]
            mid_state = self._middles[rule, from_state, to_state]
            children = [left[rule], position, from_state, mid_state], [
                right[rule],
                position + lengths[left[rule]],
                mid_state,
                to_state,
            ]
            pending = np.hstack(children)
        return path_cells, offsets.astype(np.int32)


def _min_plus_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-plus products of two stacks of matrices and the intermediate state of each optimal path."""
    mid_state = (left[:, :, :, None] + (right - right % NUM_STATES)[:, None]).argmin(
        axis=2
    )
    rule, from_state, to_state = np.indices(mid_state.shape, sparse=True)
    left_cost, left_rank = np.divmod(left[rule, from_state, mid_state], NUM_STATES)
    right_cost, right_rank = np.divmod(right[rule, mid_state, to_state], NUM_STATES)
    ranks = (left_rank * NUM_STATES + right_rank).argsort(axis=2).argsort(axis=2)
    return (
        np.minimum((left_cost + right_cost) * NUM_STATES, INFINITE_COST) + ranks,
        mid_state,
    )
