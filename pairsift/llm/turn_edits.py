"""Column functions that compute the minimum-cost edits needed to make conversation turns alternate.

A valid conversation is either empty, or an optional system turn followed by pairs of user and assistant
turns. Each turn is encoded as a symbol: its role's initial (`s`, `u` or `a`), or `o` for any other role.
The symbol is uppercase if the turn is truncated, and `x` if it must be deleted. `$` ends a conversation.

All sequences in a batch share one grammar, so repeated patterns are computed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsift.llm.arrays import iter_bounded_slices, concat_ranges
from pairsift.llm.transfer import NUM_CELLS, INFINITE_COST, NUM_STATES, TransferMatrices

SYMBOLS = "suaoSUAOx$"
# The state is the last role in the repaired prefix. `$` returns to START, so a complete conversation uses cell 0.
START, SYSTEM, USER, ASSISTANT = range(NUM_STATES)
START_TO_START_CELL = START * NUM_STATES + START

_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
_SYMBOL_CODE_TABLE = bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS))))
_SYMBOLS_PER_GRAMMAR = 2**17
_EDIT_PLAN_SCHEMA = (
    "cost BIGINT, edits ARRAY<STRUCT<edit: STRING, role: STRING, place: INT>>"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; `truncated` is added for each truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or not all(0 <= cost <= 10**6 for cost in astuple(self)):
            raise ValueError(
                f"costs must be between 0 and a million, and inserting must not be free: {self}"
            )


class _EditPath(NamedTuple):
    """An edit script (`audit`) with its cost, its end state and the role that each edit assigns, if any."""

    cost: int
    audit: str
    state: int
    roles: tuple[str | None, ...] = ()

    def then(
        self, edit: str, cost: int, state: int, role: str | None = None
    ) -> _EditPath:
        return _EditPath(
            self.cost + cost, self.audit + edit, state, (*self.roles, role)
        )

    def then_due(self, edit: str, cost: int) -> _EditPath:
        """Append an edit that assigns the next expected role."""
        role = "assistant" if self.state == USER else "user"
        return self.then(edit, cost, _TRANSITIONS[self.state, role[0]], role)


class EditRules:
    """Each symbol's transfer matrix and the edits for each cell. Insertions are attributed to the following turn."""

    def __init__(self, costs: EditCosts) -> None:
        self._matrices = np.full((len(SYMBOLS), NUM_STATES, NUM_STATES), INFINITE_COST)
        edits_by_cell = {}
        for symbol_code, from_state in np.ndindex(len(SYMBOLS), NUM_STATES):
            paths = sorted(
                _enumerate_edit_paths(SYMBOLS[symbol_code], from_state, costs),
                key=lambda path: (path.cost, path.audit),
            )
            best_by_state = {path.state: path for path in reversed(paths)}
            for rank, path in enumerate(
                sorted(best_by_state.values(), key=lambda path: path.audit)
            ):
                self._matrices[symbol_code, from_state, path.state] = (
                    path.cost * NUM_STATES + rank
                )
                edits_by_cell[symbol_code, from_state, path.state] = list(
                    zip(path.audit, path.roles)
                )
        edits_type = pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()}))
        self._edits = pa.array(
            [edits_by_cell.get(cell) for cell in np.ndindex(self._matrices.shape)],
            edits_type,
        )

    def matrix(self, symbols_col: str) -> Column:
        """Return the transfer matrix of each symbol string."""
        return _make_batched_udf(
            lambda batch: _matrices_to_arrow(self._transfers(_encode_symbols(batch))),
            "ARRAY<BIGINT>",
        )(symbols_col)

    def plan(self, symbols_col: str, cell_col: str) -> Column:
        """Return the `cost` and `edits` for one transfer matrix cell; `place` is the index of an edit's symbol."""
        return _make_batched_udf(self._plans, _EDIT_PLAN_SCHEMA)(symbols_col, cell_col)

    def _transfers(self, sequences: list[bytes]) -> TransferMatrices:
        return TransferMatrices(self._matrices, sequences)

    def _plans(self, symbols: pa.Array, cells: pa.Array) -> pa.Array:
        sequences = _encode_symbols(symbols)
        cells = cells.to_numpy()
        transfers = self._transfers(sequences)
        path_cells, offsets = transfers.paths(cells)
        edits_per_symbol = self._edits.take(
            np.frombuffer(b"".join(sequences), np.uint8).astype(np.int32) * NUM_CELLS
            + path_cells
        )
        positions = concat_ranges(0, np.diff(offsets))[
            pc.list_parent_indices(edits_per_symbol)
        ].astype(np.int32)
        edits = pa.StructArray.from_arrays(
            [*edits_per_symbol.flatten().flatten(), positions],
            ["edit", "role", "place"],
        )
        costs = transfers.matrices()[np.arange(len(cells)), cells] // NUM_STATES
        edits_per_sequence = pa.ListArray.from_arrays(
            edits_per_symbol.offsets.take(offsets), edits
        )
        return pa.StructArray.from_arrays(
            [costs, edits_per_sequence], ["cost", "edits"]
        )


def chain_product(matrices_col: str) -> Column:
    """Return the min-plus product of the matrices concatenated in an array column."""
    return _make_batched_udf(
        lambda batch: _matrices_to_arrow(_build_matrix_chains(batch)), "ARRAY<BIGINT>"
    )(matrices_col)


def backtrack_cells(matrices_col: str, cell_col: str) -> Column:
    """Backtrack from one cell of a chain product, returning the cell used in each matrix of the chain."""

    def backtrack_batch(matrices: pa.Array, cells: pa.Array) -> pa.Array:
        path_cells, offsets = _build_matrix_chains(matrices).paths(cells.to_numpy())
        return pa.ListArray.from_arrays(offsets, path_cells)

    return _make_batched_udf(backtrack_batch, "ARRAY<INT>")(matrices_col, cell_col)


def _enumerate_edit_paths(
    symbol: str, from_state: int, costs: EditCosts
) -> Iterator[_EditPath]:
    """Yield every edit path through a symbol that can be part of an optimal repair.

    Two insertions before a turn reach no new state, and an insertion before a deletion can be moved after it.
    """
    prefix = _EditPath(0, "", from_state)
    if symbol == "$":
        while prefix.state not in (START, ASSISTANT):
            prefix = prefix.then_due("I", costs.insert)
        yield prefix._replace(state=START)
        return
    yield prefix.then("D", costs.delete, from_state)
    if symbol != "x":
        penalty = costs.truncated * symbol.isupper()
        for path in prefix, prefix.then_due("I", costs.insert):
            yield path.then_due("R", costs.rerole + penalty)
            if (path.state, symbol.lower()) in _TRANSITIONS:
                yield path.then("K", penalty, _TRANSITIONS[path.state, symbol.lower()])


def _make_batched_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that splits its input into slices small enough for a single grammar."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        slices = iter_bounded_slices(
            length_func(columns[0]).to_numpy(), _SYMBOLS_PER_GRAMMAR
        )
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def _encode_symbols(symbols: pa.Array) -> list[bytes]:
    return [
        sequence.encode().translate(_SYMBOL_CODE_TABLE)
        for sequence in symbols.to_pylist()
    ]


def _build_matrix_chains(matrices: pa.Array) -> TransferMatrices:
    chain_offsets = (
        (matrices.offsets.to_numpy() - matrices.offsets[0].as_py()) // NUM_CELLS
    ).tolist()
    return TransferMatrices(
        matrices.flatten().to_numpy().reshape(-1, NUM_CELLS),
        list(map(range, chain_offsets, chain_offsets[1:])),
    )


def _matrices_to_arrow(transfers: TransferMatrices) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        transfers.matrices().ravel(), NUM_CELLS
    ).cast(pa.list_(pa.int64()))
