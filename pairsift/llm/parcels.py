"""Shuffle large numbers of small records by packing them into a few Spark rows.

A corpus has about as many word windows as words. With one row per window, the shuffle would be several
times the size of the text, so each task packs all records for a target into a single row, a message
(or parcel), with one binary column per field. Spark groups the messages by target like any other rows.
"""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsift.llm.arrays import (
    assign_buckets,
    factorize,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from pairsift.llm.batches import release_freed_memory
from pairsift.llm.words import TextBatch


class MessageFormat:
    """Schema and serialisation for message rows (target, sender, *fields), given each field's numpy dtype."""

    def __init__(self, **fields: type) -> None:
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["target BIGINT", "sender BIGINT", *(f"{name} BINARY" for name in fields)]
        )

    def with_fields(self, **extra_fields: type) -> MessageFormat:
        """Return a copy of this format with additional fields."""
        return MessageFormat(**self._fields, **extra_fields)

    def pack(self, sender: int, targets: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Pack records into one message per target, preserving their order within each message."""
        order = _argsort_by_target(targets)
        starts, counts = find_runs(targets[order])
        columns = {
            "target": targets[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
        }
        for name, dtype in self._fields.items():
            values = fields[name].astype(dtype, copy=False)[order]
            columns[name] = TextBatch(
                values.view(np.uint8), lengths_to_offsets(counts) * dtype.itemsize
            ).to_arrow()
        return pa.table(columns)

    def unpack(self, parcels: pa.Table) -> SimpleNamespace:
        """Unpack messages into one array per field plus `sender`, ordered by sender."""
        parcels = parcels.sort_by("sender")
        records = {}
        for name, dtype in self._fields.items():
            packed = TextBatch.of(parcels[name])
            records[name], counts = (
                packed.data.view(dtype),
                packed.lengths // dtype.itemsize,
            )
        return SimpleNamespace(
            sender=parcels["sender"].to_numpy().repeat(counts), **records
        )


class KeyLookup:
    """A shard's distinct 64-bit keys, each hash-partitioned to the bucket that handles its lookup.

    A bucket responds to every record in request order. On its next pass the shard rebuilds the same
    lookup and aligns the responses by position, so the keys do not need to be shuffled back.
    """

    def __init__(self, values: np.ndarray, buckets: int) -> None:
        self.keys, self.codes = factorize(values)
        self.targets = assign_buckets(mix64(self.keys), buckets)

    def per_value(self, responses: np.ndarray) -> np.ndarray:
        """Map the unpacked responses back to the original values, returning one response per value."""
        per_key = np.empty_like(responses)
        per_key[_argsort_by_target(self.targets)] = responses
        return per_key[self.codes]


def deliver(
    parcels: DataFrame, receive: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group messages by target, call `receive(target, rows)` on each group, and return the combined results."""

    def process_group(rows: pa.Table) -> pa.Table:
        result = receive(rows["target"][0].as_py(), rows)
        release_freed_memory()
        return result

    return parcels.groupBy("target").applyInArrow(process_group, schema)


def _argsort_by_target(targets: np.ndarray) -> np.ndarray:
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
