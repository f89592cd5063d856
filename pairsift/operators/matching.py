"""Parallel greedy one-to-one matching, equivalent to scanning the candidate pairs sequentially in order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.components import component_labels
from pairsift.operators.keys import keep_first
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.session import choose_task_count
from pairsift.sources.scratch import materialize

# An iteration is considered stalled if it leaves more than this fraction of the remaining pairs undecided.
STALLED_SHARE = 0.8
LEAST_WALKED_PAIRS = 100_000
MOST_WALKED_PAIRS = 1_000_000

# Endpoint states during a partition scan. A pair's state is the minimum of its two endpoint states.
_TAKEN, _UNKNOWN, _FREE = range(3)


def greedy_matching(
    pairs: DataFrame, x: str, y: str, order_by: Sequence[str]
) -> DataFrame:
    """Accept distinct pairs in order of `order_by`, x and y, skipping any whose x or y is already matched.

    A pair that ranks first for both endpoints is always accepted, so each iteration accepts all such
    pairs and drops those that conflict with them, which resolves high-degree nodes of any size.
    Iterations stall only on chains in which each pair depends on the previous one. After a stall,
    tasks scan bounded range partitions of the remaining pairs, ordered by connected component. A large
    component spans several partitions; each iteration resolves its first partition, plus any pairs
    that the other partitions can decide locally.
    """
    order_by = [*order_by, x, y]
    remaining = ProfiledTable.of(pairs.dropna(subset=[x, y]), x, y)
    accepted = [remaining.rows.limit(0)]
    use_scan = False
    while count := remaining.measured["rows"]:
        matches = (
            _walk(remaining.rows, x, y, order_by, count)
            if use_scan
            else _mutual_best_pairs(remaining.rows, x, y, order_by)
        )
        accepted.append(materialize(matches.select(pairs.columns)))
        undecided = remaining.rows
        for endpoint in (x, y):
            undecided = chunked_join(
                undecided,
                accepted[-1].select(endpoint),
                endpoint,
                "left_anti",
                like=remaining,
            )
        remaining = ProfiledTable.of(undecided, x, y)
        if not use_scan and remaining.measured["rows"] > STALLED_SHARE * count:
            remaining = ProfiledTable.of(
                _with_component_ids(remaining.rows, x, y), x, y
            )
            use_scan = True
    return union_all(accepted)


def _mutual_best_pairs(
    pairs: DataFrame, x: str, y: str, order_by: list[str]
) -> DataFrame:
    return keep_first(pairs, x, order_by).join(
        keep_first(pairs, y, order_by).select(x, y), [x, y], "left_semi"
    )


def _with_component_ids(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Add each pair's connected component ID as `_group`.

    Endpoints are hashed so both sides have the same type. A collision can only merge two components, which is harmless.
    """
    hashed = pairs.withColumns(
        {"_x": F.xxhash64(x, F.lit("x")), "_y": F.xxhash64(y, F.lit("y"))}
    )
    components = component_labels(hashed, "_x", "_y").toDF("_x", "_group")
    return chunked_join(hashed, components, "_x").drop("_x", "_y")


def _walk(
    labeled_pairs: DataFrame, x: str, y: str, order_by: list[str], count: int
) -> DataFrame:
    """Scan each range partition in order and return the pairs that can be accepted from that partition alone."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x_states, y_states = {}, {}
        for batch in batches:
            accept_mask = []
            for x_id, y_id, is_first_x, is_first_y in zip(
                *(batch[name].to_pylist() for name in (x, y, "_x", "_y"))
            ):
                x_states[x_id] = x_states.get(x_id, _FREE if is_first_x else _UNKNOWN)
                y_states[y_id] = y_states.get(y_id, _FREE if is_first_y else _UNKNOWN)
                pair_state = min(x_states[x_id], y_states[y_id])
                if pair_state != _TAKEN:
                    x_states[x_id] = y_states[y_id] = (
                        _TAKEN if pair_state == _FREE else _UNKNOWN
                    )
                accept_mask.append(pair_state == _FREE)
            yield batch.filter(pa.array(accept_mask, pa.bool_()))

    flagged = labeled_pairs
    for endpoint, flag_col in (x, "_x"), (y, "_y"):
        flagged = flagged.join(
            keep_first(labeled_pairs, endpoint, order_by).select(
                x, y, F.lit(True).alias(flag_col)
            ),
            [x, y],
            "left",
        )
    num_tasks = choose_task_count(
        labeled_pairs.sparkSession, count, LEAST_WALKED_PAIRS, MOST_WALKED_PAIRS
    )
    sorted_pairs = (
        materialize(flagged)
        .repartitionByRange(num_tasks, "_group", *order_by)
        .sortWithinPartitions("_group", *order_by)
    )
    return sorted_pairs.mapInArrow(scan_partition, sorted_pairs.schema)
