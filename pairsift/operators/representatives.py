"""Parallel greedy maximal independent set, equivalent to scanning the nodes sequentially in order.

Unlike connected components, which can transitively group unrelated nodes, every dropped node
is directly adjacent to its representative.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.components import to_simple_graph
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.session import choose_task_count
from pairsift.sources.scratch import materialize

# An iteration is considered stalled if it leaves more than this fraction of the remaining edges undecided.
STALLED_SHARE = 0.6
LEAST_WALKED_LINKS = 100_000
MOST_WALKED_LINKS = 1_000_000

# Node states during a partition scan. A dropped node has state -_KEPT.
_KEPT, _OPEN = 1, 0


def greedy_representatives(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, representative), mapping each dropped node to its earliest kept neighbor.

    A node is dropped if it has an earlier kept neighbor. Nodes are processed in their natural sort order, so
    use structs for a custom ranking. A node with no remaining edge to an earlier node is always kept, and
    each iteration drops the neighbors of all such nodes (Blelloch, Fineman and Shun, SPAA 2012). When
    dependency chains stall progress, tasks also scan bounded range partitions in node order.
    """
    graph = remaining = ProfiledTable.of(to_simple_graph(links, a, b), "a", "b")
    dropped = [graph.rows.select("a").limit(0)]
    is_stalled = False
    while count := remaining.measured["rows"]:
        blocked_nodes = remaining.rows.selectExpr("b AS a", "true AS waits").distinct()
        flagged_edges = remaining.join(blocked_nodes, "a", "left")
        dominated = (
            _walk(flagged_edges, count)
            if is_stalled
            else flagged_edges.filter("waits IS NULL")
        )
        dropped.append(materialize(dominated.selectExpr("b AS a").distinct()))
        undecided = remaining.rows
        for endpoint in "ab":
            undecided = chunked_join(
                undecided,
                dropped[-1].toDF(endpoint),
                endpoint,
                "left_anti",
                like=remaining,
            )
        remaining = ProfiledTable.of(undecided, "a", "b")
        is_stalled = remaining.measured["rows"] > STALLED_SHARE * count
    edges_from_kept = graph.join(union_all(dropped), "a", "left_anti")
    return edges_from_kept.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("representative")
    )


def _walk(flagged_edges: DataFrame, count: int) -> DataFrame:
    """Scan each range partition of edges in order and return the `b` nodes that can be dropped based on it alone."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            drop_mask = []
            for node, predecessor, is_blocked in zip(
                *(batch[name].to_pylist() for name in ("later", "earlier", "waits"))
            ):
                predecessor_state = (
                    states.get(predecessor, _OPEN) if is_blocked else _KEPT
                )
                states[node] = min(states.get(node, _KEPT), -predecessor_state)
                drop_mask.append(predecessor_state == _KEPT)
            yield batch.select(["b"]).filter(pa.array(drop_mask, pa.bool_()))

    num_tasks = choose_task_count(
        flagged_edges.sparkSession, count, LEAST_WALKED_LINKS, MOST_WALKED_LINKS
    )
    sorted_edges = flagged_edges.repartitionByRange(
        num_tasks, "b", "a"
    ).sortWithinPartitions("b")
    keyed_edges = sorted_edges.selectExpr(
        "b", "to_json(array(b)) AS later", "to_json(array(a)) AS earlier", "waits"
    )
    return keyed_edges.mapInArrow(scan_partition, flagged_edges.select("b").schema)
