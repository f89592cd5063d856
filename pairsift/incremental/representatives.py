"""Incrementally maintained `greedy_representatives` under node and edge inserts, deletes and rank changes.

A node is selected as a representative unless it is adjacent to an earlier selected node, so its status depends
only on its earlier neighbours. An update re-evaluates the nodes adjacent to a change, then the later neighbours
of those whose status flipped, and so on (Censor-Hillel, Haramaty and Karnin, PODC 2016). It converges once no
status flips, regardless of the size of the connected component. Each iteration reads its nodes and edges with
clustered lookups.

A change can also propagate along a long chain, one node per iteration. After `MOST_STEPS` iterations the update
therefore falls back to a full recompute from the stored edges, which gives the same result. It falls back
immediately if a batch affects a large fraction of a large graph, since each iteration would then shuffle nearly
all nodes and edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.representatives import greedy_representatives
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.sources.clustering import MOST_LOOKUPS
from pairsift.sources.scratch import materialize, materialize_with_count
from pairsift.sources.store import VersionedStore

MOST_STEPS = 10
# Above both this fraction of the nodes and the lookup limit, iterating costs more than a full recompute.
MAX_AFFECTED_FRACTION = 0.1

_EDGE_COLUMNS = ["a", "b"]
_NODE_COLUMNS = ["node", "rank", "representative"]
_SORT_KEY_EXPR = "struct(rank, node)"


class StoredRepresentatives:
    """The `nodes` (node, rank, representative) and `links` (a, b) tables of a store. Write only within a commit.

    Nodes are ordered by rank and then by node value. A selected node is its own representative. Edges
    are undirected; self-loops and edges with an endpoint that is not a stored node are ignored.
    """

    def __init__(self, store: VersionedStore) -> None:
        self.store = store

    def create(self, nodes: DataFrame, links: DataFrame) -> None:
        """Compute and store the representatives of all nodes (node, rank), given all edges (a, b)."""
        nodes, count = materialize_with_count(nodes.select("node", "rank"))
        valid_links = (
            _restrict_edges_to_nodes(
                nodes, links.selectExpr(*_EDGE_COLUMNS, "true AS present")
            )
            .filter("present")
            .select(_EDGE_COLUMNS)
        )
        links = self.store.replace("links", valid_links, _EDGE_COLUMNS, cluster_by="a")
        self.store.replace(
            "nodes",
            _decided(nodes, links),
            "node",
            cluster_by="node",
            expected_rows=count,
        )

    def update(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Apply one row (node, rank) per changed node, and one row (a, b, present) per changed edge.

        A null rank deletes a node and its edges. Returns (node, rank, representative, old_rank,
        old_representative) for each changed node. The old values are null for an inserted node,
        and the new values are null for a deleted one.
        """
        nodes = materialize(nodes.select("node", "rank"))
        provisional_expr = "if(rank IS NULL, NULL, coalesce(old_representative, node)) AS representative"
        updates = materialize(
            self._beside_stored(nodes).selectExpr("node", "rank", provisional_expr)
        )
        incident_links = materialize(self._links_from(nodes))
        deleted_links = incident_links.filter("rank IS NULL").selectExpr(
            *_EDGE_COLUMNS, "false"
        )
        merged_links = self._relink(
            materialize(links.select(*_EDGE_COLUMNS, "present").union(deleted_links)),
            updates,
        )

        updates = self._spread(
            union_all(
                [
                    nodes.select("node"),
                    _select_endpoint(incident_links, "b"),
                    _select_endpoint(merged_links, "a"),
                ]
            ),
            updates,
        )
        joined = self._beside_stored(updates)
        changed = joined.filter(
            "NOT (rank <=> old_rank AND representative <=> old_representative)"
        )
        return self.store.merge("nodes", changed, "node", delete_where="rank IS NULL")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return (node, rank, representative) for all nodes, or only for those in the `node` column of `keys`."""
        return (
            self.store.read("nodes")
            if keys is None
            else self.store.lookup("nodes", keys)
        )

    def _relink(self, links: DataFrame, updates: DataFrame) -> DataFrame:
        endpoints = self._current(
            _select_endpoint(links, "a").union(_select_endpoint(links, "b")).distinct(),
            updates,
        ).filter("rank IS NOT NULL")
        return self.store.merge(
            "links",
            _restrict_edges_to_nodes(materialize(endpoints), links),
            _EDGE_COLUMNS,
            delete_where="NOT present",
        )

    def _spread(self, frontier: DataFrame, updates: DataFrame) -> DataFrame:
        """Propagate changes until every node is consistent with its earlier neighbours; return the updated nodes.

        Nodes outside `frontier` must already be consistent.
        """
        for iteration in range(MOST_STEPS + 1):
            frontier, count = materialize_with_count(frontier.distinct())
            if not count:
                return updates
            if count > max(
                MOST_LOOKUPS, MAX_AFFECTED_FRACTION * self.store.row_bound("nodes")
            ):
                break
            if iteration < MOST_STEPS:
                frontier, updates = self._judge(frontier, updates)
        nodes = materialize(
            _upsert_nodes(self.read(), updates)
            .filter("rank IS NOT NULL")
            .select("node", "rank")
        )
        return materialize(
            _decided(nodes, self.store.read("links")).union(
                updates.filter("rank IS NULL")
            )
        )

    def _judge(
        self, frontier: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Re-evaluate each frontier node against its earliest selected neighbour; return the next frontier and all updates."""
        links = ProfiledTable.of(self._links_from(frontier), *_EDGE_COLUMNS)
        current_nodes = materialize(
            self._current(
                frontier.union(_select_endpoint(links.rows, "b")).distinct(), updates
            )
        )
        selected = current_nodes.filter("representative = node").selectExpr(
            "node AS b", f"{_SORT_KEY_EXPR} AS place"
        )
        earliest_selected = (
            links.join(selected, "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("place").alias("rival"))
        )
        representative_expr = f"CASE WHEN rank IS NULL THEN NULL WHEN rival < {_SORT_KEY_EXPR} THEN rival.node ELSE node END"
        evaluated = current_nodes.join(frontier, "node", "left_semi").join(
            earliest_selected, "node", "left"
        )
        evaluated = evaluated.selectExpr(
            "node",
            "rank",
            representative_expr,
            f"({representative_expr} = node) <> (representative = node)",
        )
        other_updates = updates.join(frontier, "node", "left_anti").selectExpr(
            *_NODE_COLUMNS, "false AS has_turned"
        )
        updates = materialize(other_updates.union(evaluated))

        flipped = updates.filter("has_turned").selectExpr(
            "node AS a", f"{_SORT_KEY_EXPR} AS place"
        )
        neighbours = (
            links.join(flipped, "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("place").alias("cause"))
        )
        return neighbours.join(current_nodes, "node").filter(
            f"cause < {_SORT_KEY_EXPR}"
        ).select("node"), updates.select(_NODE_COLUMNS)

    def _links_from(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges (a, b) of the given distinct nodes, joined with the other columns of node `a`."""
        sources = nodes.withColumnRenamed("node", "a")
        return chunked_join(self.store.read("links", near=sources), sources, "a")

    def _current(self, keys: DataFrame, updates: DataFrame) -> DataFrame:
        return _upsert_nodes(self.read(keys), updates)

    def _beside_stored(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(
            self.read(nodes).toDF("node", "old_rank", "old_representative"),
            "node",
            "left",
        )


def symmetrise_edges(links: DataFrame) -> DataFrame:
    """Return each edge (a, b, ...) in both directions, dropping self-loops."""
    endpoints = F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
    return links.filter("a <> b").select(endpoints, *links.drop(*_EDGE_COLUMNS).columns)


def _restrict_edges_to_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return edges (a, b, present) once per direction; an edge stays `present` only if both endpoints are in `nodes`."""
    grouped_links = links.filter("a <> b").groupBy(
        F.least(*_EDGE_COLUMNS).alias("a"), F.greatest(*_EDGE_COLUMNS).alias("b")
    )
    profiled = ProfiledTable.of(
        grouped_links.agg(F.min("present").alias("present")), *_EDGE_COLUMNS
    )
    links = profiled.rows
    for endpoint in _EDGE_COLUMNS:
        links = chunked_join(
            links,
            nodes.selectExpr(f"node AS {endpoint}", f"true AS has_{endpoint}"),
            endpoint,
            "left",
            like=profiled,
        )
    return symmetrise_edges(
        links.selectExpr(
            *_EDGE_COLUMNS, "(present AND has_a AND has_b) <=> true AS present"
        )
    )


def _decided(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the representative of every node (node, rank) from scratch."""
    profiled = ProfiledTable.of(links.filter("a < b"), *_EDGE_COLUMNS)
    ranked_links = profiled.rows
    for endpoint in _EDGE_COLUMNS:
        ranked_links = chunked_join(
            ranked_links,
            nodes.selectExpr(
                f"node AS {endpoint}", f"{_SORT_KEY_EXPR} AS {endpoint}_place"
            ),
            endpoint,
            like=profiled,
        )
    assignments = greedy_representatives(ranked_links, "a_place", "b_place").select(
        "node.node", "representative.node"
    )
    joined = nodes.join(assignments.toDF("node", "chosen"), "node", "left")
    return joined.selectExpr("node", "rank", "coalesce(chosen, node) AS representative")


def _upsert_nodes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        stored.join(updates, "node", "left_anti").select(_NODE_COLUMNS).union(updates)
    )


def _select_endpoint(links: DataFrame, endpoint: str) -> DataFrame:
    return links.select(F.col(endpoint).alias("node"))
