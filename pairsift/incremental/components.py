"""Incrementally maintained connected components that merge and split as members are added, moved and removed.

Every member has an id and belongs to at most one node. All members of a node are in the same component
without needing edges between them, regardless of their number. Edges connect nodes, and are retained
while both endpoints have a member. A component is labelled with its minimum id.

Removing a member can split a component, which cannot be detected from the labels alone. An update therefore
recomputes every affected component from the stored edges, and leaves all others unchanged.

To find the affected components without a full scan, the members are stored three times, clustered by id, by
node and by component, and the edges are clustered by their first endpoint. All four tables change in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.operators.components import component_labels
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.sources.scratch import materialize, materialize_with_count
from pairsift.sources.store import VersionedStore

_EDGE_COLUMNS = ["a", "b"]
_MEMBER_TABLE_BY_KEY = {
    "id": "members",
    "node": "members_by_node",
    "component": "members_by_component",
}
_IS_LIVE = "(first_a IS NOT NULL AND first_b IS NOT NULL)"


class StoredComponents:
    """Members (id, node, component) and edges (`links`: a, b) persisted in a store. Write only within a commit."""

    def __init__(self, store: VersionedStore) -> None:
        self.store = store

    def create(self, members: DataFrame, links: DataFrame) -> None:
        """Compute and store the components of all members (id, node), given all edges (a, b)."""
        labelled, links = label_members(
            members, links.selectExpr(*_EDGE_COLUMNS, "true AS is_new")
        )
        self.store.replace(
            "links",
            links.filter(_IS_LIVE).select(_EDGE_COLUMNS),
            _EDGE_COLUMNS,
            cluster_by="a",
        )
        labelled, count = materialize_with_count(labelled)
        for by, table in _MEMBER_TABLE_BY_KEY.items():
            self.store.replace(
                table,
                labelled.dropna(subset=by),
                _key(by),
                cluster_by=by,
                expected_rows=count,
            )

    def update(self, changes: DataFrame, new_links: DataFrame) -> DataFrame:
        """Apply one change (id, node, present) per id; return (id, before, after) where the component changed.

        `new_links` must contain the edges of every node that had no member before. Both inputs are read several times.
        """
        before = materialize(self._touched(changes, new_links))
        after = before.join(changes, "id", "left_anti").unionByName(
            changes.filter("present"), allowMissingColumns=True
        )
        nodes = materialize(before.selectExpr("node AS a").distinct())
        old_links = chunked_join(
            self.store.read("links", near=nodes), nodes, "a", "left_semi"
        )
        all_links = old_links.selectExpr(*_EDGE_COLUMNS, "false AS is_new").union(
            new_links.selectExpr(*_EDGE_COLUMNS, "true")
        )
        labelled, links = label_members(after, all_links)

        self.store.merge(
            "links",
            links.filter(f"is_new = {_IS_LIVE}"),
            _EDGE_COLUMNS,
            delete_where="NOT is_new",
        )
        old = before.withColumnsRenamed(
            {name: f"old_{name}" for name in _MEMBER_TABLE_BY_KEY}
        )
        joined = labelled.join(old, F.expr("id = old_id"), "full")
        changed, count = materialize_with_count(
            joined.filter("NOT (component <=> old_component AND node <=> old_node)")
        )
        for by, table in _MEMBER_TABLE_BY_KEY.items():
            self.store.merge(
                table,
                _rekey_changed_members(changed, by),
                _key(by),
                delete_where="has_left",
                expected_rows=count,
            )
        relabelled = changed.filter("NOT component <=> old_component")
        return relabelled.selectExpr(
            "coalesce(id, old_id) AS id",
            "old_component AS before",
            "component AS after",
        )

    def members(self) -> DataFrame:
        """Return (id, node, component) for all members."""
        return self.store.read("members")

    def members_with(self, keys: DataFrame) -> DataFrame:
        """Look up the members matching `keys`, which must have a single column: `id`, `node` or `component`."""
        (by,) = keys.columns
        distinct_keys = materialize(keys.dropna().distinct())
        candidates = self.store.read(_MEMBER_TABLE_BY_KEY[by], near=distinct_keys)
        return chunked_join(candidates, distinct_keys, by, "left_semi").select(
            *_MEMBER_TABLE_BY_KEY
        )

    def _touched(self, changes: DataFrame, new_links: DataFrame) -> DataFrame:
        """Return the stored members of every component that gains or loses a member, or gains an edge."""
        nodes = changes.select("node").union(
            new_links.select(F.explode(F.array(*_EDGE_COLUMNS)))
        )
        affected = self.members_with(nodes).union(
            self.members_with(changes.select("id"))
        )
        return self.members_with(affected.select("component"))


def label_members(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (id, node, component) per member, and the deduplicated edges with each endpoint's minimum id, if any."""
    members = ProfiledTable.of(members.select("id", "node"), "node")
    nodes = materialize(
        members.rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("id").alias("first"))
    )
    grouped_links = links.groupBy(
        F.least(*_EDGE_COLUMNS).alias("a"), F.greatest(*_EDGE_COLUMNS).alias("b")
    )
    profiled = ProfiledTable.of(
        grouped_links.agg(F.min("is_new").alias("is_new")), *_EDGE_COLUMNS
    )
    links = profiled.rows
    for endpoint in _EDGE_COLUMNS:
        links = chunked_join(
            links,
            nodes.toDF(endpoint, f"first_{endpoint}"),
            endpoint,
            "left",
            like=profiled,
        )
    links = materialize(links)

    components = component_labels(links, "first_a", "first_b").toDF("first", "least")
    labelled = members.join(
        materialize(nodes.join(components, "first", "left")), "node", "left"
    )
    return (
        labelled.selectExpr("id", "node", "coalesce(least, first, id) AS component"),
        links,
    )


def _key(by: str) -> list[str]:
    return sorted({"id", by})


def _rekey_changed_members(altered: DataFrame, by: str) -> DataFrame:
    """Return upserts for the changed members keyed on `by`, plus tombstones for the old key where it changed."""
    tombstones = altered.filter(f"NOT {by} <=> old_{by}").selectExpr(
        *(f"old_{name}" for name in _MEMBER_TABLE_BY_KEY), "true"
    )
    return (
        altered.selectExpr(*_MEMBER_TABLE_BY_KEY, "false AS has_left")
        .union(tombstones)
        .dropna(subset=by)
    )
