"""Test that incremental component and person merges and splits match a full recompute and only reprocess affected components."""

import random
from datetime import datetime

import pytest

from pairsift.incremental import components, index
from pairsift.incremental.components import StoredComponents
from pairsift.incremental.persons import PersonMapping
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import create_small_df
from tests.support import (
    to_multiset,
    record_return_values,
    get_scan_metrics,
    snapshot_mtimes,
    create_input_df,
)

# Synthetic names, each within the distance threshold of only its neighbours in the list.
SIMILAR_NAME_CHAIN = [
    f"Wilhelmina Oberlindacher{suffix}" for suffix in ("", "abc", "abcdef", "abcdefghi")
]


def label_connected_components(node_by_id, edges):
    """Map each id to the smallest id in its connected component."""
    labels = {}
    for root_id in sorted(node_by_id):
        queue = [] if root_id in labels else [root_id]
        for member_id in queue:
            labels[member_id] = root_id
            neighbours = {
                node_by_id[member_id],
                *(
                    endpoint
                    for edge in edges
                    if node_by_id[member_id] in edge
                    for endpoint in edge
                ),
            } - {None}
            queue += [
                other_id
                for other_id, node in node_by_id.items()
                if node in neighbours and other_id not in queue
            ]
    return labels


def diff_mappings(before, after):
    return to_multiset(
        (key, before.get(key), after.get(key))
        for key in before | after
        if before.get(key) != after.get(key)
    )


def test_random_updates_match_full_recompute_and_relabel_only_affected_components(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    node_choices = [None, *range(240)]
    edges = {
        (node, node + rng.randrange(1, 3)) for node in rng.choices(range(240), k=260)
    }
    node_by_id = {member_id: rng.choice(node_choices) for member_id in range(400)}

    def get_incident_edges(new_nodes):
        randomly_oriented_edges = [
            edge[:: rng.choice([1, -1])] for edge in edges if new_nodes & {*edge}
        ]
        return create_small_df(spark, randomly_oriented_edges, "a INT, b INT")

    stored_components = StoredComponents(VersionedStore(spark, str(tmp_path)))
    with stored_components.store.commit():
        stored_components.create(
            create_small_df(spark, list(node_by_id.items()), "id BIGINT, node INT"),
            get_incident_edges({*node_by_id.values()}),
        )
    relabel_results = record_return_values(monkeypatch, components, "label_members")
    for _ in range(2):
        updates = [
            (member_id, rng.choice(node_choices), rng.random() < 0.5)
            for member_id in rng.sample(range(-40, 400), 24)
        ]
        labels_before = label_connected_components(node_by_id, edges)
        existing_nodes = {*node_by_id.values()}
        node_by_id |= {member_id: node for member_id, node, _ in updates}
        node_by_id = {
            member_id: node
            for member_id, node in node_by_id.items()
            if (member_id, node, False) not in updates
        }
        with stored_components.store.commit():
            updates_df = create_small_df(
                spark, updates, "id BIGINT, node INT, present BOOLEAN"
            )
            diff_df = stored_components.update(
                updates_df, get_incident_edges({*node_by_id.values()} - existing_nodes)
            )
        labels_after = label_connected_components(node_by_id, edges)
        assert to_multiset(diff_df) == diff_mappings(labels_before, labels_after)
        assert to_multiset(stored_components.members()) == to_multiset(
            (member_id, node, labels_after[member_id])
            for member_id, node in node_by_id.items()
        )
        assert to_multiset(
            stored_components.store.read("members_by_component")
        ) == to_multiset(stored_components.members())
        assert to_multiset(
            stored_components.store.read("members_by_node")
        ) == to_multiset(stored_components.members().dropna())
        assert relabel_results[-1][0].count() < 0.7 * len(node_by_id)
    assert to_multiset(stored_components.store.read("links")) == to_multiset(
        edge for edge in edges if {*edge} <= {*node_by_id.values()}
    )


def test_small_update_scans_small_fraction_of_members_and_edges(
    spark, tmp_path, monkeypatch
):
    def build_node_expr(id_expr):
        return f"named_struct('byear', 1990, 'text', string({id_expr}))"

    stored_components = StoredComponents(VersionedStore(spark, str(tmp_path)))
    ids_df = spark.range(120_000)
    with stored_components.store.commit():
        edges_df = ids_df.filter("id % 3 > 0").selectExpr(
            f"{build_node_expr('id - 1')} AS a", f"{build_node_expr('id')} AS b"
        )
        stored_components.create(
            ids_df.selectExpr("id", f"{build_node_expr('id')} AS node"), edges_df
        )
    lookup_dfs = record_return_values(monkeypatch, VersionedStore, "read")
    with stored_components.store.commit():
        mid_chain_delete_df = spark.range(301, 302).selectExpr(
            "id", f"{build_node_expr('id')} AS node", "false AS present"
        )
        assert to_multiset(
            stored_components.update(mid_chain_delete_df, edges_df.limit(0))
        ) == to_multiset([(301, 300, None), (302, 300, 302)])
    assert len(lookup_dfs) == 4 and all(
        0 < get_scan_metrics(df)[1] < 12_000 for df in lookup_dfs
    )


def test_person_mapping_splits_and_merges_with_atomic_idempotent_updates(
    spark, tmp_path, monkeypatch
):
    def make_changes_df(hour, *rows):
        timestamp = datetime(2025, 3, 1, hour)
        return create_input_df(
            spark,
            "student_changes",
            [(10 * hour + i, *row, timestamp, timestamp) for i, row in enumerate(rows)]
            * 2,
        )

    def open_mapping():
        return PersonMapping(spark, str(tmp_path))

    students = [
        (student_id, name, 1990)
        for student_id, name in enumerate(SIMILAR_NAME_CHAIN, 1)
    ] + [(5, f" {SIMILAR_NAME_CHAIN[3]}", 1990), (6, None, 1990)]
    students += [
        (20, SIMILAR_NAME_CHAIN[0], 1991),
        (21, SIMILAR_NAME_CHAIN[1], 1991),
        (30, SIMILAR_NAME_CHAIN[0], None),
        (31, SIMILAR_NAME_CHAIN[0], None),
    ]
    expected_initial = {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 6,
        20: 20,
        21: 20,
        30: 30,
        31: 31,
    }
    open_mapping().create(create_input_df(spark, "students", students))

    split_changes_df = make_changes_df(
        2,
        (2, "delete", None, None),
        (4, "upsert", "x", 1990),
        (6, "upsert", f"{SIMILAR_NAME_CHAIN[0]}s", 1990),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredComponents, "update", lambda *_: 1 / 0)
        open_mapping().apply(split_changes_df)
    assert dict(open_mapping().read().collect()) == expected_initial

    candidate_dfs = record_return_values(monkeypatch, index, "with_texts")
    expected_after_split = {
        student_id: person_id
        for student_id, person_id in (
            expected_initial | {3: 3, 4: 4, 5: 3, 6: 1}
        ).items()
        if student_id != 2
    }
    assert to_multiset(open_mapping().apply(split_changes_df)) == diff_mappings(
        expected_initial, expected_after_split
    )
    assert {row.x for row in candidate_dfs[0].collect()} == {
        f"{SIMILAR_NAME_CHAIN[0]}s"
    }

    version_mtimes = snapshot_mtimes(tmp_path / "versions")
    assert (
        open_mapping()
        .apply(
            split_changes_df.union(
                make_changes_df(1, (2, "upsert", SIMILAR_NAME_CHAIN[1], 1990))
            )
        )
        .collect()
        == []
    )
    assert snapshot_mtimes(tmp_path / "versions") == version_mtimes

    expected_after_merge = expected_after_split | dict.fromkeys([-9, 1, 3, 5, 6], -9)
    assert to_multiset(
        open_mapping().apply(
            make_changes_df(3, (-9, "upsert", SIMILAR_NAME_CHAIN[1], 1990))
        )
    ) == diff_mappings(expected_after_split, expected_after_merge)
    assert dict(open_mapping().read().collect()) == expected_after_merge
    registrations_df = open_mapping().registrations_of(
        create_small_df(spark, [(21,), (21,), (31,), (2,), (None,)], "id BIGINT")
    )
    assert to_multiset(registrations_df) == to_multiset([(20, 20), (21, 20), (31, 31)])


def test_signature_count_is_sized_per_birth_year_block(spark, tmp_path):
    name_expr = "base64(unhex(md5(string(id)))) AS name"
    mapping = PersonMapping(spark, str(tmp_path))
    mapping.create(
        spark.range(230_000).selectExpr("id", name_expr, "int(1960 + id % 40) AS byear")
    )
    assert mapping.store.row_bound("signatures") <= 13 * 230_000
