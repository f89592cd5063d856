"""Tests that the stored representatives and catalogue match a full recomputation after every update."""

import random
from collections import Counter
from datetime import datetime

import pytest

from pairsift.functions.text import TRIM_CHARS
from pairsift.incremental import index, representatives
from pairsift.incremental.catalogue import TitleCatalogue, title_catalogue_refresh
from pairsift.incremental.representatives import StoredRepresentatives
from pairsift.sources import store
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import create_small_df
from pairsift.streaming.catalogue import stream_title_catalogue
from tests.support import (
    to_multiset,
    column,
    record_return_values,
    get_scan_metrics,
    snapshot_mtimes,
    create_input_df,
    write_tables,
)
from tests.test_catalogue import brute_force_catalogue, assign_representatives

NODES = "node BIGINT, rank INT"
LINKS = "a BIGINT, b BIGINT, present BOOLEAN"


def replay_catalogue_changes(lines, changes, reviews):
    """Replay the changes in order and return a mapping of title to (canonical, line_count)."""
    initial_counts = Counter(
        (file_name == "s2.txt", line.strip(TRIM_CHARS)) for _, file_name, line in lines
    )
    counts = initial_counts.copy()
    for _, file_name, op, line, *_ in sorted(
        changes, key=lambda change: (change[4], change[0])
    ):
        key = file_name == "s2.txt", line.strip(TRIM_CHARS)
        counts[key] = 0 if op == "remove" else max(1, initial_counts[key])
    catalogue_rows = brute_force_catalogue(
        [title for _, title in counts.elements()], reviews
    )
    return {title: (canonical, count) for title, canonical, count in catalogue_rows}


def diff_catalogues(before, after):
    states = (
        (title, before.get(title, (None, 0)), after.get(title, (None, 0)))
        for title in before | after
    )
    return to_multiset(
        (title, old[0], new[0], old[1], new[1])
        for title, old, new in states
        if old != new
    )


def states_to_rows(states):
    return to_multiset((key, *state) for key, state in states.items())


@pytest.mark.parametrize("most_steps", [10, 1])
def test_update_handles_inserts_deletes_and_rank_changes(
    spark, tmp_path, monkeypatch, most_steps
):
    def compute_expected_states():
        assignments = assign_representatives(
            sorted(ranks, key=lambda node: (ranks[node], node)), edges
        )
        return {node: (rank, assignments[node]) for node, rank in ranks.items()}

    def make_random_edges(count):
        return {tuple(sorted(rng.choices(range(220), k=2))) for _ in range(count)}

    monkeypatch.setattr(representatives, "MOST_STEPS", most_steps)
    stored = StoredRepresentatives(VersionedStore(spark, str(tmp_path)))
    rng = random.Random(most_steps)
    ranks = {node: rng.randrange(4) for node in range(200)} | {0: -1}
    edges = make_random_edges(260) | {(0, leaf) for leaf in range(0, 200, 3)}
    with stored.store.commit():
        stored.create(
            create_small_df(spark, ranks.items(), NODES),
            create_small_df(spark, edges, "a BIGINT, b BIGINT"),
        )
    before, edges = compute_expected_states(), {
        edge for edge in edges if {*edge} <= {*ranks}
    }
    assert to_multiset(stored.read()) == states_to_rows(before)

    rank_updates = {
        rng.randrange(220): rng.choice([None, 0, 1, 2, 3]) for _ in range(40)
    } | {0: 9}
    edge_updates = dict.fromkeys(make_random_edges(25), True) | dict.fromkeys(
        rng.sample(sorted(edges), 25), False
    )
    rebuilds = record_return_values(monkeypatch, representatives, "_decided")
    with stored.store.commit():
        edge_updates_df = create_small_df(
            spark, [(b, a, present) for (a, b), present in edge_updates.items()], LINKS
        )
        diff_df = stored.update(
            create_small_df(spark, rank_updates.items(), NODES), edge_updates_df
        )
    ranks = {
        node: rank for node, rank in (ranks | rank_updates).items() if rank is not None
    }
    edges = {
        edge
        for edge in edges | {*edge_updates}
        if edge_updates.get(edge, True) and len({*edge} & {*ranks}) == 2
    }
    after = compute_expected_states()
    null_state = (None, None)
    changed_nodes = (
        node for node in before | after if before.get(node) != after.get(node)
    )
    assert to_multiset(diff_df) == to_multiset(
        (node, *after.get(node, null_state), *before.get(node, null_state))
        for node in changed_nodes
    )
    assert to_multiset(stored.read()) == states_to_rows(after)
    assert to_multiset(stored.store.read("links")) == to_multiset(
        [*edges, *(edge[::-1] for edge in edges)]
    )
    assert len(rebuilds) == (most_steps == 1)


def test_update_in_large_component_scans_only_local_neighbourhood(
    spark, tmp_path, monkeypatch
):
    stored = StoredRepresentatives(VersionedStore(spark, str(tmp_path)))
    ids_df = spark.range(120_000)
    with stored.store.commit():
        stored.create(
            ids_df.selectExpr("id AS node", "int(id % 3) AS rank"),
            ids_df.selectExpr("id a", "id + 1 b"),
        )
    lookup_dfs = record_return_values(monkeypatch, store, "read_clustered")
    with stored.store.commit():
        diff_df = stored.update(
            create_small_df(spark, [(300, None)], NODES),
            create_small_df(spark, [], LINKS),
        )
    assert to_multiset(diff_df) == to_multiset(
        [(299, 2, 299, 2, 300), (300, None, None, 0, 300), (301, 1, 301, 1, 300)]
    )
    assert 0 < max(get_scan_metrics(df)[1] for df in lookup_dfs) < 15_000


def test_large_batch_falls_back_to_full_recomputation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(representatives, "MOST_LOOKUPS", 10)
    stored = StoredRepresentatives(VersionedStore(spark, str(tmp_path)))
    edges = [(n, n + 1) for n in range(90) if n % 3 < 2]
    with stored.store.commit():
        nodes_df = create_small_df(spark, [(node, 0) for node in range(90)], NODES)
        stored.create(nodes_df, create_small_df(spark, edges, "a BIGINT, b BIGINT"))
    incremental_steps = record_return_values(
        monkeypatch, StoredRepresentatives, "_judge"
    )
    middle_nodes = range(1, 90, 3)
    with stored.store.commit():
        stored.update(
            create_small_df(spark, [(node, -1) for node in middle_nodes], NODES),
            create_small_df(spark, [], LINKS),
        )
    assert not incremental_steps
    assert to_multiset(stored.read()) == to_multiset(
        (node, -(node in middle_nodes), middle_nodes[node // 3]) for node in range(90)
    )


def test_refresh_returns_catalogue_diff_and_is_idempotent(
    spark, tables, table_rows, tmp_path
):
    lines, changes, reviews = (
        table_rows[name] for name in ("title_lines", "title_changes", "title_reviews")
    )
    before = replay_catalogue_changes(lines, [], reviews)
    after = replay_catalogue_changes(lines, changes, reviews)
    assert to_multiset(
        title_catalogue_refresh(spark, tables, str(tmp_path))
    ) == diff_catalogues(before, after)
    assert to_multiset(TitleCatalogue(spark, str(tmp_path)).read()) == states_to_rows(
        after
    )

    version_mtimes = snapshot_mtimes(tmp_path / "versions")
    assert title_catalogue_refresh(spark, tables, str(tmp_path)).collect() == []
    assert snapshot_mtimes(tmp_path / "versions") == version_mtimes


def test_stream_handles_out_of_order_and_duplicate_events_in_both_feeds(
    spark, table_rows, tmp_path
):
    lines, changes, reviews = (
        table_rows[name] for name in ("title_lines", "title_changes", "title_reviews")
    )
    first_batch = {
        "title_lines": lines,
        "title_changes": changes[40:],
        "title_reviews": reviews[::2],
    }
    input_dir = write_tables(tmp_path / "tables", first_batch)
    state_dir = str(tmp_path / "state")
    catalogue_df = stream_title_catalogue(spark, input_dir, state_dir)
    assert to_multiset(catalogue_df) == states_to_rows(
        replay_catalogue_changes(*first_batch.values())
    )
    write_tables(input_dir, {"title_changes": changes[:60], "title_reviews": reviews})
    assert to_multiset(
        stream_title_catalogue(spark, input_dir, state_dir)
    ) == states_to_rows(replay_catalogue_changes(lines, changes, reviews))


def test_apply_handles_review_overrides_early_reviews_and_retry_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_changes(hour, *rows):
        return [
            (10 * hour + n, *row, *[datetime(2025, 3, 1, hour)] * 2)
            for n, row in enumerate(rows)
        ]

    def open_catalogue():
        return TitleCatalogue(spark, str(tmp_path))

    def apply_batch(changes, reviews):
        batch_dfs = create_input_df(
            spark, "title_changes", changes * 2
        ), create_input_df(spark, "title_reviews", reviews * 2)
        return open_catalogue().apply(*batch_dfs)

    harbour = "Harbour_of_Velmarsh"
    harbours = "Harbour_of_Velmarshs"
    bridge = "Old_Bridge"
    bridges = "Old_Bridges"
    lines = [
        (n, "s1.txt", line)
        for n, line in enumerate([harbour, harbour, harbours, bridge, bridges, "x"])
    ]
    changes, reviews = [], [
        (1, bridge, bridges, False),
        (2, " The_Port", harbours, True),
    ]
    open_catalogue().create(
        create_input_df(spark, "title_lines", lines),
        create_input_df(spark, "title_reviews", reviews),
    )
    batches = [
        (
            make_changes(
                5, ("s1.txt", "remove", harbour), ("s2.txt", "add", "The_Port")
            ),
            [(3, bridges, bridge, True)],
        ),
        (
            make_changes(1, ("s2.txt", "remove", "The_Port"))
            + make_changes(6, ("s3.txt", "add", harbour)),
            [
                (1, bridge, bridges, False),
                (4, harbours, harbour, False),
                (5, bridge, bridge, True),
            ],
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(index.StoredIndex, "near", lambda *_: 1 / 0)
        apply_batch(*batches[0])

    compared_dfs = record_return_values(monkeypatch, index, "with_texts")
    for new_changes, new_reviews in batches:
        before = replay_catalogue_changes(lines, changes, reviews)
        changes, reviews = changes + new_changes, {*reviews, *new_reviews}
        assert to_multiset(apply_batch(new_changes, new_reviews)) == diff_catalogues(
            before, replay_catalogue_changes(lines, changes, reviews)
        )
    assert [{row.x for row in pairs_df.collect()} for pairs_df in compared_dfs] == [
        {"The_Port"},
        {harbour},
    ]
    result_df = open_catalogue().read(
        column(spark, ["The_Port ", bridges, harbour, None], "title STRING")
    )
    assert to_multiset(result_df) == to_multiset(
        [("The_Port", harbours, 1), (bridges, bridge, 1), (harbour, harbour, 2)]
    )
