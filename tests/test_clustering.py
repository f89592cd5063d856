"""Tests for data skipping: point lookups and small batches scan only a fraction of a clustered table or index."""

import random
from datetime import datetime

import pytest

from pairsift.incremental.titles import TitleMatches
from pairsift.sources import clustering
from pairsift.sources import store as store_module
from pairsift.sources.store import VersionedStore
from tests.support import (
    to_multiset,
    column,
    brute_force_similar_pairs,
    get_physical_plan,
    random_text,
    record_return_values,
    get_scan_metrics,
    create_input_df,
)


def test_lookups_skip_files_and_row_groups_across_merges_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "ZONE_BITS", 6)
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 1)
    store = VersionedStore(spark, str(tmp_path))
    keys = [-1, *range(14)]
    with store.commit():
        store.replace(
            "t",
            spark.range(500_000).selectExpr("id", "0 AS version"),
            "id",
            cluster_by="id",
        )
    keys_df = column(spark, keys, "id INT")
    files_scanned, rows_scanned = get_scan_metrics(store.read("t", near=keys_df))
    assert files_scanned <= len(keys) < len(store.read("t").inputFiles())
    assert (
        rows_scanned <= 2 * len(keys) * clustering.ROWS_PER_GROUP
    ), "a cell lies in one row group or straddles two"

    for version in 1, 2:
        with store.commit():
            changes_df = spark.range(2 * version, 9).selectExpr(
                "id", f"{version} AS version"
            )
            store.merge("t", changes_df, "id", delete_where="id = 8")
        expected = [
            (key, min(version, key // 2) if key < 8 else 0)
            for key in keys
            if key not in (-1, 8)
        ]
        assert to_multiset(store.lookup("t", keys_df)) == to_multiset(expected)
    assert store.lookup("t", spark.range(-5, 10_000)).count() == 9999
    with pytest.raises(ValueError, match="columns of its key"), store.commit():
        store.replace("t", store.read("t"), "id", cluster_by="version")


def test_read_with_outdated_includes_all_current_rows_without_shuffle(
    spark, tmp_path, shuffled_joins
):
    store = VersionedStore(spark, str(tmp_path))
    with store.commit():
        store.replace("t", spark.range(4), "id", cluster_by="id")
        store.merge("t", spark.range(3, 6), "id", delete_where="id <> 4")
    result_df = store.read("t", with_outdated=True)
    assert sorted(row.id for row in result_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ] and "Exchange" not in get_physical_plan(result_df)
    assert sorted(row.id for row in store.read("t").collect()) == [0, 1, 2, 4]


def test_small_batch_scans_small_fraction_of_stored_index(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    timestamp = datetime(2025, 3, 1)
    xs = [random_text(rng, 30) for _ in range(80_000)]
    lines = [(n, "s1.txt", title) for n, title in enumerate(xs)] + [
        (-1, "s2.txt", f"{xs[0]}s")
    ]
    matches = TitleMatches(spark, str(tmp_path))
    matches.create(create_input_df(spark, "title_lines", lines))

    lookup_hash_results = record_return_values(
        monkeypatch, store_module, "lookup_hashes"
    )
    pruned_scans = []

    def read_clustered_spy(*args):
        df = clustering.read_clustered(*args)
        pruned_scans.extend([df] * (args[-1] is not None))
        return df

    monkeypatch.setattr(store_module, "read_clustered", read_clustered_spy)
    changes = [
        (1, "s2.txt", "add", f"{xs[1]}s", timestamp, timestamp),
        (2, "s1.txt", "remove", xs[0], timestamp, timestamp),
    ]
    changed_pairs_df = matches.apply(create_input_df(spark, "title_changes", changes))
    similar_pairs = brute_force_similar_pairs(xs[:2], [f"{x}s" for x in xs[:2]])
    assert to_multiset(changed_pairs_df) == to_multiset(
        (x, y, metrics[-1], status)
        for (x, y, *metrics), status in zip(similar_pairs, ["removed", "added"])
    )

    stored_row_bound = sum(
        map(matches.store.row_bound, ["entries", "signatures", "texts"])
    )
    assert len(lookup_hash_results) == 3 and None not in lookup_hash_results
    assert sum(get_scan_metrics(df)[1] for df in pruned_scans) < 0.1 * stored_row_bound
