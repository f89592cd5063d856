"""Tests that outputs and stored tables are written atomically and user files are never deleted."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from pairsift.sources import store as store_module
from pairsift.sources.publish import (
    IncompleteOutputError,
    publish_table,
    publishing,
    read_published,
)
from pairsift.sources.scratch import materialize, new_scratch_path, scratch_scope
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import create_small_df
from tests.support import snapshot_mtimes, write_text_files


def test_published_output_is_never_overwritten(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "out"))
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        publish_table(spark.range(5), str(tmp_path / "out"), redo=True)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_failed_write_leaves_no_files(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        spark.range(3).write.mode("append").parquet(staging_dir)
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []


def test_incomplete_output_is_rejected_or_backed_up_on_redo(spark, tmp_path):
    output_dir = write_text_files(tmp_path / "out", {"notes.txt": ["keep me"]})
    with pytest.raises(IncompleteOutputError):
        read_published(spark, output_dir, "id BIGINT")
    with pytest.raises(FileExistsError, match="not empty"):
        publish_table(spark.range(3), output_dir)
    assert publish_table(spark.range(3), output_dir, redo=True).count() == 3
    assert [path.read_text() for path in tmp_path.glob("_unfinished*/notes.txt")] == [
        "keep me\n"
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or new_scratch_path(spark, "any").startswith(
        checkpoint_dir
    )
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def pairs(spark, mapping):
    return create_small_df(spark, list(mapping.items()), "key INT, value STRING")


def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    store, expected = VersionedStore(spark, str(tmp_path)), {}
    batches = [
        dict.fromkeys(range(40), "first"),
        {1: "second", 2: None},
        {2: "back", 50: "new"},
        {1: None, 60: None},
        dict.fromkeys(range(20, 35), None),
        {50: "newer"},
    ]
    for changes in batches:
        with store.commit():
            store.merge("t", pairs(spark, changes), "key", delete_where="value IS NULL")
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(
            VersionedStore(spark, str(tmp_path)).read("t").collect()
        ) == sorted(expected.items())
    assert store.row_bound("t") == len(expected)
    assert len(store.unused_folders()) == len(list((tmp_path / "data").iterdir())) - 1


def test_interrupted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.first_commit(step=1):
        store.replace("a", pairs(spark, {1: "old"}), "key")
    with pytest.raises(KeyboardInterrupt), store.commit(step=2):
        store.merge("a", pairs(spark, {1: "new"}), "key")
        store.replace("b", pairs(spark, {1: "new"}), "key")
        raise KeyboardInterrupt
    for reader in store, VersionedStore(spark, str(tmp_path)):
        assert (reader.read("a").collect(), reader.has("b"), reader.notes) == (
            [(1, "old")],
            False,
            {"step": 1},
        )
    with pytest.raises(FileExistsError):
        store.first_commit()
    with pytest.raises(RuntimeError):
        store.merge("a", pairs(spark, {1: "new"}), "key")


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = VersionedStore(spark, str(tmp_path))
    second_writer = VersionedStore(spark, str(tmp_path))
    with first_writer.commit(writer=1):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(writer=2):
        pass
    assert VersionedStore(spark, str(tmp_path)).notes == {"writer": 1}
