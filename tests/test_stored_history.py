"""Stored history matches a full replay of all rows so far, even with out-of-order or duplicate input."""

import random
from datetime import timedelta

import pytest

from pairsift import Timeline
from pairsift.incremental import periods
from pairsift.incremental.history import HonourRollHistory
from pairsift.sources.store import VersionedStore
from pairsift.streaming.history import stream_honour_roll_history
from tests.support import (
    to_multiset,
    column,
    record_return_values,
    get_scan_metrics,
    snapshot_mtimes,
    create_input_df,
    write_tables,
)
from tests.test_timelines import SKEWED_ID, START, replay_events


def hour(offset):
    return None if offset is None else START + timedelta(hours=offset)


def make_sheet(sheet_id, student_id, score, hour_offset):
    return sheet_id, student_id, None, None, 90, score, 90, hour(hour_offset), START


def make_random_feeds(seed):
    """Generate feeds with few distinct timestamps, so new events often hit a period boundary or the start of history."""
    rng = random.Random(seed)
    students = [
        (student_id, None, rng.choice([1989, 1990, 1990])) for student_id in range(120)
    ]
    sheets = [
        make_sheet(
            n,
            rng.choice([None, *range(150)]),
            rng.choice([80, 81, 99, None]),
            rng.choice([None, *range(9)]),
        )
        for n in range(1500)
    ]
    ops = rng.choices(
        [("upsert", None, 1995), ("upsert", None, None), ("delete", None, None)],
        [4, 1, 1],
        k=450,
    )
    changes = [
        (n, rng.randrange(150), *op, hour(rng.randrange(9)), START)
        for n, op in enumerate(ops)
    ]
    return students, changes, sheets


def diff_periods(before, after):
    old, new = ({row[:2]: row[2:] for row in rows} for rows in (before, after))
    status = {key: "altered" for key in old.keys() & new.keys() if old[key] != new[key]}
    status |= dict.fromkeys(new.keys() - old.keys(), "added") | dict.fromkeys(
        old.keys() - new.keys(), "removed"
    )
    return to_multiset(
        (*key, status[key], *new.get(key, [None] * 2), *old.get(key, [None] * 2))
        for key in status
    )


def test_incremental_updates_match_full_replay(spark, tmp_path):
    students, changes, sheets = make_random_feeds(1)

    def make_batch(start, end):
        rows_by_table = {
            "student_changes": changes[45 * start : 45 * end],
            "score_sheets": sheets[150 * start : 150 * end],
        }
        return [
            create_input_df(spark, name, rows * 2)
            for name, rows in rows_by_table.items()
        ]

    def replay_until(end):
        return replay_events(students, changes[: 45 * end], sheets[: 150 * end])

    HonourRollHistory(spark, str(tmp_path)).create(
        create_input_df(spark, "students", students), *make_batch(0, 6)
    )
    for start, end in (6, 9), (9, 10):
        history = HonourRollHistory(spark, str(tmp_path))
        revisions = to_multiset(history.apply(*make_batch(start - 1, end)))
        assert revisions == diff_periods(replay_until(start), replay_until(end))
        assert {row[2] for row in revisions} == {"added", "removed", "altered"}
        assert to_multiset(history.read()) == to_multiset(replay_until(end))
    active_periods = [
        row
        for row in replay_until(10)
        if (row[2] or hour(0)) <= hour(4) < (row[3] or hour(9))
    ]
    assert to_multiset(history.at(hour(4))) == to_multiset(active_periods)


def test_update_is_retryable_idempotent_and_uses_stored_predicates(
    spark, tmp_path, monkeypatch
):
    def open_history():
        return HonourRollHistory(spark, str(tmp_path))

    late_df = create_input_df(spark, "score_sheets", [make_sheet(2, 1, 60, 3)])
    with pytest.raises(FileNotFoundError):
        open_history().apply(sheets=late_df)
    initial_df = create_input_df(spark, "score_sheets", [make_sheet(1, 1, 60, 5)])
    open_history().create(
        create_input_df(spark, "students", [(1, None, 1990)]),
        sheets=initial_df,
        score_where="s2 > 50",
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(periods, "_spliced", lambda *_: 1 / 0)
        open_history().apply(sheets=late_df)
    assert open_history().apply(sheets=late_df).collect() == [
        (1, 1, "altered", hour(3), None, hour(5), None)
    ]
    mtimes = snapshot_mtimes(tmp_path)
    assert (
        open_history().apply(sheets=late_df.union(initial_df)).collect() == []
        and snapshot_mtimes(tmp_path) == mtimes
    )


def test_small_batch_scans_few_events_and_replays_only_tail_of_skewed_key(
    spark, tmp_path, monkeypatch
):
    students = spark.range(40_000).selectExpr(
        "id", "string(NULL) AS name", "1990 AS byear"
    )
    sheets = spark.range(120_000).selectExpr(
        "id AS sheet_id",
        f"if(id % 3 = 0, {SKEWED_ID}, 100 + id div 4) AS id",
        *(f"90 AS {score_col}" for score_col in ("s1", "s2", "s3")),
        f"TIMESTAMP_NTZ '{START}' + make_dt_interval(0, 0, 0, id) AS sat_at",
    )
    history = HonourRollHistory(spark, str(tmp_path))
    history.create(students, sheets=sheets)

    reads = record_return_values(monkeypatch, VersionedStore, "read")
    assert history.read(column(spark, [100, 100], "id BIGINT")).count() == 1
    history.apply(
        sheets=create_input_df(spark, "score_sheets", [make_sheet(-1, 100, 0, 1)])
    )
    assert all(0 < get_scan_metrics(read)[1] < 5000 for read in reads[:2])

    replays = record_return_values(monkeypatch, Timeline, "from_cuts")
    revisions = history.apply(
        sheets=create_input_df(
            spark, "score_sheets", [make_sheet(10**6, SKEWED_ID, 0, 33)]
        )
    )
    requalified_at = hour(33) + timedelta(seconds=3)
    assert to_multiset(revisions) == diff_periods(
        [(SKEWED_ID, 1, START, None)],
        [(SKEWED_ID, 1, START, hour(33)), (SKEWED_ID, 2, requalified_at, None)],
    )
    assert replays[0].events.count() == (120_000 - 33 * 3600) // 3 + 2


def test_stream_recovers_from_crash_after_commit_and_handles_late_rows(
    spark, tmp_path, monkeypatch
):
    (students, changes, sheets), original_apply = (
        make_random_feeds(2),
        HonourRollHistory.apply,
    )
    initial_rows = {
        "students": students,
        "student_changes": changes[200:],
        "score_sheets": sheets[700:],
    }
    tables = write_tables(tmp_path / "tables", initial_rows)
    state_dir = str(tmp_path / "state")
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patched.setattr(
            HonourRollHistory, "apply", lambda *args: (original_apply(*args), 1 / 0)
        )
        stream_honour_roll_history(spark, tables, state_dir)
    write_tables(
        tables, {"student_changes": changes[:250], "score_sheets": sheets[:800]}
    )
    assert to_multiset(
        stream_honour_roll_history(spark, tables, state_dir)
    ) == to_multiset(replay_events(students, changes, sheets))
