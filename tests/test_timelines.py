"""Timelines match a sequential replay of all events, regardless of how a skewed key is split into time slices."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pairsift import Timeline, cli
from pairsift.operators.timelines import TimeSlices, filter_valid_at
from pairsift.plans.history import (
    compute_honour_periods,
    honour_roll_history,
    read_roll_as_of,
)
from pairsift.sources.tables import create_small_df
from tests.support import (
    to_multiset,
    get_physical_plan,
    count_rows_per_partition,
    create_input_df,
)

SKEWED_ID = 7
# Daylight saving time starts in New York on this date, so local time skips an hour.
START = datetime(2025, 3, 9)


def replay_events(students, changes, sheets):
    """Return (id, period, valid_from, valid_to) rows by replaying each id's events in order."""
    events, periods = defaultdict(list), []
    for student_id, _, byear in students:
        events[student_id].append((datetime.min, -1, "byear", byear))
    for change_id, student_id, op, _, byear, changed_at, _ in changes:
        events[student_id].append(
            (changed_at, change_id, "byear", None if op == "delete" else byear)
        )
    for sheet_id, student_id, _, _, *scores, sat_at, _ in sheets:
        events[student_id].append(
            (
                sat_at or datetime.min,
                sheet_id,
                "mark",
                min(score or 0 for score in scores),
            )
        )
    for student_id, student_events in events.items():
        state, transitions = {}, []
        for event_time, simultaneous_events in groupby(
            sorted(student_events, key=lambda event: event[:2]), lambda event: event[0]
        ):
            state.update(event[2:] for event in simultaneous_events)
            if ((state.get("byear") or 0) >= 1990 and state.get("mark", 0) > 80) != len(
                transitions
            ) % 2:
                transitions.append(None if event_time == datetime.min else event_time)
        periods += [
            (student_id, n, *bounds)
            for n, bounds in enumerate(
                zip(transitions[::2], [*transitions[1::2], None]), 1
            )
        ]
    return periods


@pytest.fixture(scope="module")
def feeds():
    """Generate feeds with many tied and null timestamps. SKEWED_ID has most sheets and qualifies for hours at a time."""
    rng = random.Random(1)

    def random_timestamp(student_id):
        return START + timedelta(
            minutes=(
                rng.randrange(600)
                if student_id in (SKEWED_ID, 8)
                else 100 * rng.randrange(6)
            )
        )

    def make_sheet(sheet_id, student_id):
        sat_at = None if rng.random() < 0.05 else random_timestamp(student_id)
        in_qualifying_window = (
            student_id == SKEWED_ID and sat_at and 2 <= sat_at.hour < 7
        )
        return (
            sheet_id,
            student_id,
            None,
            None,
            90,
            81 if in_qualifying_window else rng.choice([80, 81, 99, None]),
            90,
            sat_at,
            START,
        )

    def make_change(change_id, student_id):
        op = rng.choice(["upsert", "fix", "delete"])
        byear = rng.choice([1989, 1990, 2000, None])
        return (
            change_id,
            student_id,
            op,
            None,
            byear,
            random_timestamp(student_id),
            START,
        )

    students = [
        (student_id, None, rng.choice([1989, 1990, None]))
        for student_id in range(8, 200)
    ] + [(SKEWED_ID, None, 1999)]
    sheet_student_ids = (
        [SKEWED_ID] * 30_000
        + [8] * 9000
        + [None] * 50
        + rng.choices(range(250), k=1200)
    )
    sheets = [
        make_sheet(*row)
        for row in enumerate(rng.sample(sheet_student_ids, len(sheet_student_ids)))
    ]
    changes = [
        make_change(*row)
        for row in enumerate([8] * 6 + rng.choices(range(9, 250), k=600))
    ]
    students = [*students, (-1, None, 1990)]
    sheets = [*sheets, (-1, -1, None, None, 81, 81, 81, None, START)]
    return students, changes + changes[::5], sheets + sheets[::50]


def test_periods_match_replay_regardless_of_session_time_zone(
    spark, feeds, shuffled_joins
):
    input_dfs = [
        create_input_df(spark, name, rows)
        for name, rows in zip(("students", "student_changes", "score_sheets"), feeds)
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = to_multiset(compute_honour_periods(*input_dfs))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    slices = TimeSlices.of(Timeline.of(input_dfs[2], "id", "sat_at").events, "id")
    assert len(slices.plan.chunks) == 2 and len(slices.cuts) > 4
    assert actual == to_multiset(replay_events(*feeds))
    assert {(row[2] is None, row[3] is None) for row in actual} == {
        (a, b) for a in (False, True) for b in (False, True)
    }


def test_skewed_key_is_split_across_partitions_and_values_forward_fill_across_slices(
    spark, shuffled_joins
):
    events_df = spark.range(200_000).selectExpr(
        "if(id % 10 > 0, -1, id) AS key", "id AS at"
    )
    prices_df = create_small_df(
        spark, [(-1, None, 1), (-1, 150_001, 2)], "key BIGINT, at BIGINT, price INT"
    )
    timeline = Timeline.of(prices_df, "key", "at", price=F.col("price")).join(
        Timeline.of(events_df, "key", "at")
    )
    states_df = timeline.states()
    assert dict(states_df.groupBy("price").count().collect()) == {
        None: 20_000,
        1: 135_001,
        2: 45_000,
    }
    assert max(
        count_rows_per_partition(states_df.filter("price > 0"))
    ) < 70_000 and "SinglePartition" not in get_physical_plan(states_df)


def test_as_of_join_returns_point_in_time_values(spark):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    events = [
        ("a", 1, day2, 1, "old"),
        ("a", 1, day2, 2, "new"),
        ("a", 1, day3, 0, None),
        ("a", 2, None, 0, "x"),
    ]
    events_df = create_small_df(
        spark, events, "shop STRING, item INT, day DATE, version INT, label STRING"
    )
    timeline = Timeline.of(
        events_df, ["shop", "item"], "day", "version", label=F.col("label")
    )
    expected = {
        ("a", 1, day1): None,
        ("a", 1, day2): "new",
        ("a", 1, day3): "new",
        ("a", 1, None): None,
    }
    expected |= {
        ("a", 2, None): "x",
        ("a", 2, day1): "x",
        ("b", 1, day3): None,
        (None, 1, day3): None,
    }
    probe_df = create_small_df(
        spark, [*expected, *expected], "shop STRING, item INT, since DATE"
    )
    assert to_multiset(timeline.as_of(probe_df, "since")) == to_multiset(
        [(*row, label) for row, label in expected.items()] * 2
    )
    assert filter_valid_at(
        timeline.periods("label = 'new'"), F.lit(day2)
    ).collect() == [("a", 1, 1, day2, None)]
    with pytest.raises(ValueError, match="differently named"):
        timeline.join(timeline)


def test_point_in_time_roll_is_read_from_stored_periods(
    spark, tables, table_rows, tmp_path, capsys
):
    periods = replay_events(
        *(table_rows[name] for name in ("students", "student_changes", "score_sheets"))
    )
    folder = str(tmp_path / "history")
    assert to_multiset(honour_roll_history(spark, tables, folder)) == to_multiset(
        periods
    )
    for as_of in next(row[2:] for row in periods if None not in row):
        expected = [
            row
            for row in periods
            if (row[2] or datetime.min) <= as_of < (row[3] or datetime.max)
        ]
        assert to_multiset(read_roll_as_of(spark, folder, as_of)) == to_multiset(
            expected
        )
    assert (
        cli.main(["roll-at", folder, "2025-03-01T01:00"]) == 0
        and "valid_from" in capsys.readouterr().out
    )
