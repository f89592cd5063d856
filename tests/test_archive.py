"""Tests that archive lookups match a full scan while reading only the daily partitions selected by the filters."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from pairsift import DayArchive, GroupFilters, cli
from pairsift.jobs.sheet_archive import archive_sheets, open_sheet_archive
from tests.support import (
    to_multiset,
    column,
    get_physical_plan,
    snapshot_mtimes,
    create_input_df,
    write_tables,
)

SKEWED_ID = -1


def make_sheet(sheet_id, student_id, day_offset):
    return (
        sheet_id,
        student_id,
        " Name ",
        None,
        1,
        None,
        3,
        None,
        datetime(2025, 3, 1, 23, 59) + timedelta(days=day_offset),
    )


def expected_archive_rows(rows):
    return to_multiset({(*row[:2], row[-1].date(), *row[2:]) for row in rows})


def corrupt_files(directory):
    """Overwrite the files with bytes made up for the test, so that reading any of them fails."""
    for path in directory.rglob("*.parquet"):
        path.write_bytes(b"not parquet")


# Each day has its own ids, ten times as many as the previous day. SKEWED_ID appears on every day but the last.
DAY_STUDENT_PAIRS = [
    (day, student_id)
    for day in range(5)
    for student_id in [*range(10**day, 2 * 10**day), *[SKEWED_ID] * 50, None]
]
SHEETS = [
    make_sheet(sheet_id, student_id, day)
    for sheet_id, (day, student_id) in enumerate([*DAY_STUDENT_PAIRS, (5, None)])
]


@pytest.fixture
def archive(spark, tmp_path):
    return archive_sheets(
        create_input_df(spark, "score_sheets", SHEETS + SHEETS[::7]), str(tmp_path)
    )


def ids(spark, *values):
    return column(spark, values, "id BIGINT")


def test_lookup_reads_only_partitions_selected_by_filters(spark, archive, tmp_path):
    assert to_multiset(archive.read()) == expected_archive_rows(SHEETS)
    assert to_multiset(archive.read([date(2025, 3, 6)])) == expected_archive_rows(
        SHEETS[-1:]
    )
    block_counts = Counter(
        row.shelf
        for row in GroupFilters.load(
            spark, f"{tmp_path}/load-000001/filters"
        ).blocks.collect()
    )
    assert (
        sorted(block_counts) == archive.shelves[:5]
        and block_counts[archive.shelves[4]]
        > 5 * block_counts[archive.shelves[3]]
        > 100
    )

    many_ids_df = ids(spark, SKEWED_ID, *range(0, 30_000, 3))
    expected = expected_archive_rows(
        row for row in SHEETS if row[1] and (row[1] == SKEWED_ID or row[1] % 3 == 0)
    )
    assert to_multiset(archive.fetch(many_ids_df, max_broadcast_bytes=0)) == expected

    for partition in archive.shelves[:1] + archive.shelves[3:]:
        corrupt_files(tmp_path / partition)
    lookup_ids_df = ids(spark, 12, 12, 150, 99_999, None)
    result_df = open_sheet_archive(spark, str(tmp_path)).fetch(lookup_ids_df)
    assert to_multiset(result_df) == expected_archive_rows(
        row for row in SHEETS if row[1] in (12, 150)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)

    corrupt_files(tmp_path / "load-000001" / "rows")
    assert archive.shelves_for(lookup_ids_df) == archive.shelves[1:3]
    assert archive.fetch(ids(spark, 99_999)).collect() == []


def test_incremental_loads_atomically_append_only_new_sheets(
    spark, archive, tmp_path, tmp_path_factory, monkeypatch
):
    mtimes_before = snapshot_mtimes(tmp_path)
    late_sheets = [make_sheet(-1, 12, 0), make_sheet(-2, 12, 40), make_sheet(-3, 5, 1)]
    archive_sheets(create_input_df(spark, "score_sheets", SHEETS[:99]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(GroupFilters, "build", lambda *_: 1 / 0)
        archive_sheets(
            create_input_df(spark, "score_sheets", late_sheets), str(tmp_path)
        )
    assert snapshot_mtimes(tmp_path) == mtimes_before

    batch_dir = write_tables(
        tmp_path_factory.mktemp("delivery"),
        {"score_sheets": SHEETS[:99] + late_sheets * 2},
    )
    assert (
        cli.main(["archive-add", f"{batch_dir}/score_sheets.parquet", str(tmp_path)])
        == 0
    )
    assert (
        cli.main(
            [
                "archive-fetch",
                str(tmp_path),
                "12",
                "1",
                "--result",
                f"{batch_dir}/found",
            ]
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(f"{batch_dir}/found")
    ) == expected_archive_rows(row for row in SHEETS + late_sheets if row[1] in (1, 12))
    assert snapshot_mtimes(tmp_path).items() >= mtimes_before.items()
    with pytest.raises(ValueError, match="has the columns"):
        archive.add(archive.read().drop("name"))
    with pytest.raises(ValueError, match="are of id"):
        DayArchive(spark, str(tmp_path), "name", "sheet_id")


def test_reading_missing_archive_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_sheet_archive(spark, str(tmp_path)).read()
