"""End-to-end tests for the honour roll jobs and loaders, from text input to text or table output."""

import json

import pytest

from pairsift import Screening
from pairsift.cli import main
from pairsift.domain.roster import MalformedLineError
from pairsift.jobs import honour_roll
from pairsift.jobs.honour_roll import (
    MALFORMED_DIR,
    REPEATED_IDS_DIR,
    FileCounts,
    reconcile_rolls,
    run_lookup_roll,
    run_paired_roll,
)
from pairsift.jobs.loading import load_scores, load_students
from pairsift.operators.keys import DuplicateKeyError
from pairsift.plans.input_checks import repeated_key_check
from pairsift.sources.store import VersionedStore
from tests.support import (
    to_multiset,
    read_output_lines,
    create_input_df,
    write_tables,
    write_text_files,
)

# Synthetic records; the last line of each file is intentionally malformed.
STUDENTS = [
    "10,Ann,1990",
    "2,Bo,1995",
    "3,Cy,1989",
    "4,Di,1999",
    "005,Ed,2001",
    "-6,,+1999",
    "7,Old,1950",
    "7,Young,2000",
    "8,Gus,1999",
    "9,Hal,1999",
    "x1,Bad,1990",
]
SCORES = [
    "10,90,85,99",
    "2,90,80,99",
    "3,95,95,95",
    "+5,81,81,81,resit, oral",
    "-6,99,99,99",
    "7,90,90,90",
    "8,1,1,1",
    "8,99,98,97",
    "9,99,99,99",
    "9,1,1,1",
    "11,90,90,90",
    "8,90,90",
]
PAIRED_ROLL = [
    "-6\t99,99,99,,+1999",
    "5\t81,81,81,resit, oral,Ed,2001",
    "10\t90,85,99,Ann,1990",
]
LOOKUP_ROLL = [
    "-6\t-6,,+1999,99,99,99",
    "5\t005,Ed,2001,81,81,81,resit, oral",
    "7\t7,Young,2000,90,90,90",
    "8\t8,Gus,1999,99,98,97",
    "10\t10,Ann,1990,90,85,99",
]


@pytest.fixture
def roster(tmp_path):
    return write_text_files(
        tmp_path / "in",
        {"student.csv": STUDENTS, "score.csv": SCORES, "notes.txt": ["?"]},
    )


def test_paired_and_lookup_jobs_write_sorted_output_that_reconciles(
    spark, roster, tmp_path
):
    paired_dir = str(tmp_path / "paired")
    lookup_dir = str(tmp_path / "lookup")
    report = run_paired_roll(spark, roster, paired_dir)
    assert read_output_lines(paired_dir) == PAIRED_ROLL
    assert (report.students, report.quarantined_ids, report.roll_lines) == (
        FileCounts(11, 1, 10),
        3,
        3,
    )
    assert to_multiset(
        spark.read.parquet(f"{paired_dir}/{REPEATED_IDS_DIR}")
    ) == to_multiset([(7, 2, 1), (8, 1, 2), (9, 1, 2)])

    run_lookup_roll(spark, f"{roster}/student.csv", f"{roster}/score.csv", lookup_dir)
    assert read_output_lines(lookup_dir) == LOOKUP_ROLL
    expected_malformed = [
        ("student.csv", "x1,Bad,1990", "bad_id"),
        ("score.csv", "8,90,90", "field_count"),
    ]
    for output_dir in paired_dir, lookup_dir:
        assert to_multiset(
            spark.read.parquet(f"{output_dir}/{MALFORMED_DIR}")
        ) == to_multiset(expected_malformed)

    assert to_multiset(reconcile_rolls(spark, paired_dir, lookup_dir)) == to_multiset(
        [
            (-6, 1, 1, None),
            (5, 1, 1, None),
            (10, 1, 1, None),
            (7, 0, 1, "student"),
            (8, 0, 1, "score"),
        ]
    )
    with pytest.raises(FileExistsError):
        run_paired_roll(spark, roster, paired_dir)


@pytest.mark.parametrize(
    "screening, kept",
    [
        (Screening("one_way"), (9, 11)),
        (Screening("mutual"), (9, 10)),
        (Screening("mutual", [2]), (10, 11)),
        (Screening("qualified"), (8, 9)),
    ],
    ids=["one way", "mutual", "full filters", "qualified"],
)
def test_screening_filters_input_without_changing_output(
    spark, roster, tmp_path, screening, kept
):
    report = run_paired_roll(spark, roster, str(tmp_path / "out"), screening)
    assert (report.students.kept, report.scores.kept) == kept
    assert read_output_lines(tmp_path / "out") == PAIRED_ROLL


def test_lookup_over_broadcast_limit_keeps_duplicate_students(spark, tmp_path):
    base_dir = write_text_files(
        tmp_path, {"students/a": STUDENTS, "students/b": STUDENTS, "marks": SCORES}
    )
    run_lookup_roll(
        spark,
        f"{base_dir}/students",
        f"{base_dir}/marks",
        f"{base_dir}/out",
        max_broadcast_bytes=0,
    )
    assert read_output_lines(f"{base_dir}/out") == [
        line for line in LOOKUP_ROLL for _ in range(2)
    ]


@pytest.mark.parametrize(
    "screening",
    [None, Screening("one_way"), Screening("mutual"), Screening("qualified")],
    ids=str,
)
@pytest.mark.parametrize(
    "lines, error", [(STUDENTS, MalformedLineError), (STUDENTS[:-1], DuplicateKeyError)]
)
def test_strict_job_raises_and_writes_no_output(
    spark, tmp_path, lines, error, screening
):
    input_dir = write_text_files(
        tmp_path / "in", {"student.csv": lines, "score.csv": ["7,90,90,90"]}
    )
    with pytest.raises(error):
        run_paired_roll(spark, input_dir, str(tmp_path / "out"), screening, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_lookup_job_score_loader_and_key_check_support_strict_mode(
    spark, roster, tmp_path
):
    with pytest.raises(MalformedLineError):
        run_lookup_roll(
            spark,
            f"{roster}/student.csv",
            f"{roster}/score.csv",
            str(tmp_path / "out"),
            strict=True,
        )
    lines = [(line_id, "score.csv", line) for line_id, line in enumerate(SCORES)]
    with pytest.raises(MalformedLineError, match="8,90,90"):
        load_scores(
            create_input_df(spark, "roster_lines", lines),
            str(tmp_path / "store"),
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    with pytest.raises(DuplicateKeyError):
        repeated_key_check(
            spark, write_tables(tmp_path / "all", {"roster_lines": lines}), strict=True
        )
    unique_keys_dir = write_tables(tmp_path / "unique", {"roster_lines": lines[:6]})
    assert repeated_key_check(spark, unique_keys_dir, strict=True).count() == 0


def test_screened_job_parses_each_line_once(spark, roster, tmp_path, monkeypatch):
    parsed_count = spark.sparkContext.accumulator(0)
    original_read_roster = honour_roll.read_roster

    def read_roster_with_counter(*args):
        lines_df = original_read_roster(*args)
        return lines_df.mapInArrow(
            lambda batches: (
                parsed_count.add(len(batch)) or batch for batch in batches
            ),
            lines_df.schema,
        )

    monkeypatch.setattr(honour_roll, "read_roster", read_roster_with_counter)
    run_paired_roll(spark, roster, str(tmp_path / "out"), Screening("mutual"))
    assert parsed_count.value == len(STUDENTS) + len(SCORES)


def test_cli_accepts_primes_and_filter_conditions(spark, roster, tmp_path, capsys):
    argv = [
        "honour-roll",
        roster,
        str(tmp_path / "out"),
        "--screen",
        "qualified",
        "--primes",
        "small",
    ]
    assert (
        main([*argv, "--student-where", "byear < 1990", "--score-where", "s1 = 95"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["scores"] == {
        "read": 12,
        "malformed": 1,
        "kept": 2,
    }
    assert read_output_lines(tmp_path / "out") == ["3\t95,95,95,Cy,1989"]
    assert main(argv) == 1
    assert "already holds a finished result" in capsys.readouterr().err


def test_load_is_idempotent_and_every_line_is_loaded_or_quarantined(spark, tmp_path):
    file_lines = [("student.csv", line) for line in STUDENTS] + [
        ("score.csv", line) for line in SCORES
    ]
    lines_df = create_input_df(
        spark,
        "roster_lines",
        [(line_id, *row) for line_id, row in enumerate(file_lines)],
    )
    with pytest.raises(MalformedLineError, match="x1,Bad"):
        load_students(lines_df, str(tmp_path), strict=True)
    assert VersionedStore(spark, str(tmp_path)).is_empty

    first_load = to_multiset(load_students(lines_df, str(tmp_path)))
    assert to_multiset(load_students(lines_df, str(tmp_path))) == first_load
    loaded_count = first_load.total() + load_scores(lines_df, str(tmp_path)).count()
    assert loaded_count + VersionedStore(spark, str(tmp_path)).read(
        "quarantine"
    ).count() == len(file_lines)

    updates_df = create_input_df(
        spark,
        "roster_lines",
        [(0, "student.csv", "10,Ann"), (10, "student.csv", "1,Mended,1990")],
    )
    assert {
        row.line_id for row in load_students(updates_df, str(tmp_path)).collect()
    } == set(range(1, 11))
    assert {
        row.line_id
        for row in VersionedStore(spark, str(tmp_path)).read("quarantine").collect()
    } == {0, 22}
