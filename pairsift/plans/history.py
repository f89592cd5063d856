"""Point-in-time history of student records and the honour roll, rebuilt from the change and score sheet feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER, deduplicate_sheets
from pairsift.functions.columns import Condition, is_true
from pairsift.operators.timelines import Timeline, filter_valid_at
from pairsift.sources.publish import publish_table, read_published
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table

PERIODS_SCHEMA = (
    "id BIGINT, period INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
ON_ROLL_CONDITION = "eligible AND excelled"


def build_student_timeline(
    students: DataFrame, changes: DataFrame, **values: Column
) -> Timeline:
    """Build a timeline of values derived from each id's (name, byear, present), applying `changes` to `students`."""
    records = students.withColumn("present", F.lit(True)).unionByName(
        changes.withColumn("present", F.col("op") != "delete"), allowMissingColumns=True
    )
    return Timeline.of(records, "id", "changed_at", "change_id", **values)


def compute_honour_periods(
    students: DataFrame,
    changes: DataFrame,
    sheets: DataFrame,
    student_where: Condition = STUDENT_FILTER,
    score_where: Condition = SCORE_FILTER,
) -> DataFrame:
    """Return the periods in which a student's record and latest sheet by `sat_at` both satisfy their predicates.

    The result follows `PERIODS_SCHEMA`. Only the two boolean flags are shuffled, not the full records.
    A sheet with a null `sat_at` is treated as valid from the start of the history.
    """
    return build_honour_timeline(
        students, changes, sheets, student_where, score_where
    ).periods(ON_ROLL_CONDITION)


def build_honour_timeline(
    students: DataFrame,
    changes: DataFrame,
    sheets: DataFrame,
    student_where: Condition,
    score_where: Condition,
) -> Timeline:
    """Build a timeline of two flags per id: `eligible` for its record and `excelled` for its latest sheet by `sat_at`."""
    student_timeline = build_student_timeline(
        students, changes, eligible=F.col("present") & is_true(student_where)
    )
    return student_timeline.join(
        Timeline.of(sheets, "id", "sat_at", "sheet_id", excelled=is_true(score_where))
    )


def read_roll_as_of(
    spark: SparkSession, history_dir: str, as_of: datetime
) -> DataFrame:
    """Read the stored periods valid at the wall-clock time `as_of`, one per student on the roll at that time."""
    return filter_valid_at(
        read_published(spark, history_dir, PERIODS_SCHEMA),
        F.lit(as_of.isoformat()).cast("timestamp_ntz"),
    )


def honour_roll_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each continuous period that a student spent on the honour roll, for lookup with `read_roll_as_of`."""
    return publish_table(
        _periods(spark, data_dir), output or new_scratch_path(spark, "roll-history")
    )


def honour_roll_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `entries`, `exits` and the end-of-day `on_roll` count for each day on which the roll changed.

    The day is null for students who were on the roll from the start of the history.
    """
    deltas = _periods(spark, data_dir).selectExpr(
        "stack(2, date(valid_from), 1, date(valid_to), -1) AS (day, step)"
    )
    daily = (
        deltas.filter("step = 1 OR day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.expr("count_if(step = 1) AS entries"),
            F.expr("count_if(step = -1) AS exits"),
        )
    )
    # The unpartitioned window is safe because there is at most one row per calendar day.
    return daily.withColumn(
        "on_roll", F.sum(F.expr("entries - exits")).over(Window.orderBy("day"))
    )


def sheet_register_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sheet to its student record as of the exam start time, rather than the current record."""
    students, changes = (
        read_table(spark, data_dir, name) for name in ("students", "student_changes")
    )
    timeline = build_student_timeline(
        students, changes, record=F.struct("present", "name", "byear")
    )
    sheets = timeline.as_of(
        deduplicate_sheets(read_table(spark, data_dir, "score_sheets"), "id", "sat_at"),
        "sat_at",
    )
    fields = (
        F.expr(f"if(record.present, record.{name}, NULL) AS {name}")
        for name in ("name", "byear")
    )
    return sheets.select(
        "sheet_id",
        "id",
        "sat_at",
        is_true("record.present").alias("registered"),
        *fields,
    )


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "student_changes", "score_sheets")
    )
    return compute_honour_periods(*tables)
