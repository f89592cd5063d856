"""Load numbered roster lines into typed tables and quarantine malformed lines.

A roster store contains the `students`, `scores` and `quarantine` tables. All are keyed by
`line_id`, so loads are idempotent, and reloading a corrected line moves it from the
quarantine to its target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.roster import (
    SCORE_FIELDS,
    SCORE_FILE,
    STUDENT_FIELDS,
    STUDENT_FILE,
    filter_malformed_lines,
    parse_roster,
    raise_if_malformed,
    filter_valid_lines,
)
from pairsift.operators.ordering import with_positions
from pairsift.sources.scratch import materialize, new_scratch_path
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table
from pairsift.sources.text import read_text_folder


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a text folder as (line_id, file_name, line), numbered by file name and then line order."""
    lines = with_positions(
        materialize(read_text_folder(spark, folder, with_place=True)),
        "file_name",
        "place",
    )
    return lines.selectExpr("position AS line_id", "file_name", "line")


def load_students(
    lines: DataFrame, store_folder: str, *, strict: bool = False
) -> DataFrame:
    """Upsert the student file's (line_id, file_name, line) rows and return the typed table."""
    return _load_table(
        lines, STUDENT_FILE, STUDENT_FIELDS, "students", store_folder, strict
    )


def load_scores(
    lines: DataFrame, store_folder: str, *, strict: bool = False
) -> DataFrame:
    """Upsert the score file's (line_id, file_name, line) rows and return the typed table."""
    return _load_table(lines, SCORE_FILE, SCORE_FIELDS, "scores", store_folder, strict)


def quarantine_lines(lines: DataFrame, store_folder: str) -> DataFrame:
    """Quarantine malformed lines from both files without loading valid ones, and return the quarantine table."""
    store = VersionedStore(lines.sparkSession, store_folder)
    with store.commit():
        _update_quarantine(store, parse_roster(lines))
    return store.read("quarantine")


def load_student_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw student file into a typed table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "roster_lines")
    return load_students(lines, output or new_scratch_path(spark, "roster"))


def load_score_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw score file into a typed table; fields after the marks are kept unparsed in `extra`."""
    lines = read_table(spark, data_dir, "roster_lines")
    return load_scores(lines, output or new_scratch_path(spark, "roster"))


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every malformed line that would fail a strict job, with its reason, so all can be fixed at once."""
    lines = read_table(spark, data_dir, "roster_lines")
    return quarantine_lines(lines, output or new_scratch_path(spark, "roster"))


def _load_table(
    lines: DataFrame,
    file_name: str,
    fields: tuple[str, ...],
    table_name: str,
    store_folder: str,
    strict: bool,
) -> DataFrame:
    parsed = parse_roster(lines.filter(F.col("file_name") == file_name))
    if strict:
        raise_if_malformed(parsed)
    store = VersionedStore(lines.sparkSession, store_folder)
    with store.commit():
        typed_rows = parsed.withColumn(
            "id", F.expr("if(reason IS NULL, id, NULL)")
        ).select("line_id", *fields)
        store.merge(table_name, typed_rows, "line_id", delete_where="id IS NULL")
        _update_quarantine(store, parsed)
    return store.read(table_name)


def _update_quarantine(store: VersionedStore, parsed: DataFrame) -> None:
    changes = filter_malformed_lines(parsed)
    if store.has("quarantine"):
        corrected_lines = filter_valid_lines(parsed).join(
            store.read("quarantine"), "line_id", "left_semi"
        )
        changes = changes.union(corrected_lines.select(changes.columns))
    store.merge("quarantine", changes, "line_id", delete_where="reason IS NULL")
