"""Parsing and validation for the two files in a roster directory.

    student.csv   id,name,byear
    score.csv     id,s1,s2,s3[,anything]

Fields are split at every comma. There are no quotes, escapes or header lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.functions.text import substring_after, parse_strict_integer
from pairsift.sources.text import file_tag, read_named_files

STUDENT_FILE = "student.csv"
SCORE_FILE = "score.csv"
STUDENT_FIELDS = ("id", "name", "byear")
MARK_COLUMNS = ("s1", "s2", "s3")
SCORE_FIELDS = ("id", *MARK_COLUMNS, "extra")

# Fast path: lines matching these patterns have numbers too short to overflow and need no further validation.
_SIMPLE_STUDENT_LINE_PATTERN = r"\A[+-]?[0-9]{1,18},[^,]*,[+-]?[0-9]{1,9}\z"
_SIMPLE_SCORE_LINE_PATTERN = r"\A[+-]?[0-9]{1,18}(?:,[+-]?[0-9]{1,9}){3}(?:,|\z)"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its file's format."""


def get_roster_join_side() -> Column:
    """Return the join side for a row's `file_name`: X for scores, Y for students, otherwise null."""
    return file_tag({SCORE_FILE: "X", STUDENT_FILE: "Y"})


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the student and score files in a roster directory. Other files are never opened."""
    return parse_roster(read_named_files(spark, folder, [STUDENT_FILE, SCORE_FILE]))


def parse_roster(lines_df: DataFrame) -> DataFrame:
    """Parse the (file_name, line, ...) rows that come from the student file or the score file.

    Adds `reason`, which is null for a valid line and otherwise the first of `empty`, `field_count`,
    `bad_id` and `bad_number` that applies. Valid lines also get the typed fields of their format and
    `payload`, the text after the first comma. Fields that a job does not use are never computed.
    """
    is_student = F.col("file_name") == STUDENT_FILE
    is_score = ~is_student
    id_and_marks = F.substring_index("line", ",", 1 + len(MARK_COLUMNS))
    extra = F.when(
        id_and_marks != F.col("line"), F.substr("line", F.length(id_and_marks) + 2)
    )
    return lines_df.filter(
        F.col("file_name").isin(STUDENT_FILE, SCORE_FILE)
    ).withColumns(
        {
            "id": _extract_field(1).try_cast("bigint"),
            "name": F.when(is_student, _extract_field(2)),
            "byear": F.when(is_student, _extract_field(3).try_cast("int")),
            **{
                mark: F.when(is_score, _extract_field(n).try_cast("int"))
                for n, mark in enumerate(MARK_COLUMNS, 2)
            },
            "extra": F.when(is_score, extra),
            "payload": substring_after("line", ","),
            "reason": F.when(is_student, _get_student_error_reason()).otherwise(
                _get_score_error_reason()
            ),
        }
    )


def filter_valid_lines(parsed_df: DataFrame, file_name: str | None = None) -> DataFrame:
    """Return the valid parsed lines, optionally restricted to one file."""
    valid_df = parsed_df.filter("reason IS NULL")
    return (
        valid_df
        if file_name is None
        else valid_df.filter(F.col("file_name") == file_name)
    )


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ([line_id,] file_name, line, reason) for the parsed lines that failed validation."""
    id_columns = ["line_id"] if "line_id" in parsed_df.columns else []
    return parsed_df.filter("reason IS NOT NULL").select(
        *id_columns, "file_name", "line", "reason"
    )


def raise_if_malformed(parsed_df: DataFrame) -> None:
    """Raise `MalformedLineError` with an example if any parsed line is invalid."""
    example = filter_malformed_lines(parsed_df).first()
    if example is not None:
        raise MalformedLineError(
            f"{example.file_name}: {example.reason} in line {example.line!r}"
        )


def _extract_field(position: int) -> Column:
    return F.expr(f"substring_index(substring_index(line, ',', {position}), ',', -1)")


def _get_student_error_reason() -> Column:
    return _get_error_reason(
        _SIMPLE_STUDENT_LINE_PATTERN,
        f"regexp_count(line, ',') <> {len(STUDENT_FIELDS) - 1}",
        [3],
    )


def _get_score_error_reason() -> Column:
    return _get_error_reason(
        _SIMPLE_SCORE_LINE_PATTERN,
        f"regexp_count(line, ',') < {len(MARK_COLUMNS)}",
        [2, 3, 4],
    )


def _get_error_reason(
    fast_path_pattern: str, bad_field_count_sql: str, numeric_positions: list[int]
) -> Column:
    reason = (
        F.when(F.col("line").rlike(fast_path_pattern), None)
        .when(F.col("line") == "", "empty")
        .when(F.expr(bad_field_count_sql), "field_count")
        .when(parse_strict_integer(_extract_field(1), "bigint").isNull(), "bad_id")
    )
    for position in numeric_positions:
        reason = reason.when(
            parse_strict_integer(_extract_field(position), "int").isNull(), "bad_number"
        )
    return reason
