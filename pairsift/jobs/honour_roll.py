"""Build the honour roll from text files, using the paired job (with optional pre-filtering) or the lookup job.

Each job's output folder is published atomically and is never overwritten:

    part-*                      the roll as key-value text, sorted by id when read in file name order
    _quarantine/malformed       Parquet (file_name, line, reason)
    _quarantine/repeated_ids    Parquet (id, student_lines, score_lines); paired job only
    _report.json                the job's counters
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER
from pairsift.domain.roster import (
    SCORE_FILE,
    STUDENT_FILE,
    filter_malformed_lines,
    parse_roster,
    read_roster,
    raise_if_malformed,
    filter_valid_lines,
)
from pairsift.functions.columns import Condition, to_condition
from pairsift.functions.text import format_key_value_line
from pairsift.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from pairsift.operators.keys import keep_last, raise_on_duplicates
from pairsift.operators.ordering import sort_globally
from pairsift.operators.screening import Screening
from pairsift.operators.skew import chunked_join
from pairsift.sources import files
from pairsift.sources.publish import publishing, read_published
from pairsift.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from pairsift.sources.text import read_keyed_text, read_text_file, write_lines

MALFORMED_DIR = "_quarantine/malformed"
REPEATED_IDS_DIR = "_quarantine/repeated_ids"
REPORT_FILE = "_report.json"

_REPEATED_IDS_SCHEMA = "id BIGINT, student_lines BIGINT, score_lines BIGINT"
_QUALIFIES = "payload IS NOT NULL"
_IS_REPEATED = "greatest(student_lines, score_lines) > 1"
_IS_ON_ROLL = f"NOT {_IS_REPEATED} AND qualifying_lines = 2"


@dataclass(frozen=True)
class FileCounts:
    """Line counts for one input: total read, quarantined as malformed, and valid lines kept after pre-filtering."""

    read: int
    malformed: int
    kept: int


@dataclass(frozen=True)
class RollReport:
    """Counters for a single job run."""

    students: FileCounts
    scores: FileCounts
    quarantined_ids: int
    roll_lines: int


def run_paired_roll(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    screening: Screening | None = None,
    *,
    student_where: Condition = STUDENT_FILTER,
    score_where: Condition = SCORE_FILTER,
    strict: bool = False,
) -> RollReport:
    """Write `id TAB score fields,student fields` for each id with one qualifying line in each file.

    Malformed lines and duplicate ids (multiple valid lines in a file, qualifying or not) are
    quarantined; with `strict`, either fails the job. `screening` specifies a mode and a list of
    primes for pre-filtering unmatched lines before the shuffle, and never changes the roll.
    """
    with scratch_scope(spark), publishing(spark, output_folder) as staging_dir:
        qualifies = F.when(
            F.col("file_name") == STUDENT_FILE, to_condition(student_where)
        )
        payload = F.when(
            qualifies.otherwise(to_condition(score_where)), F.col("payload")
        )
        parsed, input_counts = _parse_and_quarantine(
            read_roster(spark, input_folder), staging_dir, strict, payload=payload
        )
        students, scores = filter_valid_lines(parsed, STUDENT_FILE), filter_valid_lines(
            parsed, SCORE_FILE
        )
        if screening is not None:
            students, scores = screening.apply(
                students, scores, "id", _QUALIFIES, _QUALIFIES
            )

        observation = Observation()
        counts_by_id = count_lines_by_id(
            students, scores, _QUALIFIES, _QUALIFIES
        ).observe(
            observation,
            F.sum("student_lines").alias("students"),
            F.sum("score_lines").alias("scores"),
        )
        candidate_ids, metrics = materialize_with_metrics(
            counts_by_id.filter(f"{_IS_REPEATED} OR {_IS_ON_ROLL}"),
            repeated=F.count_if(F.expr(_IS_REPEATED)),
        )
        duplicate_ids = candidate_ids.filter(_IS_REPEATED).select(
            "id", "student_lines", "score_lines"
        )
        if strict:
            raise_on_duplicates(duplicate_ids)
        duplicate_ids.write.parquet(f"{staging_dir}/{REPEATED_IDS_DIR}")
        roll = _join_payloads(candidate_ids.filter(_IS_ON_ROLL).select("id"), parsed)
        write_lines(
            sort_globally(roll, "id"),
            format_key_value_line("id", "score", "student"),
            staging_dir,
        )

        file_counts = {
            side: FileCounts(*input_counts[side], kept=observation.get[side] or 0)
            for side in input_counts
        }
        report = RollReport(
            **file_counts,
            quarantined_ids=metrics["repeated"],
            roll_lines=metrics["rows"] - metrics["repeated"],
        )
        files.write_json(spark, f"{staging_dir}/{REPORT_FILE}", asdict(report))
    return report


def count_lines_by_id(
    students: DataFrame,
    scores: DataFrame,
    student_where: Condition,
    score_where: Condition,
) -> DataFrame:
    """Return (id, student_lines, score_lines, qualifying_lines), to match ids and find duplicates in one aggregation.

    Only counts are aggregated, so Spark uses a hash aggregate and shuffles no text. Partial
    aggregation reduces each id to one row per task, so hot keys do not cause skew.
    """

    def tag_lines(
        lines: DataFrame, is_student: bool, condition: Condition
    ) -> DataFrame:
        return lines.select(
            "id",
            F.lit(is_student).alias("is_student"),
            to_condition(condition).alias("qualifies"),
        )

    return (
        tag_lines(students, True, student_where)
        .union(tag_lines(scores, False, score_where))
        .groupBy("id")
        .agg(
            F.count_if("is_student").alias("student_lines"),
            F.count_if(~F.col("is_student")).alias("score_lines"),
            F.count_if("qualifies").alias("qualifying_lines"),
        )
    )


def run_lookup_roll(
    spark: SparkSession,
    student_input: str,
    score_file: str,
    output_folder: str,
    *,
    student_where: Condition = STUDENT_FILTER,
    score_where: Condition = SCORE_FILTER,
    strict: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> RollReport:
    """Write `id TAB student line,score fields` for each qualifying student line, including duplicates.

    Every line under `student_input` is parsed as a student, and only the last valid score line per
    id is used. Qualifying scores are broadcast if they fit within `max_broadcast_bytes`, to avoid
    shuffling student lines for the join. Malformed lines are quarantined, or fail the job with `strict`.
    """
    with scratch_scope(spark), publishing(spark, output_folder) as staging_dir:
        student_lines, score_lines = (
            parse_roster(
                read_text_file(spark, path).withColumn("file_name", F.lit(file_name))
            )
            for path, file_name in (
                (student_input, STUDENT_FILE),
                (score_file, SCORE_FILE),
            )
        )
        student_payload = F.when(to_condition(student_where), F.col("line"))
        score_payload = F.when(to_condition(score_where), F.col("payload"))
        payload = F.when(F.col("file_name") == STUDENT_FILE, student_payload).otherwise(
            score_payload
        )
        all_lines = student_lines.union(score_lines)
        parsed, input_counts = _parse_and_quarantine(
            all_lines, staging_dir, strict, payload=payload, place=F.col("place")
        )

        latest_scores = keep_last(
            filter_valid_lines(parsed, SCORE_FILE).select("id", "place", "payload"),
            "id",
            "place",
        )
        score_lookup = latest_scores.filter(_QUALIFIES).selectExpr(
            "id", "payload AS score"
        )
        students = filter_valid_lines(parsed, STUDENT_FILE).filter(_QUALIFIES)
        students = students.selectExpr(
            "id", "payload AS line", "place.row AS tie_break"
        )
        roll, roll_line_count = materialize_with_count(
            lookup_join(students, score_lookup, "id", max_bytes=max_broadcast_bytes)
        )
        write_lines(
            sort_globally(roll, "id", "tie_break"),
            format_key_value_line("id", "line", "score"),
            staging_dir,
        )

        file_counts = {
            side: FileCounts(total, malformed, kept=total - malformed)
            for side, (total, malformed) in input_counts.items()
        }
        report = RollReport(
            **file_counts, quarantined_ids=0, roll_lines=roll_line_count
        )
        files.write_json(spark, f"{staging_dir}/{REPORT_FILE}", asdict(report))
    return report


def read_roll(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read (id, line) from the completed output of either job."""
    return read_keyed_text(spark, output_folder).select("id", "line")


def reconcile_rolls(
    spark: SparkSession, paired_folder: str, lookup_folder: str
) -> DataFrame:
    """Return (id, paired_rows, lookup_rows, repeated_in) for each id in either job's output for the same input.

    The jobs differ only in how they handle duplicate ids, so `repeated_in` (`student`, `score` or
    `both`) explains every mismatch, and is null where the outputs agree.
    """
    paired_ids = read_roll(spark, paired_folder).select(
        "id", F.lit(True).alias("paired")
    )
    lookup_ids = read_roll(spark, lookup_folder).select(
        "id", F.lit(False).alias("paired")
    )
    row_counts = (
        paired_ids.union(lookup_ids)
        .groupBy("id")
        .agg(
            F.count_if("paired").alias("paired_rows"),
            F.count_if(~F.col("paired")).alias("lookup_rows"),
        )
    )
    duplicate_ids = read_published(
        spark, f"{paired_folder}/{REPEATED_IDS_DIR}", _REPEATED_IDS_SCHEMA
    ).selectExpr(
        "id",
        "CASE WHEN score_lines < 2 THEN 'student' WHEN student_lines < 2 THEN 'score' ELSE 'both' END"
        " AS repeated_in",
    )
    return row_counts.join(duplicate_ids, "id", "left")


def _join_payloads(ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return (id, student, score) for ids with exactly one line in each file, shuffling only those lines' payloads."""
    lines = chunked_join(parsed.filter(_QUALIFIES), ids, "id", "left_semi")
    students, scores = (
        lines.filter(F.col("file_name") == file_name).select(
            "id", F.col("payload").alias(side)
        )
        for side, file_name in (("student", STUDENT_FILE), ("score", SCORE_FILE))
    )
    return students.join(scores, "id")


def _parse_and_quarantine(
    parsed: DataFrame, staging_dir: str, strict: bool, **extra_columns: Column
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Materialize the id and `extra_columns` of each valid line, and quarantine the malformed lines.

    Returns the materialized DataFrame and the (total, malformed) line counts for each side.
    """
    is_valid = F.col("reason").isNull()
    files_by_side = {"students": STUDENT_FILE, "scores": SCORE_FILE}
    masked_columns = (
        F.when(is_valid, column).alias(name) for name, column in extra_columns.items()
    )
    counters = {
        side: F.struct(
            F.count_if(F.col("file_name") == file_name),
            F.count_if((F.col("file_name") == file_name) & ~is_valid),
        )
        for side, file_name in files_by_side.items()
    }
    projected = parsed.select(
        "file_name",
        "id",
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        *masked_columns,
    )
    materialized, metrics = materialize_with_metrics(projected, **counters)
    if strict:
        raise_if_malformed(materialized)
    filter_malformed_lines(materialized).write.parquet(f"{staging_dir}/{MALFORMED_DIR}")
    return materialized, {side: tuple(metrics[side]) for side in files_by_side}
