"""Entity resolution by name: validate sheet names, match sheets to students and merge duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.exams import (
    HONOUR_ROLL_FILTER,
    deduplicate_sheets,
    get_latest_scores,
)
from pairsift.domain.roster import MARK_COLUMNS
from pairsift.functions.text import trimmed
from pairsift.operators.components import component_labels
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG, with_distance
from pairsift.operators.keys import keep_first, keep_last
from pairsift.operators.similarity import (
    attach_rows,
    near_pairs,
    similarity_join,
    similarity_self_join,
)
from pairsift.operators.skew import chunked_join
from pairsift.operators.text_index import TextIndex
from pairsift.sources.publish import publish_table
from pairsift.sources.scratch import materialize, new_scratch_path
from pairsift.sources.tables import read_table


def sheet_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sheet with a registered id by the distance between its name and the registered name."""
    sheets = read_table(spark, data_dir, "score_sheets").filter("id IS NOT NULL")
    compared = compare_names(sheets, read_table(spark, data_dir, "students"), "inner")
    verdict = (
        F.when(F.col("distance").isNull(), "unknown")
        .when(F.col("distance") == 0, "same")
        .when(DEFAULT_SIMILARITY_CONFIG.accepts(), "near")
        .otherwise("far")
    )
    return compared.select("sheet_id", "id", "distance", verdict.alias("verdict"))


def sheet_identity_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best name match in the same birth year for each sheet whose id does not resolve to a similar name.

    The similarity join runs on distinct names, so shared names and duplicate sheets add no comparisons.
    """
    students = read_table(spark, data_dir, "students")
    compared = compare_names(
        read_table(spark, data_dir, "score_sheets"), students, "left"
    )
    unmatched = materialize(
        compared.filter(~DEFAULT_SIMILARITY_CONFIG.accepts()).selectExpr(
            "sheet_id", "byear", "written AS x"
        )
    )
    comparable = _filter_comparable_students(students)
    similar_names = materialize(
        similarity_join(unmatched, "x", comparable, "name", block=["byear"])
    )
    students_by_name = comparable.groupBy("byear", F.col("name").alias("y")).agg(
        F.min("id").alias("student_id"), F.count("*").alias("bearers")
    )
    best_matches = keep_first(
        chunked_join(similar_names, students_by_name, ["byear", "y"]).select(
            "byear", "x", "student_id", "distance", "bearers"
        ),
        ["byear", "x"],
        ["distance", "student_id"],
        candidates=F.sum("bearers"),
    )
    recovered = chunked_join(unmatched, best_matches, ["byear", "x"], "left")
    return recovered.select("sheet_id", "student_id", "distance", "candidates").fillna(
        {"candidates": 0}
    )


def duplicate_student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate registrations: same birth year and an identical or similar name."""
    comparable = _filter_comparable_students(read_table(spark, data_dir, "students"))
    similar_names = similarity_self_join(comparable, "name", block=["byear"]).select(
        "byear", "x", "y", "distance"
    )
    duplicate_names = comparable.groupBy("byear", "name").count().filter("count > 1")
    name_pairs = similar_names.union(
        duplicate_names.select("byear", "name", "name", F.lit(0.0))
    )
    pairs = attach_rows(
        name_pairs,
        comparable.toDF("x_id", "byear", "x"),
        comparable.toDF("y_id", "byear", "y"),
        ["byear"],
    )
    return pairs.filter("x <> y OR x_id < y_id").selectExpr(
        "least(x_id, y_id) AS id_a", "greatest(x_id, y_id) AS id_b", "byear", "distance"
    )


def merged_student_honour_roll(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the honour roll deduplicated by person, using the latest score line across all of their ids.

    Also stores the id-to-person mapping from `resolve_persons`.
    """
    persons = resolve_persons(read_table(spark, data_dir, "students"))
    persons = publish_table(persons, output or new_scratch_path(spark, "persons"))
    person_scores = persons.join(
        get_latest_scores(read_table(spark, data_dir, "scores")), "id", "left"
    ).drop("id")
    latest = keep_last(
        person_scores, ["person_id", "byear"], "line_id", registrations=F.count("*")
    )
    return latest.filter(HONOUR_ROLL_FILTER).select(
        "person_id", "registrations", "byear", "line_id", *MARK_COLUMNS
    )


def resolve_persons(students: DataFrame) -> DataFrame:
    """Return (id, byear, person_id) per student, where `person_id` is the minimum id in its connected component.

    Edges link similar names within a birth year. Students with the same name and birth year share
    a single node, so they are never compared pairwise.
    """
    name_index = TextIndex.fitted(
        _filter_comparable_students(students),
        "name",
        DEFAULT_SIMILARITY_CONFIG,
        ["byear"],
        node=F.min("id"),
    )
    components = component_labels(near_pairs(name_index), "x_node", "y_node")
    person_ids_by_name = name_index.texts.join(components, "node", "left").selectExpr(
        "byear", "text AS name", "coalesce(component, node) AS person_id"
    )
    all_students = students.select("id", "byear", trimmed("name").alias("name"))
    persons = chunked_join(all_students, person_ids_by_name, ["byear", "name"], "left")
    return persons.selectExpr("id", "byear", "coalesce(person_id, id) AS person_id")


def compare_names(sheets: DataFrame, students: DataFrame, how: str) -> DataFrame:
    """Deduplicate sheets and add the distance between each `written` name and the `registered` name for its id."""
    sheet_names = deduplicate_sheets(
        sheets.withColumn("written", trimmed("name")), "id", "byear", "written"
    )
    student_names = students.select("id", trimmed("name").alias("registered"))
    return with_distance(
        chunked_join(sheet_names, student_names, "id", how, like=sheets),
        "written",
        "registered",
    )


def _filter_comparable_students(students: DataFrame) -> DataFrame:
    """Return (id, byear, name) for students with a birth year and a name long enough to compare."""
    normalized = students.select("id", "byear", trimmed("name").alias("name"))
    return normalized.dropna().filter(F.length("name") >= DEFAULT_SIMILARITY_CONFIG.q)
