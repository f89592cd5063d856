"""Equi-joins of the typed tables, plus reports on their matched rows, unmatched rows and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsift.domain.exams import (
    HONOUR_ROLL_FILTER,
    SCORE_FILTER,
    STUDENT_FILTER,
    deduplicate_sheets,
    get_latest_scores,
)
from pairsift.domain.roster import MARK_COLUMNS
from pairsift.functions.columns import is_true, union_all
from pairsift.operators.joins import JoinStrategy, filtered_join
from pairsift.operators.keys import keep_last
from pairsift.operators.screening import screened_join
from pairsift.operators.skew import CHUNK_ROWS, chunked_join, many_to_many_join
from pairsift.sources.scratch import materialize_with_metrics
from pairsift.sources.tables import read_table

SWEPT_YEARS = range(1980, 2001)
SWEPT_MARKS = range(50, 96, 5)


def filtered_key_join(
    spark: SparkSession, data_dir: str, strategy: JoinStrategy = "chunked"
) -> DataFrame:
    """Join qualifying score lines to qualifying students. An id with two such lines yields two rows."""
    scores = read_table(spark, data_dir, "scores")
    students = read_table(spark, data_dir, "students")
    joined = filtered_join(
        scores, students, "id", SCORE_FILTER, STUDENT_FILTER, strategy=strategy
    )
    return joined.select("line_id", "id", "name", "byear", *MARK_COLUMNS, "extra")


def sort_merge_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `filtered_key_join` as a sort-merge join on id, so that neither side is held in memory."""
    return filtered_key_join(spark, data_dir, "merge")


def last_score_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the honour roll from each student's latest score, broadcasting the scores if they are small enough."""
    scores = read_table(spark, data_dir, "scores")
    students = read_table(spark, data_dir, "students")
    return filtered_join(
        students,
        get_latest_scores(scores),
        "id",
        STUDENT_FILTER,
        SCORE_FILTER,
        strategy="broadcast",
    )


def screened_sheet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exam sheets of honour roll students, filtering out other sheets before any shuffle."""
    honour_roll = last_score_lookup_join(spark, data_dir).select("id", "name", "byear")
    sheets = read_table(spark, data_dir, "score_sheets").select(
        "sheet_id", "id", *MARK_COLUMNS
    )
    return deduplicate_sheets(
        screened_join(sheets, honour_roll, "id"), "id", "name", "byear", *MARK_COLUMNS
    )


def order_line_filtered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the filtered join to the TPC-H schema: returned line items of urgent orders in the BUILDING segment."""
    customers, orders, line_items = (
        read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem")
    )
    urgent_orders = filtered_join(
        orders.withColumnRenamed("o_custkey", "c_custkey"),
        customers,
        "c_custkey",
        "o_orderpriority = '1-URGENT'",
        "c_mktsegment = 'BUILDING'",
    ).select("o_orderkey", "c_custkey", "c_name")
    returned_items = filtered_join(
        line_items.withColumnRenamed("l_orderkey", "o_orderkey"),
        urgent_orders,
        "o_orderkey",
        "l_returnflag = 'R'",
    )
    return returned_items.select(
        "c_custkey", "c_name", "o_orderkey", "l_linenumber", "l_partkey", "l_suppkey"
    )


def last_score_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score line for each id, with the number of earlier lines in `replaced`."""
    scores = read_table(spark, data_dir, "scores").filter("id IS NOT NULL")
    return keep_last(scores, "id", "line_id", replaced=F.count("*") - 1)


def cogroup_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per id with its student record and an array of its marks, ordered by `line_id`.

    Row size grows with the number of score lines per id. If an id can have many millions of them,
    use `filtered_key_join`, which returns one row per line.
    """
    scores = read_table(spark, data_dir, "scores").filter("id IS NOT NULL")
    marks_by_id = scores.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("line_id", *MARK_COLUMNS))).alias("marks")
    )
    students = read_table(spark, data_dir, "students").withColumn(
        "registered", F.lit(True)
    )
    return students.join(marks_by_id, "id", "full").select(
        "id",
        is_true("registered").alias("registered"),
        "name",
        "byear",
        F.coalesce("marks", F.array()).alias("marks"),
        is_true("registered AND size(marks) = 1").alias("one_to_one"),
    )


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that inner joins drop: students without a score, and scores or sheets without a student."""
    tables = {
        "students": read_table(spark, data_dir, "students"),
        "scores": read_table(spark, data_dir, "scores"),
        "score_sheets": deduplicate_sheets(
            read_table(spark, data_dir, "score_sheets"), "id"
        ),
    }
    ids = union_all(
        table.select("id", F.lit(name).alias("source"))
        for name, table in tables.items()
    )
    counts_by_id = (
        ids.dropna()
        .groupBy("id")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in tables])
    )
    match_counts = counts_by_id.selectExpr(
        "id",
        """stack(3, 'students', students, scores,
                    'scores', scores, students,
                    'score_sheets', score_sheets, students) AS (source, records, partners)""",
    )
    return match_counts.filter("records > 0 AND partners = 0").select(
        "source", "id", "records"
    )


def join_funnel_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per birth year at each funnel step: registered, scored, high marks, selected."""
    students = read_table(spark, data_dir, "students")
    joined = students.join(
        get_latest_scores(read_table(spark, data_dir, "scores")), "id", "left"
    )
    return joined.groupBy("byear").agg(
        F.count("*").alias("registered"),
        F.count("line_id").alias("scored"),
        F.count_if(F.expr(SCORE_FILTER)).alias("high"),
        F.count_if(F.expr(HONOUR_ROLL_FILTER)).alias("selected"),
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the honour roll size for every combination of birth year and mark cutoffs.

    Students are pre-aggregated by year and lowest mark, both clipped to the sweep range, so that
    only this small histogram is exploded over the cutoffs it satisfies.
    """
    years, marks = SWEPT_YEARS, SWEPT_MARKS
    scores = get_latest_scores(read_table(spark, data_dir, "scores")).dropna()
    histogram = (
        read_table(spark, data_dir, "students")
        .filter(F.col("byear") >= years[0])
        .join(scores.filter(F.least(*MARK_COLUMNS) > marks[0]), "id")
        .groupBy(
            F.least("byear", F.lit(years[-1])).alias("last_year"),
            F.least(F.least(*MARK_COLUMNS) - 1, F.lit(marks[-1])).alias("last_mark"),
        )
        .count()
    )
    zero_fill_row = spark.range(0, 1, numPartitions=1).select(
        F.lit(years[-1]), F.lit(marks[-1]), F.lit(0)
    )
    return (
        histogram.union(zero_fill_row)
        .withColumn(
            "min_year",
            F.expr(f"explode(sequence({years[0]}, last_year, {years.step}))"),
        )
        .withColumn(
            "mark_above",
            F.expr(f"explode(sequence({marks[0]}, last_mark, {marks.step}))"),
        )
        .groupBy("min_year", "mark_above")
        .agg(F.sum("count").alias("selected"))
    )


def hot_key_sheet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sheets to registered students, splitting hot keys such as the guest account across tasks."""
    sheets = read_table(spark, data_dir, "score_sheets").filter("id IS NOT NULL")
    students = read_table(spark, data_dir, "students")
    joined = chunked_join(
        deduplicate_sheets(sheets, "id", *MARK_COLUMNS), students, "id", like=sheets
    )
    return joined.select(
        "sheet_id",
        "id",
        "name",
        "byear",
        *MARK_COLUMNS,
        is_true(HONOUR_ROLL_FILTER).alias("qualifies"),
    )


def many_to_many_sheet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sheet to every score line with the same id, and compute the `gain` in total marks."""
    sheets = read_table(spark, data_dir, "score_sheets").filter("id IS NOT NULL")
    scores = read_table(spark, data_dir, "scores").filter("id IS NOT NULL")
    total = F.expr("bigint(s1) + s2 + s3")
    sheet_totals = deduplicate_sheets(
        sheets.withColumn("on_sheet", total), "id", "on_sheet"
    )
    joined = many_to_many_join(
        sheet_totals,
        scores.select("line_id", "id", total.alias("on_file")),
        "id",
        like=sheets,
    )
    return joined.selectExpr("sheet_id", "line_id", "id", "on_sheet - on_file AS gain")


def heaviest_join_keys(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ids that produce the most rows in `many_to_many_sheet_join`, using only per-key counts."""
    sheet_counts = (
        read_table(spark, data_dir, "score_sheets")
        .groupBy("id")
        .agg(F.count_distinct("sheet_id").alias("sheets"))
    )
    score_counts = (
        read_table(spark, data_dir, "scores")
        .groupBy("id")
        .agg(F.count("*").alias("score_lines"))
    )
    pair_counts, metrics = materialize_with_metrics(
        sheet_counts.join(score_counts, "id").withColumn(
            "pairs", F.expr("sheets * score_lines")
        ),
        all_pairs=F.sum(F.col("pairs").cast("double")),
    )
    sort_order = F.desc("pairs"), F.asc("id")
    return (
        pair_counts.orderBy(*sort_order)
        .limit(top)
        .select(
            "id",
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
            "sheets",
            "score_lines",
            "pairs",
            (F.col("pairs") / F.lit(metrics["all_pairs"])).alias("share"),
            F.ceil(F.col("sheets") / CHUNK_ROWS).alias("chunks"),
        )
    )
