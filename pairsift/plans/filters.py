"""Build, store and probe membership filters for the exam tables and the title lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER
from pairsift.domain.titles import parse_titles, split_by_side
from pairsift.functions.columns import Condition, is_true, union_all
from pairsift.operators.prime_filter import (
    LARGE_PRIMES,
    MEDIUM_PRIMES,
    SMALL_PRIMES,
    TINY_PRIMES,
    FilterSet,
    PrimeFilter,
    Primes,
    filter_size,
    merge_filter_words,
)
from pairsift.operators.screening import Screening, screen_until_stable
from pairsift.operators.sized_filter import GroupFilters, SizedFilter
from pairsift.operators.skew import chunked_join
from pairsift.sources.publish import publish_table
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table, create_small_df

COMPARED_SETUPS = (
    Screening("one_way", TINY_PRIMES),
    Screening("mutual", TINY_PRIMES),
    Screening("mutual", SMALL_PRIMES),
    Screening("mutual", MEDIUM_PRIMES),
    Screening("qualified", SMALL_PRIMES),
    Screening("qualified", LARGE_PRIMES),
)
DAILY_FALSE_POSITIVE_RATE = 0.001

_OTHER_SOURCE = {"students": "scores", "scores": "students"}


def key_filter_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store filters of all student ids and all score ids in three sizes, and return their bitmap words."""
    rows = _union_source_rows(spark, data_dir)
    return _build_stored_filters(
        rows, [TINY_PRIMES, SMALL_PRIMES, MEDIUM_PRIMES], ["source"], output
    ).words


def qualified_filter_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    student_where: Condition = STUDENT_FILTER,
    score_where: Condition = SCORE_FILTER,
) -> DataFrame:
    """Store filters of the ids that satisfy their table's predicate in two sizes, and return their bitmap words."""
    rows = _union_source_rows(spark, data_dir, student_where, score_where).filter(
        "qualifies"
    )
    return _build_stored_filters(
        rows, [SMALL_PRIMES, LARGE_PRIMES], ["source"], output
    ).words


def key_filter_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe score id filters of four sizes with each student id; `has_score` separates true from false positives."""
    prime_lists = [TINY_PRIMES, SMALL_PRIMES, MEDIUM_PRIMES, LARGE_PRIMES]
    scores = read_table(spark, data_dir, "scores")
    filters = _build_stored_filters(scores, prime_lists, [])
    students = _with_membership_flag(
        read_table(spark, data_dir, "students"), scores, "id", "has_score"
    )
    for size in map(filter_size, prime_lists):
        students = filters.get(size).flag(students, "id", f"passes_{size}")
    return students


def mutual_filter_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each table that pass a filter of the other table's qualifying ids, for two filter sizes.

    `false_positive` marks rows whose id does not actually qualify in the other table.
    """
    prime_lists = [SMALL_PRIMES, LARGE_PRIMES]
    rows = _union_source_rows(spark, data_dir)
    qualifying = rows.filter("qualifies")
    filters = _build_stored_filters(qualifying, prime_lists, ["source"])
    candidates = union_all(
        filters.get(size, source=other_source)
        .screen(rows.filter(F.col("source") == source), "id")
        .select(
            F.lit(size).alias("size"),
            "source",
            "row_id",
            "id",
            F.lit(other_source).alias("other"),
        )
        for size in map(filter_size, prime_lists)
        for source, other_source in _OTHER_SOURCE.items()
    )
    source_flags = qualifying.groupBy("id").agg(
        *[
            F.bool_or(F.col("source") == source).alias(source)
            for source in _OTHER_SOURCE
        ]
    )
    joined = chunked_join(candidates, source_flags, "id", "left", like=rows)
    false_positive = ~is_true("if(other = 'scores', scores, students)")
    return joined.select(
        "size", "source", "row_id", "id", false_positive.alias("false_positive")
    )


def filter_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the set bits in the score filter and the rows retained for each of `COMPARED_SETUPS`.

    Each table is probed in a single pass that flags its rows for all setups.
    """
    rows = _union_source_rows(spark, data_dir)
    filter_sets = {}
    for qualified, members in ((False, rows), (True, rows.filter("qualifies"))):
        prime_lists = {
            setup.primes
            for setup in COMPARED_SETUPS
            if (setup.mode == "qualified") == qualified
        }
        filter_sets[qualified] = _build_stored_filters(
            members, sorted(prime_lists), ["source"]
        )

    def get_filter(setup: Screening, source: str) -> PrimeFilter:
        return filter_sets[setup.mode == "qualified"].get(
            filter_size(setup.primes), source=source
        )

    def build_label_exprs(setup: Screening) -> list[str]:
        return [f"'{setup.mode}' AS mode", f"{filter_size(setup.primes)} AS size"]

    def count_retained_rows(source: str) -> DataFrame:
        flagged = rows.filter(F.col("source") == source).select("id")
        count_structs = []
        for i, setup in enumerate(COMPARED_SETUPS):
            is_filtered = source == "students" or setup.mode != "one_way"
            if is_filtered:
                flagged = get_filter(setup, _OTHER_SOURCE[source]).flag(
                    flagged, "id", f"passes_{i}"
                )
            count_expr = f"count_if(passes_{i})" if is_filtered else "count(*)"
            count_structs.append(
                f"struct({', '.join(build_label_exprs(setup))}, {count_expr} AS {source}_kept)"
            )
        return flagged.selectExpr(
            f"array({', '.join(count_structs)}) AS tallies"
        ).select(F.inline("tallies"))

    bit_counts = union_all(
        get_filter(setup, "scores").words.selectExpr(
            *build_label_exprs(setup), "bit_count(bits) AS score_bits"
        )
        for setup in COMPARED_SETUPS
    )
    counts = bit_counts
    for source in _OTHER_SOURCE:
        counts = counts.unionByName(
            count_retained_rows(source), allowMissingColumns=True
        )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("score_bits", "students_kept", "scores_kept")
    )
    return counts.groupBy("mode", "size").agg(*totals)


def mutual_filter_fixpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Iteratively filter each side's qualifying ids by the other side's until no more ids are removed.

    Stores the remaining (source, id) rows, and returns both sides' id counts initially and after each iteration.
    """
    ids = _union_source_rows(spark, data_dir).filter("qualifies")
    students, scores, id_counts = screen_until_stable(
        ids.filter("source = 'students'"),
        ids.filter("source = 'scores'"),
        "id",
        MEDIUM_PRIMES,
    )
    remaining = students.selectExpr("'students' AS source", "id").union(
        scores.selectExpr("'scores'", "id")
    )
    publish_table(remaining, output or new_scratch_path(spark, "remaining-ids"))
    iteration_stats = [
        (iteration, *counts) for iteration, counts in enumerate(id_counts)
    ]
    return create_small_df(
        spark, iteration_stats, "round INT, student_ids BIGINT, score_ids BIGINT"
    )


def daily_filter_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store per-day filters of sheet ids and their union, and return daily, new and cumulative set-bit counts."""
    output = output or new_scratch_path(spark, "daily-filters")
    daily = _build_stored_filters(
        _read_sheet_ids_by_day(spark, data_dir),
        [LARGE_PRIMES],
        ["day"],
        f"{output}/daily",
    ).words
    FilterSet(merge_filter_words(daily), [LARGE_PRIMES]).save(f"{output}/merged")

    # Both windows have at most one row per calendar day in each partition.
    preceding_days = (
        Window.partitionBy("word")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    already_set = F.coalesce(F.bit_or("bits").over(preceding_days), F.lit(0))
    per_day = (
        daily.withColumn("already_set", already_set)
        .groupBy("day")
        .agg(
            F.expr("sum(bit_count(bits))").alias("day_bits"),
            F.expr("sum(bit_count(bits & ~already_set))").alias("new_bits"),
        )
    )
    return per_day.withColumn(
        "merged_bits", F.sum("new_bits").over(Window.orderBy("day"))
    )


def daily_filter_skipping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return (id, day) for each deleted student and each day of the sheet archive that may contain their id.

    The lookup uses only the stored per-day filters, so all other days can be skipped without being read.
    """
    output = output or new_scratch_path(spark, "day-filters")
    filters = GroupFilters.build(
        _read_sheet_ids_by_day(spark, data_dir),
        "id",
        "day",
        output,
        DAILY_FALSE_POSITIVE_RATE,
    )
    deleted_ids = (
        read_table(spark, data_dir, "student_changes")
        .filter("op = 'delete'")
        .select("id")
        .distinct()
    )
    return filters.candidate_groups(deleted_ids, "id")


def sized_filter_probe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the students who pass a stored filter sized for the number of score ids."""
    scores = read_table(spark, data_dir, "scores")
    score_filter = SizedFilter.build(
        scores, "id", output or new_scratch_path(spark, "score-filter")
    )
    candidates = score_filter.screen(read_table(spark, data_dir, "students"), "id")
    return _with_membership_flag(candidates, scores, "id", "has_score")


def title_filter_probe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the X entries that pass a stored filter of the Y entries; `listed` marks the true positives."""
    titles = parse_titles(read_table(spark, data_dir, "title_lines")).withColumnRenamed(
        "entry", "x"
    )
    x_titles, y_titles = split_by_side(titles)
    y_filter = SizedFilter.build(
        y_titles, "x", output or new_scratch_path(spark, "title-filter")
    )
    return _with_membership_flag(
        y_filter.screen(x_titles.select("x").distinct(), "x"), y_titles, "x", "listed"
    )


def _union_source_rows(
    spark: SparkSession,
    data_dir: str,
    student_where: Condition = STUDENT_FILTER,
    score_where: Condition = SCORE_FILTER,
) -> DataFrame:
    """Return (source, row_id, id, qualifies) for the student and score rows with a non-null id."""
    return union_all(
        read_table(spark, data_dir, source)
        .filter("id IS NOT NULL")
        .select(
            F.lit(source).alias("source"),
            F.col(row_id_col).alias("row_id"),
            "id",
            is_true(predicate).alias("qualifies"),
        )
        for source, row_id_col, predicate in (
            ("students", "id", student_where),
            ("scores", "line_id", score_where),
        )
    )


def _read_sheet_ids_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_sheets").select(
        F.col("received_at").cast("date").alias("day"), "id"
    )


def _build_stored_filters(
    rows: DataFrame,
    prime_lists: Sequence[Primes],
    group_cols: list[str],
    output: str | None = None,
) -> FilterSet:
    return FilterSet.build(
        rows,
        "id",
        prime_lists,
        output or new_scratch_path(rows.sparkSession, "filters"),
        group_cols,
    )


def _with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return (key, flag_col), flagging the keys of `df` that exist in `members`. Keys in `df` must be unique."""
    member_keys = members.select(key).distinct().withColumn(flag_col, F.lit(True))
    return (
        df.select(key)
        .join(member_keys, key, "left")
        .select(key, is_true(flag_col).alias(flag_col))
    )
