"""Data quality checks on the raw input lines, to run before the joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.roster import (
    parse_roster,
    get_roster_join_side,
    filter_valid_lines,
)
from pairsift.domain.titles import NGRAM_LENGTH, get_title_join_side
from pairsift.functions.text import trimmed
from pairsift.operators.keys import raise_on_duplicates
from pairsift.sources.tables import read_table


def tagged_roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid roster line with its numeric id, join side and raw payload."""
    lines = filter_valid_lines(
        parse_roster(read_table(spark, data_dir, "roster_lines"))
    )
    return lines.select(
        "line_id", "id", get_roster_join_side().alias("side"), "payload"
    )


def repeated_key_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the ids with multiple valid lines in one roster file. With `strict`, raise if any exist.

    `variants` counts an id's distinct payloads, so 1 means that the lines are exact duplicates.
    """
    lines = filter_valid_lines(
        parse_roster(read_table(spark, data_dir, "roster_lines"))
    )
    per_id = lines.groupBy("file_name", "id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("payload").alias("variants"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    duplicates = per_id.filter("line_count > 1")
    if strict:
        raise_on_duplicates(duplicates)
    return duplicates


def title_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each title list, counting padded, too short and duplicate lines, and entries with unusual characters."""
    lines = read_table(spark, data_dir, "title_lines").select(
        get_title_join_side().alias("side"), "line", trimmed("line").alias("title")
    )
    per_title = lines.groupBy("title").agg(
        *[F.expr(f"count_if(side = '{side}') AS lines_{side}") for side in "XY"],
        *[
            F.expr(f"count_if(side = '{side}' AND line <> title) AS padded_{side}")
            for side in "XY"
        ],
    )
    per_side = per_title.selectExpr(
        f"if(length(title) >= {NGRAM_LENGTH}, title, NULL) AS entry",
        "least(lines_X, lines_Y) > 0 AS shared",
        "stack(2, 'X', lines_X, padded_X, 'Y', lines_Y, padded_Y) AS (side, lines, padded)",
    )
    return (
        per_side.filter("lines > 0")
        .groupBy("side")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("padded").alias("padded"),
            F.expr("sum(if(entry IS NULL, lines, 0))").alias("too_short"),
            F.count("entry").alias("entries"),
            F.expr("sum(if(entry IS NULL, 0, lines - 1))").alias("repeats"),
            F.count_if(F.col("entry").rlike(r"[\x00-\x20]")).alias("inner_space"),
            F.count_if(F.col("entry").rlike(r"[\x{10000}-\x{10FFFF}]")).alias(
                "beyond_bmp"
            ),
            F.expr("count_if(shared AND entry IS NOT NULL)").alias("on_both_sides"),
            F.max(F.length("entry")).alias("longest"),
        )
    )
