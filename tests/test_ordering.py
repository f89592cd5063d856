"""Test row numbers, running sums and chunk assignment across partition boundaries."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pairsift.jobs.export import ordered_sheet_export
from pairsift.operators.ordering import with_chunks, with_positions
from tests.support import read_output_lines


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_positions_and_running_sums(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id % 3 = 0, 5, id % 50) * 100000000000000000 AS amount"
    )
    rows = (
        with_positions(df, F.desc("amount"), "id", running_sum_of="amount")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, 1001))
    assert rows == sorted(rows, key=lambda row: (-row.amount, row.id))
    assert [row.running_sum for row in rows] == list(
        accumulate(row.amount for row in rows)
    )
    assert {row.total for row in rows} == {rows[-1].running_sum}


def test_chunks_are_full_except_last_in_group(spark):
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 700 THEN 'a' WHEN id < 999 THEN 'b' ELSE 'c' END AS g"
    )
    chunk_sizes_df = with_chunks(df, "g", "id", 100).groupBy("g", "chunk").count()
    full_chunks = [("a", chunk, 100) for chunk in range(7)] + [
        ("b", 0, 100),
        ("b", 1, 100),
    ]
    assert sorted(chunk_sizes_df.collect()) == [*full_chunks, ("b", 2, 99), ("c", 0, 1)]


def test_export_preserves_order_and_splits_hot_key_across_files(
    spark, tables, tmp_path
):
    exported_rows = (
        ordered_sheet_export(spark, tables, str(tmp_path / "out"))
        .orderBy("position")
        .collect()
    )
    assert read_output_lines(tmp_path / "out") == [row.line for row in exported_rows]
    assert [row.position for row in exported_rows] == list(
        range(1, len(exported_rows) + 1)
    )
    assert (
        sum(
            b"\n77\t" in part_file.read_bytes()
            for part_file in (tmp_path / "out").glob("part-*")
        )
        > 1
    )
