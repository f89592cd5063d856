"""Test that every equi-join strategy returns the same rows and uses the expected physical plan."""

import pytest
from pyspark.sql import functions as F

from pairsift import (
    Screening,
    filtered_join,
    keep_first,
    keep_last,
    lookup_join,
    require_unique,
    screened_join,
)
from pairsift.jobs.honour_roll import count_lines_by_id
from pairsift.operators import skew
from pairsift.operators.keys import DuplicateKeyError
from pairsift.operators.skew import (
    TILES_PER_PARTITION,
    ChunkPlan,
    ProfiledTable,
    chunked_join,
)
from pairsift.plans.joins import filtered_key_join
from pairsift.sources.tables import create_small_df
from tests.support import (
    to_multiset,
    get_physical_plan,
    record_return_values,
    count_rows_per_partition,
)

LEFT_ROWS = [
    (key, value) for value, key in enumerate([1, 1, 2, 3, None, -4, 5, 5, 7920])
]
RIGHT_ROWS = [(key, value) for value, key in enumerate([9, 1, 1, 2, None, -4, 5, 3])]
EXPECTED_JOIN_ROWS = [
    (key, a, b)
    for key, a in LEFT_ROWS
    for right_key, b in RIGHT_ROWS
    if key == right_key and key and a != 2 and b < 7
]


@pytest.fixture(scope="module")
def sides(spark):
    return create_small_df(spark, LEFT_ROWS, "id BIGINT, a INT"), create_small_df(
        spark, RIGHT_ROWS, "id BIGINT, b INT"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 1, a third are null, and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE int(id) END AS key"
    return spark.range(60_000).selectExpr(key_expr, "id AS a")


def digest(df):
    return df.select(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.mark.parametrize(
    "strategy, step",
    [
        ("chunked", "Join"),
        ("many_to_many", "Join"),
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_all_join_strategies_return_same_rows(sides, strategy, step):
    joined_df = filtered_join(*sides, "id", "a <> 2", F.col("b") < 7, strategy=strategy)
    assert step in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(EXPECTED_JOIN_ROWS)


@pytest.mark.parametrize(
    "screening",
    [
        None,
        Screening("one_way"),
        Screening("mutual", [2, 3]),
        Screening("qualified", [7919]),
    ],
    ids=str,
)
def test_prefiltering_does_not_change_join_result(sides, screening):
    assert to_multiset(
        screened_join(*sides, "id", "a <> 2", "b < 7", screening=screening)
    ) == to_multiset(EXPECTED_JOIN_ROWS)


def test_predicates_are_pushed_down_to_scans(spark, tables):
    plan = get_physical_plan(filtered_key_join(spark, tables))
    assert "GreaterThanOrEqual(byear,1990)" in plan and "GreaterThan(s1,80)" in plan


def test_lookup_join_omits_broadcast_hint_above_size_limit(sides):
    within_limit_df, over_limit_df = (
        lookup_join(*sides, "id", max_bytes=limit) for limit in (10_000, 10)
    )
    assert (
        "strategy=broadcast"
        in within_limit_df._jdf.queryExecution().analyzed().toString()
    )
    assert (
        "strategy=broadcast"
        not in over_limit_df._jdf.queryExecution().analyzed().toString()
    )
    assert to_multiset(within_limit_df) == to_multiset(over_limit_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_chunked_join_matches_plain_join_with_mixed_key_types(spark, skewed, how):
    right_df = create_small_df(
        spark,
        [(1, "p"), (1, "q"), (2, "r"), (None, "s"), (2**40, "t")],
        "key BIGINT, b STRING",
    )
    plan = ChunkPlan.of("key", skewed)
    assert len(plan.chunks) == 2
    assert digest(plan.join(skewed, right_df, how)) == digest(
        skewed.join(right_df, "key", how)
    )


def test_hot_keys_are_sampled_and_salted_only_for_shuffle_joins(
    spark, skewed, monkeypatch
):
    samples = record_return_values(monkeypatch, skew, "sample_rows")
    broadcast_join_df = chunked_join(skewed, spark.range(10).toDF("key"), "key", "left")
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
        and "Exchange hash" not in get_physical_plan(broadcast_join_df)
        and not samples
    )
    shuffle_join_df = chunked_join(
        skewed, spark.range(10**9).toDF("key"), "key", "left"
    )
    assert (
        "BroadcastHashJoin" not in get_physical_plan(shuffle_join_df)
        and "_tile" in get_physical_plan(shuffle_join_df)
        and samples
    )


def test_profiled_table_detects_hot_keys_without_sampling(
    spark, shuffled_joins, monkeypatch
):
    samples = record_return_values(monkeypatch, skew, "sample_rows")
    left_df = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    right_df = spark.range(9000).toDF("key")
    profiled = ProfiledTable.of(left_df, "key", "id", top=F.max("id"))
    assert (
        profiled.measured == {"rows": 6000, "top": 5999}
        and not profiled.plan("id").chunks
    )
    assert list(profiled.plan("key").chunks.values()) == [(6, 1)]
    joined_df = profiled.join(right_df, "key")
    assert (
        digest(joined_df) == digest(left_df)
        and max(count_rows_per_partition(joined_df)) < 2000
        and not samples
    )

    monkeypatch.setattr(skew, "MOST_OBSERVED_PARTITIONS", 4)
    assert (
        digest(ProfiledTable.of(left_df, "key").join(right_df, "key"))
        == digest(left_df)
        and samples
    )


def test_count_lines_by_id_avoids_sort_aggregate(spark):
    lines_df = spark.range(4).selectExpr("id div 3 AS id", "string(id) AS payload")
    counts_df = count_lines_by_id(lines_df, lines_df, "payload > '0'", None)
    assert "SortAggregate" not in get_physical_plan(counts_df) and to_multiset(
        counts_df
    ) == to_multiset([(0, 3, 3, 5), (1, 1, 1, 2)])


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, shuffled_joins):
    joined_df = chunked_join(
        spark.range(100_000, numPartitions=8).selectExpr("1L AS key"),
        spark.range(5).toDF("key"),
        "key",
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        sum(partition_sizes) == 100_000
        and len(partition_sizes) > 3
        and max(partition_sizes) < 50_000
    )


def test_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    left_df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS a")
    right_df = spark.range(3000).selectExpr("if(id % 3 = 1, -1, id) AS key", "id AS b")
    plan = ChunkPlan.of("key", left_df, right_df, chunk_rows=200)
    joined_df = plan.join(left_df, right_df)
    assert digest(joined_df) == digest(left_df.join(right_df, "key"))
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_replication_is_bounded_under_extreme_skew(spark):
    df = spark.range(200_000).selectExpr("0 AS key")
    ((left_chunks, right_chunks),) = ChunkPlan.of(
        "key", df, df, chunk_rows=100
    ).chunks.values()
    assert 8 <= left_chunks * right_chunks <= 2 * 8 * TILES_PER_PARTITION


def test_outer_join_rejects_replicating_preserved_side(sides):
    with pytest.raises(ValueError, match="cannot be copied"):
        ChunkPlan.of("id", *sides).join(*sides, "left")


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = create_small_df(
        spark,
        [(1, 2, None), (1, 1, "b"), (1, None, "c")],
        "id INT, step INT, value STRING",
    )
    assert keep_last(df, "id", "step", rows=F.count("*")).collect() == [(1, 2, None, 3)]
    assert keep_first(df, "id", "step").collect() == [(1, None, "c")]


def test_require_unique_reports_duplicate_key(sides):
    _, right_df = sides
    assert require_unique(right_df, "b") is right_df
    with pytest.raises(DuplicateKeyError, match="'id': 1"):
        require_unique(right_df, "id")
