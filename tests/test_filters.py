"""Tests that membership filters have no false negatives and stay close to their target false positive rate."""

import random

import pytest
from pyspark.sql import functions as F

from pairsift import FilterSet, GroupFilters, PrimeFilter, SizedFilter
from pairsift.operators.prime_filter import LARGE_PRIMES, SMALL_PRIMES, TINY_PRIMES
from pairsift.plans.filters import (
    daily_filter_merge,
    daily_filter_skipping,
    mutual_filter_fixpoint,
    qualified_filter_build,
    sized_filter_probe,
    title_filter_probe,
)
from pairsift.sources.tables import read_table
from tests.support import (
    to_multiset,
    column,
    get_physical_plan,
    split_title_sides,
    write_tables,
)


@pytest.mark.parametrize(
    "primes, count",
    [(TINY_PRIMES, 400), ((2, 3), 50), (LARGE_PRIMES, 400), (SMALL_PRIMES, 0)],
)
def test_prime_filter_passes_key_iff_all_its_bits_are_set(spark, primes, count):
    rng = random.Random(1)
    members = [rng.randrange(-(2**63), 2**63) for _ in range(count)]
    keys = members + [rng.randrange(-(2**63), 2**63) for _ in range(2000)]
    set_bits = {key % prime for key in members for prime in primes}
    expected = {key: all(key % prime in set_bits for prime in primes) for key in keys}

    prime_filter = PrimeFilter.of(
        column(spark, [*members, None], "id BIGINT"), "id", primes
    )
    probe_df = column(spark, [*keys, None], "id BIGINT")
    assert dict(prime_filter.flag(probe_df, "id", "passes").collect()) == expected | {
        None: False
    }
    assert to_multiset(prime_filter.screen(probe_df, "id")) == to_multiset(
        [(key,) for key in keys if expected[key]]
    )


def test_flag_avoids_join_and_handles_word_boundary_bits(spark):
    members = [0, 31, 32, 63, 96]
    flagged_df = PrimeFilter.of(column(spark, members, "id BIGINT"), "id", [97]).flag(
        spark.range(97), "id", "passes"
    )
    assert "Join" not in get_physical_plan(flagged_df)
    assert [row.id for row in flagged_df.collect() if row.passes] == members


def test_saved_filters_load_with_primes_and_apply_without_shuffle(
    spark, tables, tmp_path
):
    qualified_filter_build(
        spark, tables, str(tmp_path / "out"), student_where="name = 'Ann'"
    )
    filter_set = FilterSet.load(spark, str(tmp_path / "out"))
    filtered_df = filter_set.get(max(LARGE_PRIMES), source="students").screen(
        read_table(spark, tables, "students"), "id"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert filtered_df.collect() == [(1, "Ann", 1990)]
    with pytest.raises(KeyError):
        filter_set.get(max(LARGE_PRIMES))


@pytest.mark.parametrize("primes", [[], [1], [2**31 - 1]])
def test_rejects_invalid_prime_lists(spark, primes):
    with pytest.raises(ValueError, match="needs primes"):
        PrimeFilter.of(spark.range(1), "id", primes)


def test_merged_daily_filters_equal_filter_built_from_all_ids(spark, tables, tmp_path):
    daily_filter_merge(spark, tables, str(tmp_path))
    merged_filters = FilterSet.load(spark, str(tmp_path / "merged"))
    assert to_multiset(merged_filters.words) == to_multiset(
        PrimeFilter.of(
            read_table(spark, tables, "score_sheets"), "id", LARGE_PRIMES
        ).words
    )


def test_fixpoint_iteration_eliminates_chained_false_positives(spark, tmp_path):
    def make_key_with_residues(first_residue, second_residue):
        return first_residue + 77783 * (
            (second_residue - first_residue) * pow(77783, -1, 104729) % 104729
        )

    chained_keys = [
        make_key_with_residues(position, position + 1) for position in range(10, 15)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        {
            "students": [(key, "", 2000) for key in [1, *chained_keys[0::2]]],
            "scores": [
                (line_id, key, 90, 90, 90, None)
                for line_id, key in enumerate([1, *chained_keys[1::2]])
            ],
        },
    )
    iterations_df = mutual_filter_fixpoint(spark, input_dir, str(tmp_path / "out"))
    assert iterations_df.collect() == [(0, 4, 3), (1, 2, 3), (2, 2, 1), (3, 1, 1)]
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [("students", 1), ("scores", 1)]
    )


def test_sized_filter_meets_false_positive_rate_and_size_targets_at_scale(
    spark, tmp_path
):
    num_keys = 300_000
    members_df = spark.range(2 * num_keys).selectExpr("id div 2 AS id")
    SizedFilter.build(members_df, "id", str(tmp_path / "out"))
    assert (
        sum(path.stat().st_size for path in (tmp_path / "out").iterdir()) < 2 * num_keys
    )

    sized_filter = SizedFilter.load(spark, str(tmp_path / "out"))
    probe_df = spark.range(2 * num_keys).selectExpr("int(id) AS id")
    count_exprs = F.count_if(F.col("id") < num_keys), F.count_if(
        F.col("id") >= num_keys
    )
    broadcast_counts, shuffle_counts = (
        sized_filter.screen(probe_df, "id", max_bytes=limit).agg(*count_exprs).first()
        for limit in (2**30, 0)
    )
    assert broadcast_counts == shuffle_counts
    assert broadcast_counts[0] == num_keys
    assert 0.005 * num_keys < broadcast_counts[1] < 0.011 * num_keys


def test_group_filters_are_sized_per_group(spark, tmp_path):
    df = spark.range(40_000).selectExpr("id", "int(log10(id + 1)) AS size_class")
    filters = GroupFilters.build(df, "id", "size_class", str(tmp_path / "out"), 0.001)
    assert len(filters.block_counts) == 5
    candidates_df = filters.candidate_groups(df.select("id"), "id")
    is_correct_group = F.expr("int(log10(id + 1)) = size_class")
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_correct_group), F.count_if(~is_correct_group)
    ).first()
    assert true_positives == 40_000
    assert false_positives < 0.001 * 4 * 40_000


def assert_filter_results(results, candidates, members):
    """Assert no false negatives and few false positives. `results` maps each passing candidate to whether it is a member."""
    assert {
        key for key, is_member in results.items() if is_member
    } == candidates & members
    false_positives = {key for key, is_member in results.items() if not is_member}
    assert false_positives <= candidates - members
    assert len(false_positives) <= 0.02 * len(candidates - members) + 10


def test_sized_filter_probe_on_students(spark, tables, table_rows):
    student_ids = {row[0] for row in table_rows["students"]}
    scored_ids = {row[1] for row in table_rows["scores"]}
    assert_filter_results(
        dict(sized_filter_probe(spark, tables).collect()), student_ids, scored_ids
    )


def test_sized_filter_probe_on_titles(spark, tables, table_rows):
    assert_filter_results(
        dict(title_filter_probe(spark, tables).collect()),
        *split_title_sides(table_rows["title_lines"]),
    )


def test_daily_filters_return_every_day_containing_a_deleted_student(
    spark, tables, table_rows
):
    deleted_ids = {
        row[1] for row in table_rows["student_changes"] if row[2] == "delete"
    }
    student_days = {(row[1], row[-1].date()) for row in table_rows["score_sheets"]}
    expected = {(key, day) for key, day in student_days if key in deleted_ids}
    actual = to_multiset(daily_filter_skipping(spark, tables))
    assert expected <= set(actual) and set(actual.values()) == {1}
    assert (
        len(actual) - len(expected)
        <= 0.002 * len(deleted_ids) * len({day for _, day in student_days}) + 10
    )
