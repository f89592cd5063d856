"""Tests that estimates stay within their error bounds on inputs large enough to require approximation."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from pairsift import Nearness
from pairsift.domain.titles import build_title_indexes, match_titles
from pairsift.operators import estimates as operators
from pairsift.operators.estimates import (
    AccuracyConfig,
    estimate_join_sizes,
    estimate_key_overlaps,
    estimate_near_pairs,
)
from pairsift.operators.similarity import near_pairs
from pairsift.operators.sketches import frequent_keys
from pairsift.operators.text_index import TextIndex
from pairsift.plans import estimates
from pairsift.sources.tables import read_table
from tests.support import (
    column,
    brute_force_similar_pairs,
    random_text,
    split_title_sides,
)


def test_join_size_estimates_with_skewed_key_and_low_overlap(spark):
    tables = {
        "wide": spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS id"),
        "narrow": spark.range(300_000).selectExpr("if(id < 6, -1, id) AS id"),
        "apart": spark.range(599_970, 900_000),
    }
    sizes = {
        (left, right): row_count
        for left, right, row_count in estimate_join_sizes(tables, "id").collect()
    }
    exact_size = 200_000 * 6 + 199_996
    assert sizes["wide", "narrow"] == exact_size
    assert (sizes["wide", "apart"], sizes["narrow", "apart"]) == (20, 0)
    repartitioned_tables = {name: df.repartition(7) for name, df in tables.items()}
    assert {
        (left, right): row_count
        for left, right, row_count in estimate_join_sizes(
            repartitioned_tables, "id"
        ).collect()
    } == sizes


def test_key_overlap_estimates_when_cardinality_exceeds_sketch_size(spark):
    tables = {
        "a": spark.range(400_000),
        "b": spark.range(600_000, 1_600_000).selectExpr("id div 2 AS id"),
    }
    overlaps = estimate_key_overlaps({**tables, "none": spark.range(0)}, "id").collect()
    assert overlaps[0][2:] == pytest.approx((400_000, 500_000, 100_000), rel=0.03)
    assert [row[2:] for row in overlaps[1:]] == [
        (overlaps[0].left_ids, 0, 0),
        (overlaps[0].right_ids, 0, 0),
    ]


def test_finds_frequent_keys_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END AS id"
    key_counts = dict(
        frequent_keys(
            spark.range(1_200_000).selectExpr(key_expr), "id", 0.002, 0.001
        ).collect()
    )
    assert key_counts == pytest.approx({-1: 400_000, -2: 4000}, abs=1200)


def test_sampled_near_pair_estimate_is_robust_to_skew(spark):
    rng = random.Random(5)
    xs = [random_text(rng, 20) for _ in range(16_000)]
    hub_text = random_text(rng, 60)
    hub_matches = {hub_text + random_text(rng, 3) for _ in range(6000)}
    ys = [f"{x}s" for x in xs[:12_000]] + sorted(hub_matches)
    indexes = (
        TextIndex.fitted(column(spark, texts, "t STRING"), "t", Nearness())
        for texts in ([*xs, hub_text], ys)
    )
    pair_count, x_entries, error, x_sample_fraction = estimate_near_pairs(
        *indexes, AccuracyConfig(first_texts=3000)
    ).first()
    assert x_sample_fraction < 0.2
    assert (pair_count, x_entries) == pytest.approx(
        (12_000 + len(hub_matches), 12_001), rel=0.06
    )
    assert (
        x_entries != 12_001
        and abs(pair_count - 12_000 - len(hub_matches)) < 4 * error < 0.1 * pair_count
    )


def test_rare_match_estimates_stay_within_error_bound_across_seeds(spark):
    title_expr = "base64(unhex(left(md5(string(id)), 24)))"
    x_df = spark.range(60_000).selectExpr(f"{title_expr} AS t")
    y_df = spark.range(59_800, 119_800).selectExpr(f"{title_expr} || 's' AS t")
    indexes = [TextIndex.fitted(df, "t", Nearness()) for df in (x_df, y_df)]
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda seed: estimate_near_pairs(
                    *indexes, AccuracyConfig(seed=seed)
                ).first(),
                range(10),
            )
        )
    assert all(
        175 <= row.pairs <= 225 and 175 <= row.x_entries <= 225 for row in results
    )


def test_title_pair_estimate_uses_sample_and_ignores_row_order(
    spark, data_root, monkeypatch
):
    lines_df = read_table(spark, str(data_root / "sf0.1"), "title_lines")
    exact_counts = (
        match_titles(lines_df).selectExpr("count(*)", "count(DISTINCT x)").first()
    )
    sampled_pair_dfs = []
    monkeypatch.setattr(
        operators,
        "near_pairs",
        lambda *indexes: sampled_pair_dfs.append(near_pairs(*indexes))
        or sampled_pair_dfs[-1],
    )
    estimate = estimates.title_pair_count_estimate(
        spark, str(data_root / "sf0.1")
    ).first()
    assert estimate == pytest.approx(exact_counts, rel=0.1)
    assert sampled_pair_dfs[0].filter("distance > 0").count() < 0.6 * exact_counts[0]
    assert (
        estimate_near_pairs(
            *build_title_indexes(lines_df.union(lines_df).repartition(7))
        ).first()[:2]
        == estimate
    )


def test_estimates_are_exact_for_small_tables(spark, tables, table_rows):
    id_counts = {
        name: Counter(
            row[id_index] for row in table_rows[name] if row[id_index] is not None
        )
        for name, id_index in (("students", 0), ("scores", 1), ("score_sheets", 1))
    }
    table_pairs = list(combinations(id_counts, 2))
    assert estimates.join_size_estimate(spark, tables).collect() == [
        (
            left,
            right,
            sum(
                count * id_counts[right][key] for key, count in id_counts[left].items()
            ),
        )
        for left, right in table_pairs
    ]
    assert estimates.key_overlap_estimate(spark, tables).collect() == [
        (
            left,
            right,
            len(id_counts[left]),
            len(id_counts[right]),
            len(id_counts[left] & id_counts[right]),
        )
        for left, right in table_pairs
    ]

    sheet_counts = id_counts["score_sheets"]
    heavy_hitters = dict(estimates.heavy_keys_approx(spark, tables).collect())
    assert all(
        count == sheet_counts[key] >= 0.001 * sheet_counts.total()
        for key, count in heavy_hitters.items()
    )
    assert all(
        key in heavy_hitters
        for key, count in sheet_counts.items()
        if count >= 0.002 * sheet_counts.total()
    )

    matched_xs = [
        x
        for x, *_, distance in brute_force_similar_pairs(
            *split_title_sides(table_rows["title_lines"])
        )
        if distance
    ]
    assert estimates.title_pair_count_estimate(spark, tables).collect() == [
        (len(matched_xs), len(set(matched_xs)))
    ]
