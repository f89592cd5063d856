"""Test that tiled verification matches pairwise distances with far less text replication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairsift import Nearness, similarity_join, similarity_self_join
from pairsift.operators import pair_tiles
from pairsift.operators.gram_tokens import intersection_sizes_by_index
from pairsift.operators.pair_tiles import (
    distances_in_tiles,
    should_tile,
    tile_members,
    assign_tiles,
)
from pairsift.operators.similarity import HANDLE_COLUMNS
from pairsift.operators.skew import ProfiledTable
from pairsift.sources.tables import create_small_df
from tests.support import (
    to_multiset,
    count_qgrams,
    add_random_typos,
    brute_force_similar_pairs,
    random_text,
    record_return_values,
)


def candidates(pairs_df, grams=8000):
    return ProfiledTable.of(
        pairs_df.toDF(*HANDLE_COLUMNS).withColumn("grams", F.lit(grams)),
        *HANDLE_COLUMNS,
        grams=F.sum("grams"),
    )


@pytest.fixture(scope="module")
def variants():
    """Return long near-duplicate texts: two large clusters with pairs above and below the threshold, and a few small ones."""
    rng, texts = random.Random(1), []
    for cluster_size in 70, 50, 2, 2, 1:
        base_text = random_text(rng, 700, "abcdefg 😀é")
        texts += [
            add_random_typos(rng, base_text, rng.randrange(1, 12))
            for _ in range(cluster_size)
        ]
    return sorted(set(texts))


@given(
    st.lists(st.text("ab😀", max_size=12), min_size=1, max_size=5), st.integers(1, 5)
)
def test_intersection_sizes_by_index_match_multiset_intersection(texts, q):
    y_indices, x_indices = np.indices([len(texts)] * 2).reshape(2, -1)
    expected = [
        (count_qgrams(texts[x], q) & count_qgrams(texts[y], q)).total()
        for x, y in zip(x_indices, y_indices)
    ]
    assert (
        intersection_sizes_by_index(texts, x_indices, y_indices, q).tolist() == expected
    )


def test_clusters_of_long_texts_are_verified_in_tiles(
    spark, variants, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(pair_tiles, "BLOCK_WEIGHT", 30_000)
    monkeypatch.setattr(pair_tiles, "BATCH_WEIGHT", 60_000)
    tile_member_dfs = record_return_values(monkeypatch, pair_tiles, "tile_members")
    df = create_small_df(spark, list(enumerate(variants * 2)), "id BIGINT, body STRING")
    result_df = similarity_self_join(df, "body", Nearness(5), id=F.min("id"))
    assert result_df.columns == [
        "x",
        "x_id",
        "y",
        "y_id",
        "common",
        "union_size",
        "distance",
    ]
    rows = result_df.collect()
    expected = [
        pair
        for pair in brute_force_similar_pairs(variants, variants, 5)
        if pair[0] < pair[1]
    ]
    assert to_multiset(
        (*sorted([row.x, row.y]), *row[-3:]) for row in rows
    ) == to_multiset(expected)
    assert all(
        (variants[row.x_id], variants[row.y_id]) == (row.x, row.y) for row in rows
    )
    assert 3 * tile_member_dfs[0].count() < len(expected)


def test_tiling_respects_join_sides_and_blocking_keys(spark, variants, monkeypatch):
    tile_member_dfs = record_return_values(monkeypatch, pair_tiles, "tile_members")
    sides = {1: variants, 2: variants[::2]}, {
        1: variants[::2],
        2: variants[1::2],
        3: variants,
    }
    rows_per_side = (
        [(year, text) for year, texts in side.items() for text in texts]
        for side in sides
    )
    left_df, right_df = (
        create_small_df(spark, rows, "year INT, body STRING") for rows in rows_per_side
    )
    result_df = similarity_join(
        left_df, "body", right_df, "body", Nearness(5), block=["year"]
    )
    expected = [
        (year, *pair)
        for year in (1, 2)
        for pair in brute_force_similar_pairs(sides[0][year], sides[1][year], 5)
    ]
    assert tile_member_dfs and to_multiset(result_df) == to_multiset(expected)


def test_tile_size_is_bounded_for_cliques_and_stars(spark):
    clique_df = (
        spark.range(600 * 600)
        .selectExpr("id div 600 AS x", "id % 600 AS y")
        .filter("x < y")
    )
    stars_df = spark.range(1000, 21_000).selectExpr(
        "stack(2, -1L, id, -id, -2L) AS (x, y)"
    )
    endpoint_cols = [
        func(F.xxhash64("x"), F.xxhash64("y")) for func in (F.least, F.greatest)
    ]
    pairs = candidates(clique_df.union(stars_df).select(endpoint_cols))
    tiled_df = assign_tiles(pairs)
    tile_sizes = [
        row["count"] for row in tile_members(tiled_df).groupBy("tile").count().collect()
    ]
    assert tiled_df.count() == pairs.measured["rows"]
    assert (
        max(tile_sizes) < 3 * pair_tiles.BLOCK_WEIGHT / 8000
        and sum(tile_sizes) < 42_000 + 600 * 25
    )


def test_handle_collisions_are_resolved_by_digest(spark):
    rows = [(1, b"a", "abcd"), (1, b"b", "abxy"), (2, b"c", "abcde")]
    texts_df = create_small_df(spark, rows, "handle BIGINT, digest BINARY, text STRING")
    result_df = distances_in_tiles(
        candidates(create_small_df(spark, [(1, 2)], "x BIGINT, y BIGINT")),
        texts_df,
        texts_df,
        2,
    )
    assert to_multiset(
        result_df.select(F.hex("x_digest"), "common", "union_size")
    ) == to_multiset([("61", 3, 4), ("62", 1, 6)])


def test_short_texts_and_disjoint_pairs_are_not_tiled(spark):
    dense_pairs_df = spark.range(900).selectExpr("id div 30", "id % 30")
    assert should_tile(candidates(dense_pairs_df)) and not should_tile(
        candidates(dense_pairs_df, grams=60)
    )
    assert not should_tile(candidates(spark.range(900).selectExpr("id", "-id")))
