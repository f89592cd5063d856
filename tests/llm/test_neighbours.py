"""Tests that projection forest search gives high recall and exact scores while scanning a fraction of the vectors."""

from itertools import islice

import numpy as np
import pytest

from pairsift.llm import neighbours
from pairsift.llm.neighbours import ForestSearchConfig, nearest_neighbours
from pairsift.llm.projection_forest import ProjectionForest
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, record_return_values

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    embeddings = np.array([embedding for _, embedding in rows], np.float32).astype(
        float
    )
    results = []
    for query_id in query_ids:
        scores = (embeddings * embeddings[ids == query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            index
            for index in np.lexsort([ids, -scores])[: k + 1]
            if ids[index] != query_id
        ][:k]
        results += [
            (query_id, rank + 1, ids[index], scores[index])
            for rank, index in enumerate(top_k)
        ]
    return results


def test_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    embeddings = np.random.default_rng(0).standard_normal((512, 10))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    forest = ProjectionForest.fit(embeddings, 1.0, trees=3, depth=4, seed=0)
    leaves = forest.leaves(embeddings)
    assert np.bincount(leaves.ravel()).tolist() == [32] * 48
    for query_leaves, traversal in zip(leaves, forest.walks(embeddings[:20])):
        assert list(islice(traversal, 3)) == query_leaves.tolist()
        assert sorted([*query_leaves, *traversal]) == list(range(48))


@pytest.mark.parametrize(
    "spread, visited_share", [(0.15, 0.2), (100, 1)], ids=["clustered", "unstructured"]
)
def test_recall_with_varying_norms_and_oversized_cells(
    spark, spread, visited_share, monkeypatch
):
    budgets, original_probes = [], neighbours._probes
    monkeypatch.setattr(
        neighbours,
        "_probes",
        lambda *args: budgets.append(args[3]) or original_probes(*args),
    )
    rng = np.random.default_rng(1)
    embeddings = rng.standard_normal((100, 16))[
        rng.integers(100, size=8000)
    ] + spread * rng.standard_normal((8000, 16))
    embeddings *= rng.uniform(0.8, 1.2, (8000, 1)) / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    rows = list(enumerate(embeddings.tolist()))
    vectors = create_small_df(spark, rows, VECTORS_SCHEMA)
    config = ForestSearchConfig(
        leaf_size=16, sample_rows=3000, trial_queries=100, tile_rows=300
    )
    actual = nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, 10, config
    ).collect()
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            rows, range(0, 8000, 20), 10
        )
    }
    assert len(actual) == len(expected)
    assert sum(
        expected.get((row.query_id, row.vec_id)) == row.score for row in actual
    ) >= 0.9 * len(expected)
    assert budgets[0] < visited_share * len(rows)


def test_candidate_count_grows_sublinearly_with_small_training_sample(
    spark, monkeypatch
):
    probe_dfs = record_return_values(monkeypatch, neighbours, "_probes")
    candidate_counts = []
    leaf_budgets = record_return_values(monkeypatch, neighbours, "_leaf_budget")
    for count in 4000, 40_000:
        rng = np.random.default_rng(3)
        embeddings = rng.standard_normal((count // 20, 16)).repeat(
            20, axis=0
        ) + 0.05 * rng.standard_normal((count, 16))
        rows = list(
            enumerate(
                (
                    embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
                ).tolist()
            )
        )
        vectors = create_small_df(spark, rows, VECTORS_SCHEMA)
        config = ForestSearchConfig(trees=4, leaf_size=24, sample_rows=32)
        actual = nearest_neighbours(
            vectors.filter("vec_id % 20 = 0 AND vec_id < 4000"), vectors, 10, config
        ).collect()
        expected = {
            (row[0], row[2])
            for row in brute_force_neighbours(rows, range(0, 4000, 20), 10)
        }
        assert len(actual) == len(expected) and sum(
            (row.query_id, row.vec_id) in expected for row in actual
        ) >= 0.9 * len(expected)
        leaves_per_query = (
            probe_dfs[-1]
            .selectExpr("inline(cells)")
            .selectExpr("sum(bit_count(mask)) / 200")
            .first()[0]
        )
        candidate_counts.append(leaves_per_query * leaf_budgets[-1])
    assert candidate_counts[1] < min(3 * candidate_counts[0], 600)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    duplicate_vector = (5 * rng.standard_normal(33)).tolist()
    rows = [
        (
            vec_id,
            duplicate_vector if vec_id % 3 == 0 else rng.standard_normal(33).tolist(),
        )
        for vec_id in range(3000)
    ]
    vectors = create_small_df(spark, rows[::-1], VECTORS_SCHEMA)
    actual = nearest_neighbours(vectors.filter("vec_id IN (0, 9, 2400)"), vectors, 20)
    assert to_multiset(actual) == to_multiset(
        brute_force_neighbours(rows, [0, 9, 2400], 20)
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (-1, [1.0, 0.0]),
        (2, [-3.0, 1e-30]),
        (3, [0.0, 3e38]),
        (4, [1.0, 2.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [0.5, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = with_conflicting_columns(
        create_small_df(spark, rows, VECTORS_SCHEMA), "score", "length", "rank"
    )
    assert to_multiset(nearest_neighbours(vectors, vectors, 20)) == to_multiset(
        brute_force_neighbours(valid_rows, [-1, 2, 3, 4], 20)
    )


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    single_row_df = create_small_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for queries, vectors in (
        (single_row_df, single_row_df.limit(0)),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(queries, vectors, 3).collect() == []
