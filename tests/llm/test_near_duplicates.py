"""Tests that MinHash signatures are unbiased and that near-duplicate clusters match an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from pairsift.llm import near_duplicates
from pairsift.llm.arrays import hash_tuples
from pairsift.llm.bagminhash import INFINITE_TIME, WeightedSets, signatures
from pairsift.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expected_cluster_ids,
    create_documents_df,
    random_words,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def make_bags(*weights):
    elements = np.concatenate([np.flatnonzero(bag_weights) for bag_weights in weights])
    offsets = np.cumsum([0, *map(np.count_nonzero, weights)])
    return WeightedSets(
        hash_tuples(elements),
        np.array(
            [weight for bag_weights in weights for weight in bag_weights if weight]
        ),
        offsets,
    )


@pytest.mark.parametrize(
    "x, y",
    [
        ([1], [10]),
        ([3, 20, 0], [30, 7, 1]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([10**6, 5], [7 * 10**5, 6]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(x, y):
    first, second = signatures(make_bags(x, y), 8192)
    assert (first == second).mean() == pytest.approx(
        np.minimum(x, y).sum() / np.maximum(x, y).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    batch_signatures = signatures(make_bags([1] * 70_000, [0], [2, 5, 1]), 128)
    assert (batch_signatures[2] == signatures(make_bags([2, 5, 1]), 128)[0]).all()
    assert (batch_signatures[1] == INFINITE_TIME).all()


def assert_matches_brute_force(spark, rows, config=NearDuplicateConfig()):
    actual = near_duplicate_classes(
        with_conflicting_columns(create_documents_df(spark, rows), "class_id", "bag"),
        config,
    ).collect()
    expected = expected_cluster_ids(rows)
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(doc_id, cluster_id) for (doc_id, _), cluster_id in zip(rows, expected)]
    )
    assert Counter(row[:2] for row in actual if row.kept) == {
        (cluster_id, cluster_id): 1 for cluster_id in expected
    }
    return expected


def test_clusters_borderline_edits_transitive_matches_repeats_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "two\nwords",
        "two other words",
    ]
    for length in (20, 49, 100, 300, 30_000):
        text = random_words(rng, length)
        texts += [
            text,
            *(
                replace_random_words(rng, text, max(1, round(length * edit_rate)))
                for edit_rate in (0.01, 0.02, 0.025, 0.03)
            ),
        ]
    for _ in range(8):
        texts.append(
            replace_random_words(
                rng, texts[-1] if len(texts[-1]) < 2000 else random_words(rng, 200), 3
            )
        )
    line = random_words(rng, 12) + "\n"
    words = random_words(rng, 104).split()
    texts += [
        line * 10,
        line * 12,
        line * 30,
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    rows = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    expected = assert_matches_brute_force(
        spark, [*rows, rows[-1], rows[20], (None, texts[25]), (None, "nameless")]
    )
    assert expected[len(rows) - 3] == expected[len(rows) - 2] != expected[len(rows) - 1]


def test_skewed_candidate_groups_preserve_edges_and_bound_tile_size(spark, monkeypatch):
    max_tile_sizes = []
    edge_dfs = []
    original_verified_links = near_duplicates.verified_links

    def spy_verified_links(tile_assignments_df, *args):
        max_tile_sizes.append(
            tile_assignments_df.groupBy("tile").count().agg({"count": "max"}).first()[0]
        )
        edge_dfs.append(original_verified_links(tile_assignments_df, *args))
        return edge_dfs[-1]

    def build_single_candidate_group(bags):
        pivot = bags.agg({"bag": "min"}).first()[0]
        return bags.filter(f"bag <> {pivot}").selectExpr(
            f"{pivot}L AS pivot", "bag", "size"
        )

    monkeypatch.setattr(near_duplicates, "verified_links", spy_verified_links)
    monkeypatch.setattr(
        near_duplicates, "_neighbourhoods", build_single_candidate_group
    )
    rng = random.Random(2)
    original = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    texts = [
        replace_random_words(rng, original, rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [f"{boilerplate} {random_words(rng, 40)}" for _ in range(60)]
    texts += [replace_random_words(rng, text, 1) for text in rng.sample(texts, 25)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), NearDuplicateConfig(chunk_bags=12)
    )
    assert len(edge_dfs) == 2 and edge_dfs[1].count() > 0 and max(max_tile_sizes) < 60


def test_drop_near_duplicates_preserves_all_columns(spark):
    rng = random.Random(3)
    text = random_words(rng, 200)
    rows = [
        (9, text),
        (4, replace_random_words(rng, text, 1)),
        (5, None, None, None),
        (6, "other"),
        (6, "other"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + [(100 + n, text) for n in range(3000)]),
        "kept",
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("doc_id < 9").distinct()
    )


def test_empty_table(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
