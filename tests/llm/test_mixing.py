"""Tests that source targets match an exact water-filling allocation and that sampled sizes approximate them."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from pairsift.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

COUNTS = {
    "Zebra": 3,
    "apple": 900,
    "": 20,
    "é": 60,
    "😀": 200,
    "￿": 8,
    "~": 40,
    None: 150,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    text_source_pairs = [
        ("w " * rng.randrange(60), source)
        for source, count in COUNTS.items()
        for _ in range(count)
    ]
    text_source_pairs += [
        *((text, "apple") for text in EDGE_CASE_TEXTS),
        (None, "mute"),
        ("w " * 30_000, "long"),
    ]
    doc_rows = [
        (doc_id, text, "en", source)
        for doc_id, (text, source) in enumerate(text_source_pairs)
    ]
    return [*doc_rows, doc_rows[10], (None, "no id", None, None)]


def brute_force_targets(sizes, weights, budget, epochs):
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while unallocated := sizes.keys() - targets.keys():
        level = Fraction(budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: epochs * sizes[source]
            for source in unallocated
            if level * weights[source] > epochs * sizes[source]
        }
        targets |= capped or {source: level * weights[source] for source in unallocated}
    return targets


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((5, 2, 1)),
        MixConfig({"apple": 1, None: 3, "é": 0}, 0.25),
        MixConfig({"apple": 1, "": 9}, 10, 2.5),
    ],
    ids=str,
)
def test_targets_and_sampled_word_counts_match_reference(spark, rows, recipe):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = (
        recipe.weights
        if isinstance(recipe.weights, dict)
        else dict(zip(sorted_sources, recipe.weights * len(sizes)))
    )
    budget = Fraction(recipe.budget_share) * sizes.total()
    epochs = Fraction(recipe.max_epochs)

    actual = allocate_copies(
        with_conflicting_columns(create_documents_df(spark, rows), "taken"), recipe
    ).collect()
    assert to_multiset([(row.doc_id, row.size) for row in actual]) == to_multiset(
        [(row[0], len(split_words(row[1]))) for row in rows]
    )
    for source, target in brute_force_targets(sizes, weights, budget, epochs).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_mix_replicates_full_rows_regardless_of_partitioning(spark, rows):
    config = MixConfig((5, 2, 1))
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[::-1], partitions=5), "epoch", "epochs"
    )
    mixed_df = mix_sources(docs, config)
    allocations = allocate_copies(create_documents_df(spark, rows), config).collect()
    expected = [
        (row.doc_id, epoch + 1) for row in allocations for epoch in range(row.copies)
    ]
    assert to_multiset(mixed_df.select("doc_id", "epoch")) == to_multiset(expected)
    assert (
        to_multiset(mixed_df.drop("epoch")).keys()
        <= to_multiset(docs.drop("epoch")).keys()
    )
    assert to_multiset(
        allocate_copies(create_documents_df(spark, rows), MixConfig((5, 2, 1), seed=1))
    ) != to_multiset(allocations)


def test_large_source_is_sampled_to_the_nearest_document(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'one two three' AS text", "'web' AS source"
    )
    assert (
        allocate_copies(docs, MixConfig((1,), 1.375)).groupBy().sum("taken").first()[0]
        == 825_000
    )


def test_empty_texts_in_capped_source_respect_max_epochs(spark):
    rows = [
        (doc_id, None if doc_id else "the only words", "en", "web")
        for doc_id in range(200)
    ]
    assert {
        row.copies
        for row in allocate_copies(
            create_documents_df(spark, rows), MixConfig((1,), 10)
        ).collect()
    } == {3}


def test_empty_table(spark):
    assert (
        allocate_copies(create_documents_df(spark, []), MixConfig((1,))).collect() == []
    )


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
