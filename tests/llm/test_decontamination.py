"""Tests that the containment search finds the same pairs as a brute-force shingle comparison."""

import random
import re
import string
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest

from pairsift.llm.containment import ContainmentIndex
from pairsift.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from pairsift.llm.words import WordBatch
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    replace_random_words,
    count_shingles,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@cache
def shingles(text, width=5):
    return set(
        count_shingles(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower()),
            width,
        )
    )


def brute_force_leaks(rows, items, threshold):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    overlaps = [
        (
            doc_id,
            item_id,
            len(shingles(text, len(min(item_shingles))) & item_shingles),
            len(item_shingles),
        )
        for doc_id, text in rows
        for item_id, item_shingles in shingled_items
    ]
    return [
        (*pair, shared, size, shared / size)
        for *pair, shared, size in overlaps
        if shared >= threshold * size
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [
        random_words(rng, length)
        for length in (5, 6, 9, 14, 20, 21, 36, 37, 54, 70, 300)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item in items:
        words = item.split()
        midpoint = len(words) // 2
        min_words = 4 + -(-(len(words) - 4) * 4 // 5)
        fragmented = " ".join(
            [*words[: midpoint + 2], random_words(rng, 500), *words[midpoint - 2 :]]
        )
        at_threshold = " ".join(words[:min_words])
        below_threshold = " ".join(words[: min_words - 1])
        for leak in (
            item,
            "!! ".join(words).upper(),
            replace_random_words(rng, item, 1),
            fragmented,
            at_threshold,
            below_threshold,
        ):
            texts.append(
                f"{random_words(rng, rng.randrange(200))} {leak} {random_words(rng, rng.randrange(200))}"
            )
    items += [random_words(rng, 4), random_words(rng, 2)]
    texts += [
        f"{random_words(rng, 60_000)} {items[3]}",
        f"He said: {items[-2].title()}, {items[-1]}.",
        items[-2][:-1],
    ]
    rows = list(enumerate(texts))
    items = list(enumerate([*items, *EDGE_CASE_TEXTS]))
    return [*rows, rows[8], (None, texts[8])], [*items, items[0], (None, items[1][1])]


@pytest.mark.parametrize("threshold, block_bytes", [("4/5", 2**20), ("3/10", 4000)])
def test_finds_exact_partial_reformatted_and_fragmented_leaks(
    spark, planted, threshold, block_bytes
):
    rows, items = planted
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "item_id")
    leaks_df = find_leaks(
        docs_df,
        create_small_df(spark, items, BENCHMARK_SCHEMA),
        ContainmentConfig(threshold, block_bytes=block_bytes),
    )
    assert (
        "Exchange" not in get_physical_plan(leaks_df)
        and leaks_df.filter("item_id IN (11, 12)").count() == 2
    )
    assert to_multiset(leaks_df) == to_multiset(
        brute_force_leaks(rows, items, Fraction(threshold))
    )


def test_drop_contaminated_leaves_clean_rows_unchanged(spark, planted):
    rows, items = planted
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "containment")
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force_leaks(rows, items, Fraction(4, 5))
    }
    clean_df = drop_contaminated(
        docs_df,
        create_small_df(spark, items, BENCHMARK_SCHEMA),
        ContainmentConfig(block_bytes=6000),
    )
    assert to_multiset(clean_df) == to_multiset(
        [row for row in docs_df.collect() if row.doc_id not in contaminated_ids]
    )


def test_index_partitions_items_by_size_and_yields_no_candidates_for_unrelated_texts():
    rng = random.Random(2)
    index = ContainmentIndex(
        pa.array([random_words(rng, length) for length in (6, 20, 60, 1000)]),
        Fraction(4, 5),
        5,
        1e-7,
    )
    assert [partition.segment for partition in index.partitions] == [16, 64, 1024]
    assert index.partitions[0].hashes > 3 * index.partitions[1].hashes
    assert not list(
        index._candidates(
            *WordBatch.folded(
                pa.array([random_words(rng, 500) for _ in range(50)])
            ).shingles(5)
        )
    )


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e")])
    items_df = create_small_df(spark, [(1, "a b c d e")], BENCHMARK_SCHEMA)
    assert find_leaks(create_documents_df(spark, []), items_df).collect() == []
    assert to_multiset(drop_contaminated(docs_df, items_df.limit(0))) == to_multiset(
        docs_df
    )
