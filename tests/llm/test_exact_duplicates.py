"""Tests that block-based exact deduplication produces the same groups as full-text comparison."""

import random
import re
from collections import defaultdict

import pytest

from pairsift.llm import block_names
from pairsift.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    id_order,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    get_physical_plan,
    random_text,
    count_rows_per_partition,
)


def collapsed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_duplicates(rows, normalise=collapsed):
    """Return the expected (doc_id, text, keep_id, group_size, kept) for each row."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: id_order(row[0])):
        groups[normalise(row[1])].append(row)
    return [
        (*row, group[0][0], len(group), index == 0)
        for group in groups.values()
        for index, row in enumerate(group)
    ]


def collect_marked_duplicates(docs, **options):
    return to_multiset(
        mark_exact_duplicates(docs, **options).select(
            "doc_id", "text", "keep_id", "group_size", "kept"
        )
    )


def test_distinguishes_texts_with_shared_blocks_at_every_level(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(14), "aaab") for _ in range(3000)]
    texts += ["a" * length for length in range(25)] * 2 + [
        "abcxyz",
        "xyzabc",
        "abc\0",
        "abc\0\0",
        "é" * 5,
        "éé",
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert collect_marked_duplicates(
        create_documents_df(spark, rows), block_bytes=3
    ) == to_multiset(brute_force_duplicates(rows))


def test_handles_edge_case_rows_and_whitespace(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\r\n b",
        "a\nb",
        " a b",
        "a b ",
        "a\xa0b",
        "A b",
        " ",
        "x" * 2999 + "y",
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "lone"),
        (None, "lone"),
        (3, "one"),
        (3, "other"),
        (-1, "a  b"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "name", "level", "content", "keeper"
    )
    docs = docs.selectExpr("*", "map(1, 2) AS lookup")
    actual = mark_exact_duplicates(docs).collect()
    assert to_multiset(
        [(row.doc_id, row.text, *row[-3:]) for row in actual]
    ) == to_multiset(brute_force_duplicates(rows))
    assert all(actual[0][name] == "mine" for name in CONFLICTING_COLUMNS) and actual[
        0
    ].lookup == {1: 2}

    deduplicated_df = drop_exact_duplicates(docs, normalise=None, block_bytes=4096)
    expected = brute_force_duplicates(rows, lambda text: text or "")
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in expected if row[-1]
    )


def test_distinguishes_long_texts_that_differ_in_last_byte(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('long text ', 2000000) || id % 2 AS text"
    )
    marked_df = mark_exact_duplicates(docs, block_bytes=2**21)
    assert to_multiset(marked_df.select("doc_id", "keep_id")) == to_multiset(
        [(0, 0), (1, 1), (2, 0)]
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(marked_df))


def test_skewed_block_is_spread_across_partitions(spark):
    content_df = spark.range(30_000).selectExpr(
        "id AS row", "binary(if(id % 3 > 0, 'same', string(id))) AS content"
    )
    block_ids_df = block_names._assign_value_ids(
        block_names._split_into_blocks(content_df, ["row"], 8), 2**28, 100
    )
    assert (
        max(count_rows_per_partition(block_ids_df)) < 6000
        and block_ids_df.select("name").distinct().count() == 10_001
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(block_ids_df))


def test_empty_input_and_invalid_block_size(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one byte"):
        block_names.assign_content_ids(spark.range(1), 1, 0)
