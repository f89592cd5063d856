"""Tests for suffix array construction and byte-level deduplication against brute-force references."""

import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pairsift.llm import suffix_dedup
from pairsift.llm.suffix_dedup import HOT_ANCHOR_THRESHOLD, remove_repeated_bytes
from pairsift.llm.suffix_sort import build_suffix_arrays
from pairsift.llm.words import TextBatch
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_words,
    make_overlapping_corpus,
    repeated_byte_flags,
    flags_to_spans,
    with_conflicting_columns,
)
from tests.support import to_multiset


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
@example(
    [
        b"graindraining",
        b"",
        b"a" * 50,
        b"a" * 50 + b"b",
        b"ab" * 30,
        b"abaababaabaababaababa",
        b"\0\xff\0",
    ]
)
def test_suffix_arrays_match_sorted_suffixes_per_text(values):
    batch = TextBatch.of(pa.array(values, pa.binary()))
    expected = [
        offset + start
        for value, offset in zip(values, batch.offsets)
        for _, start in sorted((value[start:], start) for start in range(len(value)))
    ]
    assert build_suffix_arrays(batch).tolist() == expected


def assert_matches_brute_force(spark, rows, length=100, **options):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, **options
    )
    expected = [
        (
            doc_id,
            bytes(
                b
                for b, is_removed in zip((text or "").encode(), flags)
                if not is_removed
            ),
            len(flags),
            sum(flags),
            flags_to_spans(flags),
        )
        for (doc_id, text), flags in zip(rows, repeated_byte_flags(rows, length))
    ]
    assert any(n_removed for *_, n_removed, _ in expected)
    assert to_multiset(
        result_df.select(
            "doc_id", "kept_bytes", "n_bytes", "n_removed", "removed_spans"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("length", [11, 100])
def test_matches_brute_force_on_overlapping_edge_case_and_long_texts(
    spark, length, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "ANCHORS_PER_BUCKET", 5000)
    assert_matches_brute_force(
        spark, make_overlapping_corpus(seed=length), length, shard_bytes=6000
    )


def test_removes_repeated_single_bytes(spark):
    assert_matches_brute_force(
        spark, [(2, "banana"), (1, "cab"), (3, "n"), (4, "x")], length=1
    )


def test_passage_shared_by_many_documents_does_not_cause_skew(spark, monkeypatch):
    max_lane_sizes = []
    original_deliver = suffix_dedup.deliver

    def deliver_spy(df, *args):
        if "lane" in df.columns:
            max_lane_sizes.append(
                df.groupBy("lane").count().agg({"count": "max"}).first()[0] or 0
            )
        return original_deliver(df, *args)

    monkeypatch.setattr(suffix_dedup, "deliver", deliver_spy)
    rng = random.Random(1)
    shared_passage = random_words(rng, 20)
    assert_matches_brute_force(
        spark,
        [
            (
                rng.randrange(10**9),
                random_words(rng, 3, "ab")
                + shared_passage
                + random_words(rng, 3, "ab"),
            )
            for _ in range(2500)
        ],
    )
    assert len(max_lane_sizes) > 1 and max(max_lane_sizes) < 8 * HOT_ANCHOR_THRESHOLD


def test_handles_null_and_duplicate_ids(spark):
    first_text = random_words(random.Random(3), 30)
    second_text = random_words(random.Random(4), 30)
    assert_matches_brute_force(
        spark,
        [
            (None, first_text),
            (5, first_text),
            (5, first_text),
            (7, first_text),
            (None, second_text),
            (None, second_text),
        ],
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    passage = random_words(random.Random(5), 30, "abcdefgh")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, f"é{passage}è"), (2, f"<©{passage}ê>")]),
        "n_bytes",
    )
    row = remove_repeated_bytes(docs_df).filter("doc_id = 2").first()
    assert (row.text, row.kept_bytes, row.n_bytes) == (
        "<>",
        b"<\xc2\xaa>",
        len(passage) + 6,
    )
    assert all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def test_empty_table(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
