"""Tests that anchor-based passage deduplication removes the same words as a brute-force window comparison."""

import random

import pytest

from pairsift.llm import exchange, substrings
from pairsift.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_words,
    make_overlapping_corpus,
    repeated_word_flags,
    flags_to_spans,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def assert_matches_brute_force(spark, rows, window=13, **options):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, **options
    ).collect()
    expected = [
        (
            doc_id,
            [
                word
                for word, is_removed in zip(split_words(text), flags)
                if not is_removed
            ],
            len(flags),
            sum(flags),
            flags_to_spans(flags),
        )
        for (doc_id, text), flags in zip(rows, repeated_word_flags(rows, window))
    ]
    assert any(n_removed for *_, n_removed, _ in expected)
    assert to_multiset(
        [
            (r.doc_id, split_words(r.text), r.n_words, r.n_removed, r.removed_spans)
            for r in actual
        ]
    ) == to_multiset(expected)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_on_overlapping_edge_case_and_long_texts(
    spark, window, monkeypatch
):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 50_000)
    assert_matches_brute_force(
        spark, make_overlapping_corpus(seed=window), window, shard_bytes=3000
    )


def test_relayed_exchange_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 200_000)
    monkeypatch.setattr(substrings.ShardedTable, "groups", lambda *_: 7)
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 1)
    rows = make_overlapping_corpus(seed=7)
    assert_matches_brute_force(
        spark,
        [*rows, *rows[:3], *((None, text) for _, text in rows[3:6])],
        shard_bytes=3000,
    )


def test_detects_full_windows_at_every_alignment_and_ignores_shorter_passages(spark):
    rng = random.Random(1)
    source_words = random_words(rng, 600).split()
    excerpts = [
        source_words[20 * n + n % 7 : 20 * n + n % 7 + 12 + n % 2] for n in range(28)
    ]
    assert_matches_brute_force(
        spark,
        [
            (0, " ".join(source_words)),
            *(
                (n + 1, " ".join([random_words(rng, n % 5), *excerpt]))
                for n, excerpt in enumerate(excerpts)
            ),
        ],
    )


def test_handles_passage_shared_by_many_documents_in_different_contexts(spark):
    rng = random.Random(2)
    shared_passage = random_words(rng, 10)
    assert_matches_brute_force(
        spark,
        [
            (
                n,
                f"{' '.join(rng.choices('ab', k=8))} {shared_passage} {' '.join(rng.choices('ab', k=8))}",
            )
            for n in range(900)
        ],
    )


def test_handles_null_and_duplicate_ids(spark):
    first_text = random_words(random.Random(3), 20)
    second_text = random_words(random.Random(4), 20)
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


def test_preserves_whitespace_and_other_columns(spark):
    passage = random_words(random.Random(5), 13)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, passage), (2, f"Head\n\n{passage}  tail\tend")]
        ),
        "N_WORDS",
    )
    row = remove_repeated_passages(docs_df).filter("doc_id = 2").first()
    assert (row.text, row.n_words, row.lang) == ("Head\n\ntail\tend", 16, "en")
    assert (
        all(row[name] == "mine" for name in CONFLICTING_COLUMNS)
        and "N_WORDS" not in row
    )


def test_malformed_bytes_become_replacement_characters(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF2062')) AS text"
    )
    assert remove_repeated_passages(docs_df).first().text == "a� b"


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
