"""Tests that code lengths match a reference implementation of context-tree weighting."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from pairsift.llm import exchange, language_model
from pairsift.llm.language_model import score_documents
from pairsift.llm.pieces import PIECE_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)


def iter_bit_contexts(text, depth):
    """Count (bit prefix, context with the most recent byte first, next bit) over the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    ngrams = Counter(
        data[offset - depth : offset + 1] for offset in range(depth, len(data))
    )
    context_counts = Counter()
    for ngram, count in ngrams.items():
        for bit_index, bit in enumerate(f"{ngram[-1]:08b}"):
            context_counts[
                f"{ngram[-1]:08b}"[:bit_index], ngram[-2::-1], int(bit)
            ] += count
    return context_counts


def build_reference_scorer(training_texts, depth):
    """Return a log10 scorer. A bit's probability is the ratio of the root's weighted probability with and without it."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for (prefix, context, bit), count in iter_bit_contexts(text, depth).items():
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += count
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            bit_count + (bit == value)
            for value, bit_count in enumerate(counts[prefix, node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return kt_log_prob
        next_node = context and context[: len(node) + 1]
        children_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - {next_node}
        )
        children_log_prob += (
            weighted_log_prob(prefix, next_node, context, bit) if context else 0
        )
        return (
            max(kt_log_prob, children_log_prob)
            + math.log1p(math.exp(-abs(kt_log_prob - children_log_prob)))
            - math.log(2)
        )

    def score(text):
        context_counts = iter_bit_contexts(text, depth).items()
        return sum(
            n * (weighted_log_prob(prefix, b"", *rest) - weighted_log_prob(prefix, b""))
            for (prefix, *rest), n in context_counts
        ) / math.log(10)

    return score


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference_for_seen_unseen_edge_case_and_long_texts(
    spark, depth, monkeypatch
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BUCKET", 60_000)
    monkeypatch.setattr(language_model, "GRAMS_PER_GROUP", 100)
    rng = random.Random(depth)
    texts = [
        *(random_words(rng, 30, "abAÉ") for _ in range(15)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_words(rng, 20, "ab") * 1500,
        "Zz?",
    ]
    rows = [
        (doc_id, text, ["en", "fr", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "nameless", "en")]
    training_texts = [text for _, text, lang in rows if lang == "en"]
    score = build_reference_scorer(training_texts, depth)
    train_counts = Counter(
        token
        for text in training_texts
        for token in [*(text or "").encode().lower().split(), None]
    )

    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "held_out", "score"
    )
    actual = score_documents(docs, "lang = 'en'", depth, shard_bytes=1500).collect()
    assert len(actual) == len(rows)
    for row in actual:
        _, text, lang = next(
            input_row for input_row in rows if input_row[0] == row.doc_id
        )
        data = (text or "").encode().lower()
        counts = [train_counts[token] for token in [*data.split(), None]]
        assert row[1:5] == (
            lang != "en",
            len(counts),
            sum(map(bool, counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (train_counts.total() + len(train_counts) + 1))
                for n in counts
            )
        )
        assert row.score == pytest.approx(score(text), rel=1e-5)
        assert row.bits_per_byte * (len(data) + 1) == pytest.approx(
            -row.score / math.log10(2)
        )


def test_contexts_span_chunk_boundaries(spark):
    repeats = PIECE_BYTES // 3
    texts = ["ab", "Ab cde " * repeats, "cde ab"]
    actual = sorted(
        score_documents(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    score = build_reference_scorer(texts, 4)
    assert (
        [row.n_tokens for row in actual]
        == [row.n_known for row in actual]
        == [2, 2 * repeats + 1, 3]
    )
    assert [row.score for row in actual] == pytest.approx(
        [score(text) for text in texts], rel=1e-3
    )


def test_relayed_and_direct_exchange_give_same_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model.ShardedTable, "groups", lambda *_: 7)
    rng = random.Random(7)
    docs = create_documents_df(
        spark,
        list(
            enumerate(
                [*(random_words(rng, 30, "abAÉ") for _ in range(60)), *EDGE_CASE_TEXTS]
            )
        ),
    )
    direct_scores = sorted(
        score_documents(docs, "doc_id % 3 > 0", shard_bytes=900).collect()
    )
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 1)
    assert (
        sorted(score_documents(docs, "doc_id % 3 > 0", shard_bytes=900).collect())
        == direct_scores
    )


def test_in_distribution_text_compresses_better_than_shuffled_bytes(spark):
    rng = random.Random(1)
    vocabulary = random_words(rng, 200).split()
    rows = [(doc_id, " ".join(rng.choices(vocabulary, k=300))) for doc_id in range(40)]
    rows.append((-1, "".join(rng.sample(rows[0][1], len(rows[0][1])))))
    bits_per_byte = {
        row.doc_id: row.bits_per_byte
        for row in score_documents(
            create_documents_df(spark, rows), "doc_id > 0"
        ).collect()
    }
    assert bits_per_byte[0] < 1.5 and bits_per_byte[-1] > 5


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    row = score_documents(create_documents_df(spark, [(1, "a b")]), "false").first()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )


def test_empty_table(spark):
    assert score_documents(create_documents_df(spark, [])).collect() == []
