"""Tests that divergences computed from count bitmaps match a brute-force sum over all terms."""

import random
import re
from collections import Counter, defaultdict

from pairsift.llm import divergence
from pairsift.llm.divergence import audit_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def extract_terms(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary) + len(vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_items(scores):
    sorted_items = sorted(
        scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
    )
    return [(item, score, rank) for rank, (item, score) in enumerate(sorted_items, 1)]


def brute_force_divergence(rows, min_doc_freq=3, top=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    expected = []
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_doc_freq
        ]
        baseline = smoothed_frequencies(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        distributions = {
            source: smoothed_frequencies(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in distributions.items():
            other_distributions = {
                other: q for other, q in distributions.items() if other != source
            }
            pair_scores = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in other_distributions.items()
            }
            overrepresented = (
                term
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > baseline[term]
            )
            term_scores = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            expected += [
                (lang, source, "pair", *row) for row in rank_items(pair_scores)
            ]
            expected += [
                (lang, source, "term", *row) for row in rank_items(term_scores)[:top]
            ]
    return expected


def test_skewed_and_edge_case_sources_match_brute_force_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "_MOST_SHARD_ROWS", 500)
    rng = random.Random(1)
    words = [
        *random_words(rng, 400).split(),
        "Éa",
        "éA",
        "ÉA",
        "😀",
        "￿",
        "it's",
        "a1b",
        "x_y",
    ]
    weights = [1 / (1 + i % 100) for i in range(len(words))]
    sources = ["big", "big", "big", "small", "Ünique", "", None]
    rows = [
        (
            1,
            " ".join(rng.choices(words, weights, k=rng.randrange(80))),
            rng.choice(["en", "", None]),
            source,
        )
        for source in rng.choices(sources, k=300)
    ]
    rows += [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS * 3] + [
        (2, "ab Ab " * 300_000, "en", "long")
    ]
    rows += [
        (3, "12 + 3", "en", "mute"),
        (4, "rare", "xx", "a"),
        (5, None, "xx", "b"),
        *[(6, "ja", "de", "sole")] * 3,
    ]
    actual_df = audit_sources(
        with_conflicting_columns(
            create_documents_df(spark, rows), "term", "value", "rank"
        ),
        top_terms=30,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_divergence(rows, top=30))
    assert "CartesianProduct" not in get_physical_plan(
        actual_df
    ) and "NestedLoopJoin" not in get_physical_plan(actual_df)


def test_smoothed_probability_is_exact_when_product_exceeds_64_bits(spark):
    counts = [0, 2**63 // 10**9 - 1, 2**63 // 10**9, 10**15 + 1]
    counts_df = spark.createDataFrame(
        [(count, 3 * 10**15 + 7) for count in counts], "n BIGINT, mass BIGINT"
    )
    actual = [
        probability
        for (probability,) in counts_df.selectExpr(
            divergence._smoothed_probability_sql("n", "mass")
        ).collect()
    ]
    assert actual == [1 + 10**9 * (count + 1) // (3 * 10**15 + 7) for count in counts]


def test_empty_table(spark):
    assert audit_sources(create_documents_df(spark, [])).collect() == []
