"""Co-training carries what one view knows over to the other. The junk pages are made up for the test."""

import random

import numpy as np
import pytest

from pairsift.llm import quality
from pairsift.llm.logistic import LogisticModel, sigmoid
from pairsift.llm.quality import CoTrainingConfig, score_quality
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_pages(count, first_id, topics):
    """Generate pages where even IDs are high quality. Layout and source always predict the label; words do so only within a topic."""
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        is_good = doc_id % 2 == 0
        words = rng.choices(
            random_words(random.Random(2 * rng.choice(topics) + is_good), 25).split(),
            k=rng.randrange(40, 120),
        )
        rows.append(
            (
                doc_id,
                (" " if is_good else "\n").join(words),
                "en",
                "wiki" if is_good else "ads",
            )
        )
    return rows


def accuracy(scored_rows, column):
    return np.mean(
        [(row[column] > 0.5) == (row.doc_id % 2 == 0) for row in scored_rows]
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2))
    weights, bias = LogisticModel.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_content_view_learns_unlabelled_topics_from_metadata_view(spark):
    docs = create_documents_df(
        spark, make_pages(200, 0, [0]) + make_pages(1000, 1000, range(1, 9))
    )
    labels = create_small_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    held_out_df = create_documents_df(spark, make_pages(300, 5000, range(1, 9)))
    baseline_model, cotrained_model = (
        score_quality(docs, labels, CoTrainingConfig(exchanges=n, pseudo_labels=150))[1]
        for n in (0, 3)
    )
    before = baseline_model.score(held_out_df).collect()
    after = cotrained_model.score(held_out_df).collect()
    assert (
        0 < cotrained_model.received["content"] <= 450
        and 0 < cotrained_model.received["metadata"] <= 450
    )
    assert (
        accuracy(before, "content_score") < 0.8
        and accuracy(after, "content_score") > 0.95
    )
    assert accuracy(after, "score") > 0.98


def test_duplicate_documents_produce_one_pseudo_label(spark):
    rows = make_pages(200, 0, [0])
    duplicates = [(doc_id, *rows[0][1:]) for doc_id in range(1000, 1500)]
    labels = create_small_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    _, model = score_quality(
        create_documents_df(spark, rows + duplicates),
        labels,
        CoTrainingConfig(confidence=0.8),
    )
    assert model.received == {"content": 1, "metadata": 1}


def test_quota_selects_most_confident_candidates_and_breaks_ties_by_smallest_key(spark):
    rng = random.Random(3)
    rows = [
        (key, rng.choice("ab"), key % 2, round(3 + rng.expovariate(1), 1))
        for key in range(3000)
    ]
    candidates_df = create_small_df(
        spark, rows, "key BIGINT, pupil STRING, label INT, certainty DOUBLE"
    )
    ranked_rows = [row[:3] for row in sorted(rows, key=lambda row: -row[3])]
    quotas = {("a", 0): 25, ("a", 1): 75, ("b", 0): 25, ("b", 1): 75}
    expected = [
        [row for row in ranked_rows if row[1:] == group_key][:quota]
        for group_key, quota in quotas.items()
    ]
    assert to_multiset(
        quality._apply_label_quota(candidates_df, 0.75, 100)
    ) == to_multiset([row for group in expected for row in group])


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_pages(120, 0, [0])
    rows += [
        rows[0],
        (None, rows[1][1], "en", "ads"),
        (500, " ".join([rows[0][1]] * 3000), "en", "wiki"),
    ]
    rows += [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 600)
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(100)),
        (0, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (600, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "content", "quality"
    )
    scored_rows = score_quality(
        docs,
        create_small_df(spark, labels, LABELS_SCHEMA),
        CoTrainingConfig(sample_rows=80),
    )[0].collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for row in scored_rows for score in row[1:]
    )
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert score_by_id[None] == pytest.approx(score_by_id[1]) and score_by_id[
        600
    ] == pytest.approx(score_by_id[601])
    assert (
        accuracy([row for row in scored_rows if row.doc_id in range(100, 120)], "score")
        == 1
    )


def test_more_hash_buckets_improve_accuracy_across_topics(spark):
    rows = make_pages(600, 0, range(12))
    held_out_df = create_documents_df(spark, make_pages(200, 5000, range(12)))
    labels = create_small_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(600)], LABELS_SCHEMA
    )
    configs = (
        CoTrainingConfig(exchanges=0, content_buckets=num_buckets)
        for num_buckets in (2, 600)
    )
    coarse, fine = (
        score_quality(create_documents_df(spark, rows), labels, config)[1]
        .score(held_out_df)
        .collect()
        for config in configs
    )
    assert (
        accuracy(coarse, "content_score") < 0.8
        and accuracy(fine, "content_score") > 0.98
    )


def test_empty_labels_and_empty_documents(spark):
    empty_labels_df = create_small_df(spark, [], LABELS_SCHEMA)
    assert score_quality(create_documents_df(spark, [(1, "text")]), empty_labels_df)[
        0
    ].collect() == [(1, 0.5, 0.5, 0.5)]
    assert (
        score_quality(create_documents_df(spark, []), empty_labels_df)[0].collect()
        == []
    )
