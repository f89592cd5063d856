"""Validate the corpus queries on the sample tables against reference SQL, brute force and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairsift.llm import queries, queries_sql
from tests.llm.corpus import (
    expected_cluster_ids,
    repeated_byte_flags,
    read_parquet_rows,
    flags_to_spans,
)
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support import to_multiset, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, queries_sql.PASSAGE_DEDUP_SQL),
        (queries.benchmark_leaks, queries_sql.CONTAINED_ITEMS_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.source_divergences, queries_sql.DIVERGENCES_AND_DISTINCTIVE_TERMS_SQL),
    ],
    ids=["repeated_passages", "benchmark_leaks", "exact_copies", "source_divergences"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    result_df = query(spark, str(data_root / "sf0.01"))
    assert (result_df.columns, to_multiset(result_df)) == run_sql(
        data_root / "sf0.01", sql
    )


def test_duplicate_classes(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for (doc_id, _), cluster_id in zip(rows, expected_cluster_ids(rows))
    ]
    assert to_multiset(
        queries.duplicate_classes(spark, str(data_root / "sf0.01"))
    ) == to_multiset(expected)


def test_repeated_bytes(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), flags in zip(rows, repeated_byte_flags(rows)):
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text.encode(), flags) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                len(flags_to_spans(flags)),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert to_multiset(
        queries.repeated_bytes(spark, str(data_root / "sf0.01"))
    ) == to_multiset(expected)


def test_source_mix_approximately_preserves_word_count(spark, data_root):
    corpus_words, sampled_words = (
        queries.source_mix(spark, str(data_root / "sf0.01"))
        .groupBy()
        .sum("size", "taken")
        .first()
    )
    assert sampled_words == pytest.approx(corpus_words, rel=0.02)


def test_language_model_matches_sql_baseline_and_compresses_held_out_text(
    spark, data_root
):
    documents = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register(
            "folds", pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
        )
        expected = sorted(connection.sql(queries_sql.UNIGRAM_BASELINE_SQL).fetchall())
    actual = sorted(
        queries.language_model_scores(spark, str(data_root / "sf0.01")).collect()
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.5


def test_embedding_neighbours_meet_recall_target(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
    }
    actual = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(actual) == len(expected) and sum(
        (row.query_id, row.vec_id) in expected for row in actual
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query, label, rare, flagged",
    [
        (queries.quality_scores, "quality", 0, "NOT keep"),
        (queries.toxicity_scores, "toxic", 1, "predicted = 1"),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_meets_minority_class_f1_target_on_held_out_documents(
    spark, data_root, query, label, rare, flagged
):
    labels = dict(read_parquet_rows(data_root / "sf0.1", "labels", "doc_id", label))
    predictions = (
        query(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .selectExpr("doc_id", flagged)
        .collect()
    )
    y_pred, y_true = np.array(
        [
            (flag, labels[doc_id] == rare)
            for doc_id, flag in predictions
            if doc_id in labels
        ]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.85
