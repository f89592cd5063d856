"""The network learns words and phrases, and each language gets a threshold. The insults are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pairsift.llm import toxicity
from pairsift.llm.text_cnn import CnnConfig, HashedTexts, TextCnn, Vocabulary
from pairsift.llm.toxicity import ToxicityModel, ToxicityTrainingConfig
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = {
    "en": ["zork", "wuzzle"],
    "fr": ["vyxette", "vyxeur", "vyxet"],
    None: ["kwyjibo"],
}


def hash_texts(texts):
    return HashedTexts.of(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    vocabulary = random_words(rng, 2000).split()
    rows = []
    for doc_id in range(1500):
        lang = rng.choice(list(INSULTS))
        words = rng.choices(vocabulary, k=rng.randrange(5, 200))
        if doc_id % 7 == 0:
            words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS[lang]))
        rows.append((doc_id, " ".join(words), lang))
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(1100)]
    labels += [labels[0], (1, 1), (2, None), (3, 5), (None, 1), (9999, 1)]
    docs_df = create_documents_df(
        spark, [*labelled, labelled[0], (4, None, None), (None, "nameless")]
    )
    return ToxicityModel.fit(
        with_conflicting_columns(docs_df, "toxic"),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )


def test_vocabulary_maps_colliding_hashes_to_distinct_rows():
    known_hashes = np.arange(1, 200, dtype=np.uint32) << 20
    assert Vocabulary(known_hashes).rows(
        np.append(known_hashes, [7, 999 << 20]).astype(np.uint32)
    ).tolist() == [*range(1, 200), 0, 0]


def make_random_cnn(texts):
    vocabulary = Vocabulary(np.unique(texts.hashes))
    rng = np.random.default_rng(0)
    embeddings = np.vstack([np.zeros(3), rng.standard_normal((vocabulary.size - 1, 3))])
    kernels = [rng.standard_normal((width, 2, 3)) for width in (1, 2, 3)]
    return TextCnn(
        vocabulary,
        embeddings,
        kernels,
        rng.standard_normal(6),
        rng.standard_normal(6) / 4,
        np.zeros(1),
    )


def test_margins_match_naive_forward_pass():
    texts = ["alpha beta gamma delta alpha", "", "beta", "gammas unknown beta"]
    network = make_random_cnn(hash_texts(texts[:1]))
    embedding_by_hash = dict(zip(network.vocabulary.hashes, network.embeddings[1:]))
    for text, margin in zip(texts, network.margins(hash_texts(texts))):
        word_vectors = [
            sum(
                embedding_by_hash.get(hash_value, np.zeros(3))
                for hash_value in word_hashes
            )
            for word_hashes in hash_texts([text]).hashes.T
        ]
        max_pooled = [
            max(
                sum(tap @ vector for tap, vector in zip(taps, word_vectors[start:]))
                for start in range(len(word_vectors) or 1)
            )
            for kernel in network.kernels
            for taps in kernel.transpose(1, 0, 2)
        ]
        assert margin == pytest.approx(
            np.maximum(max_pooled + network.shifts, 0) @ network.head
        )


def test_gradients_match_finite_differences_at_high_sharpness():
    texts = hash_texts(["alpha beta gamma delta", "beta alpha", "gamma"])
    labels = np.array([1, 0, 1])
    network = make_random_cnn(texts)
    active_rows, gradients = network.gradients(
        network.vocabulary.rows(texts.hashes), texts.counts, labels, 1e6
    )
    embedding_gradients = np.zeros_like(network.embeddings)
    embedding_gradients[active_rows] = gradients[0]

    def compute_loss():
        return np.sum(
            np.logaddexp(0, network.margins(texts)) - labels * network.margins(texts)
        )

    all_weights = [network.embeddings[1:], *network.dense_weights()]
    for weights, gradient in zip(
        all_weights, [embedding_gradients[1:], *gradients[1:]]
    ):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_default_config_learns_toxic_phrase_made_of_benign_words():
    rng = random.Random(2)
    filler = random_words(rng, 30).split()
    labels = np.array(rng.choices([0, 1], k=3000))
    phrases = ["soggy turnip" if label else "turnip soggy" for label in labels]
    texts = [
        " ".join([*rng.choices(filler, k=6), phrase, *rng.choices(filler, k=6)])
        for phrase in phrases
    ]
    network = TextCnn.fit(
        [(hash_texts(texts[:2500]), labels[:2500])],
        toxicity.DEFAULT_TRAINING_CONFIG.shape,
    )
    assert (
        (network.margins(hash_texts(texts[2500:])) > 0) == labels[2500:]
    ).mean() > 0.95
    assert (
        TextCnn.from_bytes(network.to_bytes()).margins(hash_texts(texts))
        == network.margins(hash_texts(texts))
    ).all()


def test_recall_is_zero_before_training_and_high_after(labelled):
    texts = [text for _, text, _ in labelled]
    labels = np.array([doc_id % 7 == 0 for doc_id, *_ in labelled])

    def compute_recall(config):
        network = TextCnn.fit(
            [(hash_texts(texts[:1100]), labels[:1100].astype(int))], config
        )
        return (network.margins(hash_texts(texts[1100:])) > 0)[labels[1100:]].mean()

    assert (
        compute_recall(CnnConfig(epochs=0)) == 0 and compute_recall(CnnConfig()) > 0.95
    )


def test_classifies_held_out_documents(spark, labelled, model):
    scored_rows = model.score(create_documents_df(spark, labelled[1100:])).collect()
    assert (
        np.mean([row.rejected == (row.doc_id % 7 == 0) for row in scored_rows]) > 0.98
    )
    assert model.thresholds.count() == len(INSULTS)


def test_score_depends_only_on_full_text(spark, labelled, model):
    long_text = " ".join([labelled[1][1]] * 2000)
    texts = [f"{long_text} ZORK!!", long_text, "a vyxeuse here", *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, lang)
        for doc_id, lang in ((1, "en"), (None, None), (1, "xx"))
        for text in texts
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    scored_rows = model.score(docs_df).collect()
    assert (
        len(scored_rows) == len(rows)
        and len({(row.text or "", round(row.score, 5)) for row in scored_rows})
        == len(texts) - 1
    )
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.text in (texts[0], texts[2]))
        for row in scored_rows
    )
    assert all(scored_rows[0][name] == "mine" for name in CONFLICTING_COLUMNS)
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(
        [row for row in docs_df.collect() if row.text not in (texts[0], texts[2])]
    )


def test_save_and_load_preserve_scores(spark, labelled, model, tmp_path):
    model.save(str(tmp_path / "model"))
    docs_df = create_documents_df(spark, labelled[1100:1200])
    assert to_multiset(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(docs_df)
    ) == to_multiset(model.score(docs_df))
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path / "model"))


def test_thresholds_are_tuned_per_language(spark):
    rows = [
        ("shy", 0.105, 1, 50),
        ("shy", 0.02, 0, 500),
        ("loud", 0.595, 0, 90),
        ("loud", 0.9, 1, 20),
        ("rare", 0.9, 0, 1),
    ]
    histogram_df = create_small_df(
        spark, rows, "language STRING, score DOUBLE, label INT, count BIGINT"
    )
    assert dict(toxicity._tune_thresholds(histogram_df, 0.3).collect()) == {
        "shy": 0.1,
        "loud": 0.6,
        "rare": 0.3,
    }


def test_training_sample_respects_row_and_size_limits(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 5, 5000, 100)) AS text"
    )
    labels_df = toxicity.get_consistent_labels(
        spark.range(1000).selectExpr("id AS doc_id", "0 AS toxic"), "toxic", 0
    )
    assert [
        toxicity._sample_labelled_docs(
            docs_df, labels_df, ToxicityTrainingConfig(max_rows, 3000)
        ).count()
        for max_rows in (20, 100)
    ] == [20, 30]


def test_handles_empty_labels_and_documents(spark):
    untrained_model = ToxicityModel.fit(
        create_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.rejected
        for row in untrained_model.score(
            create_documents_df(spark, [(1, "zork")])
        ).collect()
    ] == [False]
    assert untrained_model.score(create_documents_df(spark, [])).collect() == []
