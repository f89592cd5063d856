"""Evaluate trained models on unseen examples and held-out labels."""

import json
import random

import pytest

from pairsift.functions.text import TRIM_CHARS
from pairsift.learning.classifier import (
    PairClassifier,
    add_pair_features,
    learn_pair_classifier,
)
from pairsift.learning.reviews import learn_gram_weights, add_evidence_scores
from pairsift.sources.tables import create_small_df
from tests.awkward_rows import make_edge_case_rows
from tests.support import count_qgrams, read_rows, write_tables


def area_under_curve(labelled_scores):
    positives, negatives = (
        [score for score, label in labelled_scores if label is target_label]
        for target_label in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def jaccard_similarity(x, y):
    x_counts = count_qgrams(x.strip(TRIM_CHARS))
    y_counts = count_qgrams(y.strip(TRIM_CHARS))
    return (
        (x_counts & y_counts).total() / (x_counts | y_counts).total()
        if x_counts and y_counts
        else 0
    )


def test_classifier_beats_jaccard_baseline_without_label_leakage(
    spark, data_root, tmp_path
):
    reviews = (
        read_rows(data_root / "sf0.01", "title_reviews")
        + make_edge_case_rows()["title_reviews"]
    )
    flipped_reviews = [
        (review_id, x, y, label if review_id % 5 else not label)
        for review_id, x, y, label in reviews
    ]
    probabilities = {}
    for name, rows in ("given", reviews), ("flipped", flipped_reviews):
        data_dir = write_tables(tmp_path / name, {"title_reviews": rows})
        predictions = learn_pair_classifier(
            spark, data_dir, f"{data_dir}/model"
        ).collect()
        assert all(
            row.held_out == (row.review_id % 5 == 0) and 0 < row.probability < 1
            for row in predictions
        )
        probabilities[name] = {row.review_id: row.probability for row in predictions}
    assert probabilities["given"] == pytest.approx(probabilities["flipped"]) and len(
        probabilities["given"]
    ) == len(reviews)

    held_out = [review for review in reviews if review[0] % 5 == 0]
    auc_metrics = {
        "model_auc": area_under_curve(
            [
                (probabilities["given"][review_id], label)
                for review_id, _, _, label in held_out
            ]
        ),
        "baseline_auc": area_under_curve(
            [(jaccard_similarity(x, y), label) for _, x, y, label in held_out]
        ),
    }
    assert 1 - auc_metrics["model_auc"] < 0.5 * (1 - auc_metrics["baseline_auc"])
    assert json.loads(
        (tmp_path / "given/model/evaluation.json").read_text()
    ) == pytest.approx(auc_metrics)

    new_pairs = [
        ("Harbour_of_Velmarsh", "HARBOUR OF VELMARSH"),
        ("1990_Velmarsh_regatta", "1991_Velmarsh_regatta"),
    ]
    loaded_model = PairClassifier.load(spark, str(tmp_path / "given/model"))
    spelling_variant, different_year = loaded_model.score(
        add_pair_features(create_small_df(spark, new_pairs, "x STRING, y STRING"))
    ).collect()
    assert spelling_variant.probability > 0.5 > different_year.probability


@pytest.mark.parametrize("labels", [(True, True), (True, False)])
def test_classifier_handles_tiny_training_set(spark, tmp_path, labels):
    reviews = [
        (1, "colour", "color", labels[0]),
        (2, "", "part_2", labels[1]),
        (5, "a", "a", None),
    ]
    predictions = learn_pair_classifier(
        spark, write_tables(tmp_path, {"title_reviews": reviews})
    ).collect()
    assert len(predictions) == 3 and all(
        0 <= row.probability <= 1 for row in predictions
    )


def test_saved_ngram_weights_score_new_pairs(spark, tmp_path):
    labelled_pairs = [
        ("colour", "color", True),
        ("flavour", "flavor", True),
        ("part_1", "part_2", False),
    ] * 3
    data_dir = write_tables(
        tmp_path,
        {
            "title_reviews": [
                (review_id, *row) for review_id, row in enumerate(labelled_pairs)
            ]
        },
    )
    learn_gram_weights(spark, data_dir, f"{data_dir}/weights")
    new_pairs_df = create_small_df(
        spark,
        [("harbour", "harbor"), ("act_1", "act_2"), ("same", "same")],
        "x STRING, y STRING",
    )
    evidence = {
        row.x: row.evidence
        for row in add_evidence_scores(new_pairs_df, f"{data_dir}/weights").collect()
    }
    assert evidence["harbour"] > evidence["same"] == 0 > evidence["act_1"]
