"""Test queries on a small synthetic dataset against hand-computed results."""

from datetime import datetime

import pytest

from pairsift.learning.reviews import learn_distance_threshold
from pairsift.plans import identity, joins
from pairsift.plans.filters import filter_variant_comparison
from tests.support import to_multiset, get_physical_plan, write_tables

# 14, 16 and 18 distinct bigrams: adjacent names are within the distance threshold, but SHORT and LONG are not.
SHORT = "abcdefghijklmno"
MIDDLE = "abcdefghijklmnopq"
LONG = "abcdefghijklmnopqrs"
NOW = datetime(2025, 3, 1)
STUDENTS = [
    (1, SHORT, 1995),
    (2, f" {MIDDLE}", 1995),
    (3, LONG, 1995),
    (4, SHORT, 1989),
    (5, "Zed", 2000),
    (6, None, None),
]
SCORES = [
    (10, 1, 10, 10, 10, None),
    (11, 3, 81, 90, 99, None),
    (12, 4, 96, 96, 96, None),
    (13, 5, 99, 99, 99, None),
    (14, 5, 80, 99, 99, None),
    (15, None, 99, 99, 99, None),
]
SHEETS = [
    (sheet_id, student_id, name, year, 1, 1, 1, NOW, NOW)
    for sheet_id, student_id, name, year in [
        (100, 5, "Zed", 1900),
        (100, 5, "Zed", 1900),
        (101, 5, MIDDLE, 1995),
        (102, None, MIDDLE, 1989),
        (103, 1, LONG, None),
        (104, 3, LONG, 1995),
    ]
]
REVIEWS = [
    (1, SHORT, MIDDLE, True),
    (2, MIDDLE, LONG, True),
    (3, SHORT, LONG, False),
    (4, "a", "a", True),
    (5, "ab", "ab", None),
]
DOCUMENTS = [
    (7, LONG),
    (3, f"{LONG}\n"),
    (5, MIDDLE),
    (6, SHORT),
    (8, "abcd"),
    (9, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_by_table = {"students": STUDENTS, "scores": SCORES, "score_sheets": SHEETS}
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        rows_by_table | {"title_reviews": REVIEWS, "documents": DOCUMENTS},
    )


def test_cutoff_sweep(spark, folder):
    counts_by_cutoff = {
        (year, score): count
        for year, score, count in joins.cutoff_sweep(spark, folder).collect()
    }
    cutoffs = [
        (1980, 75),
        (1980, 80),
        (1989, 95),
        (1990, 75),
        (1990, 80),
        (1996, 75),
        (2000, 80),
    ]
    assert len(counts_by_cutoff) == 210 and [
        counts_by_cutoff[cutoff] for cutoff in cutoffs
    ] == [3, 2, 1, 2, 1, 1, 0]


def test_heaviest_join_keys(spark, folder):
    expected = [
        (5, 1, 2, 2, 4, 4 / 6, 1),
        (1, 2, 1, 1, 1, 1 / 6, 1),
        (3, 3, 1, 1, 1, 1 / 6, 1),
    ]
    assert to_multiset(joins.heaviest_join_keys(spark, folder)) == to_multiset(expected)


def test_sheet_identity_recovery(spark, folder):
    expected = [(101, 2, 0, 3), (102, 4, 2 / 16, 1), (103, None, None, 0)]
    assert to_multiset(identity.sheet_identity_recovery(spark, folder)) == to_multiset(
        expected
    )


def test_sheet_name_check(spark, folder):
    expected = [
        (100, 5, 0, "same"),
        (101, 5, 1, "far"),
        (103, 1, 4 / 18, "far"),
        (104, 3, 0, "same"),
    ]
    assert to_multiset(identity.sheet_name_check(spark, folder)) == to_multiset(
        expected
    )


def test_duplicate_student_pairs(spark, folder):
    assert to_multiset(identity.duplicate_student_pairs(spark, folder)) == to_multiset(
        [(1, 2, 1995, 2 / 16), (2, 3, 1995, 2 / 18)]
    )


def test_merged_student_honour_roll(spark, folder):
    assert identity.merged_student_honour_roll(spark, folder).collect() == [
        (1, 3, 1995, 11, 81, 90, 99)
    ]


def test_learn_distance_threshold(spark, folder):
    metrics_by_threshold = {
        row[0]: row[1:] for row in learn_distance_threshold(spark, folder).collect()
    }
    expected = [
        (0, 0, 2, 0, False),
        (1, 0, 1, 2 / 3, False),
        (2, 0, 0, 1, True),
        (2, 0, 0, 1, False),
        (2, 1, 0, 0.8, False),
    ]
    assert (
        len(metrics_by_threshold) == 50
        and [metrics_by_threshold[percent] for percent in (11, 12, 13, 22, 23)]
        == expected
    )


def test_filter_variant_comparison_scans_each_table_once(spark, folder):
    comparison_df = filter_variant_comparison(spark, folder)
    scans = [
        line
        for line in get_physical_plan(comparison_df).splitlines()
        if "FileScan" in line and "bits" not in line
    ]
    assert len(scans) == 2
    all_id_variants = [
        ("one_way", 1789),
        ("mutual", 1789),
        ("mutual", 7919),
        ("mutual", 104729),
    ]
    expected = [
        *((*variant, 4, 4, 5) for variant in all_id_variants),
        ("qualified", 7919, 3, 3, 4),
        ("qualified", 7561009, 3, 3, 4),
    ]
    assert to_multiset(comparison_df) == to_multiset(expected)
