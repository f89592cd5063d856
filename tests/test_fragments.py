"""Tests that the fragment index matches a brute-force substring search while keeping partition sizes bounded."""

import random

from pairsift import FragmentIndex
from pairsift.operators import fragments
from tests.support import to_multiset, column, random_text, count_rows_per_partition


def test_search_distributes_many_hits_across_bounded_partitions(
    spark, tmp_path, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(fragments, "MOST_HITS_PER_TASK", 500)
    rng = random.Random(2)
    texts = {random_text(rng, 12, "abc") for _ in range(1000)}
    phrases = {random_text(rng, rng.randrange(2, 10), "abc") for _ in range(200)}
    index = FragmentIndex(spark, str(tmp_path))
    index.create(column(spark, texts, "t STRING"), "t")
    result_df = index.search(column(spark, phrases, "p STRING"), "p")
    assert to_multiset(result_df) == to_multiset(
        (phrase, text, text.index(phrase) + 1)
        for phrase in phrases
        for text in texts
        if phrase in text
    )
    assert max(count_rows_per_partition(result_df)) < 1000
