"""Tests for tokenization, hashing, message packing and sharding against plain Python references."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsift.llm.arrays import merge_spans
from pairsift.llm.parcels import KeyLookup, MessageFormat
from pairsift.llm.shards import ShardedTable
from pairsift.llm.words import TextBatch, WordBatch
from tests.llm.corpus import count_shingles, flags_to_spans, split_words

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("ab\0é \n", max_size=40)
    | st.text("ab", min_size=7, max_size=30),
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_on_whitespace_and_hashes_whole_words(texts):
    words = WordBatch.of(TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert [
        words.texts.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(words.hashes, expected)))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, counts = WordBatch.of(TextBatch.of(pa.array(texts, pa.string()))).shingles(
        width
    )
    shingle_counters = [count_shingles(text, width) for text in texts]
    assert counts.tolist() == [counter.total() for counter in shingle_counters]
    assert len(set(hashes)) == len(set().union(*shingle_counters))


def test_spans_do_not_merge_across_text_boundaries():
    starts = np.array([12, 0, 2, 10, 7, 10])
    ends = np.array([15, 3, 5, 11, 10, 12])
    assert list(zip(*merge_spans(starts, ends, np.array([0, 10, 20])))) == [
        (0, 5),
        (7, 10),
        (10, 15),
    ]
    assert flags_to_spans([1, 1, 0, 1]) == [(0, 2), (3, 4)]


def test_key_lookup_matches_responses_regardless_of_message_order():
    values = np.random.default_rng(0).integers(0, 500, 3000).astype(np.uint64)
    lookup = KeyLookup(values, buckets=300)
    message_format = MessageFormat(key=np.uint64)
    requests = message_format.pack(7, lookup.targets, key=lookup.keys)
    responses = []
    for index in random.Random(0).sample(range(len(requests)), len(requests)):
        request = message_format.unpack(requests[index : index + 1])
        responses.append(
            message_format.pack(
                requests["target"][index].as_py(), request.sender, key=request.key * 2
            )
        )
    assert (
        lookup.per_value(
            message_format.unpack(pa.concat_tables(responses)).key
        ).tolist()
        == (values * 2).tolist()
    )


def test_identical_rows_are_distributed_across_bounded_shards(spark):
    shards = ShardedTable.of(
        spark.range(20_000, numPartitions=1).selectExpr(
            "1L AS doc_id", "'same' AS text"
        ),
        68_000,
    )
    result_df = shards.map(
        lambda shard: pa.table(
            {"row": shard.row_numbers(), "n": [len(shard.rows)] * len(shard.rows)}
        ),
        "row long, n long",
    )
    assert result_df.selectExpr("count(DISTINCT row)", "max(n)").first() == (
        20_000,
        1000,
    )
