"""Tests that chunking preserves counts and limits peak memory to a small multiple of a long text's size."""

import random
import re
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from pairsift.llm import language_model, pieces
from pairsift.llm.arrays import GOLDEN_GAMMA, assign_buckets, lengths_to_segment_ids
from pairsift.llm.quality_views import compute_text_features
from pairsift.llm.shards import Shard
from pairsift.llm.words import TextBatch, WordBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words

WORD_TOKENS = language_model._Tokeniser(language_model._tokenise_words, 3)
GRAM_TOKENS = language_model._Tokeniser(
    partial(language_model._tokenise_byte_ngrams, depth=4), 3, context=4
)


def make_mixed_texts():
    rng = random.Random(1)
    lines = [random_words(rng, rng.randrange(1, 9), "abAÉ") for _ in range(6)]
    return [
        *("\r\n".join(rng.choices(lines, k=n)) for n in range(9)),
        *EDGE_CASE_TEXTS,
        "x" * 99,
        " " * 70,
        "ab",
        "c",
    ]


def make_shard(texts):
    return Shard(0, pa.record_batch({"text": pa.array(texts, pa.string())}))


def compute_reference_features(text, num_buckets):
    data = (text or "").encode()
    words = data.split()
    lines = re.findall(b"[^\r\n]+", data)
    trigrams = np.array(
        [
            int.from_bytes(data[offset : offset + 3], "little")
            for offset in range(len(data))
        ],
        np.uint64,
    )
    content = []
    for hashes in (
        WordBatch.of(TextBatch.of(pa.array(words, pa.binary()))).hashes,
        trigrams * GOLDEN_GAMMA,
    ):
        counts = Counter(assign_buckets(hashes, num_buckets).tolist())
        content += [
            round(255 * (counts[bucket] / max(1, len(hashes))) ** 0.5)
            for bucket in range(num_buckets)
        ]
    per_line = 1 / max(1, len(lines))
    per_word = 1 / max(1, len(words))
    sizes = [len(data), len(lines), max(map(len, lines), default=0)]
    sizes += [len(data) * per_line, len(words) * per_line, len(data) * per_word]
    length_counts = Counter(min(len(word), 12) for word in words)
    return content, [
        *np.log1p(sizes),
        len(set(lines)) * per_line,
        *(length_counts[n] * per_word for n in range(1, 13)),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 3, 20, 2**20])
@pytest.mark.parametrize("texts", [make_mixed_texts(), [None, ""]])
def test_text_features_match_reference(monkeypatch, piece_bytes, texts):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    for text, content, layout in zip(
        texts, *compute_text_features(make_shard(texts).texts(), 50), strict=True
    ):
        expected_content, expected_layout = compute_reference_features(text, 50)
        assert (
            content.tolist() == expected_content
            and layout.tolist() == pytest.approx(expected_layout)
        )


@pytest.mark.parametrize("piece_bytes", [1, 3, 20])
@pytest.mark.parametrize("tokens", [WORD_TOKENS, GRAM_TOKENS])
def test_chunking_preserves_token_counts_per_text(monkeypatch, piece_bytes, tokens):
    def count_tokens():
        lookup, counts, weights = tokens.of(make_shard(make_mixed_texts()))
        return Counter(
            zip(
                lengths_to_segment_ids(counts).repeat(weights),
                lookup.keys[lookup.codes].repeat(weights),
            )
        )

    unchunked_counts = count_tokens()
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    assert count_tokens() == unchunked_counts


@pytest.mark.parametrize(
    "work",
    [
        WORD_TOKENS.of,
        GRAM_TOKENS.of,
        lambda shard: compute_text_features(shard.texts(), 256),
    ],
)
def test_peak_memory_for_50_mb_text_is_below_twice_its_size(work):
    passage = random_words(random.Random(2), 10_000) + "\n"
    shard = make_shard(["short", passage * (50_000_000 // len(passage))])
    tracemalloc.start()
    try:
        work(shard)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 100_000_000
