"""Two independent feature views of a document: text content and page metadata.

The content view holds the relative frequencies of hashed words and byte trigrams, with no length
features. The metadata view holds the page's source, language and layout statistics, with no
lexical features. Both cover the full text, which is processed in chunks (see `pieces`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.llm.arrays import GOLDEN_GAMMA, assign_buckets, lengths_to_segment_ids
from pairsift.llm.bagminhash import WeightedSets
from pairsift.llm.batches import (
    binary_column_to_matrix,
    matrix_to_binary_column,
    apply_text_udf,
)
from pairsift.llm.pieces import clip_texts, piece_spans, pieces
from pairsift.llm.words import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    sliding_uint64,
    mask_low_bytes,
)

VIEWS = ("content", "metadata")
CONTENT_BUCKETS = 256

_CATEGORY_BUCKETS = {"source": 64, "lang": 16}
_LINE_ENDS = b"\r\n"
_WORD_LENGTH_BINS = 12
_NUM_LAYOUT_FEATURES = 7 + _WORD_LENGTH_BINS


def extract_features(docs: DataFrame, num_buckets: int = CONTENT_BUCKETS) -> DataFrame:
    """Return (doc_id, content, layout, source, lang) for each row of (doc_id, text, source, lang).

    Words and trigrams are each hashed into `num_buckets` buckets, so a row takes about 2 * `num_buckets` + 100 bytes.
    """

    def featurize(column: pa.Array) -> pa.Array:
        feature_arrays = [
            matrix_to_binary_column(matrix)
            for matrix in compute_text_features(TextBatch.of(column), num_buckets)
        ]
        return pa.StructArray.from_arrays(feature_arrays, ["content", "layout"])

    category_cols = (
        F.pmod(F.hash(name), F.lit(width)).alias(name)
        for name, width in _CATEGORY_BUCKETS.items()
    )
    features_df = docs.select(
        "doc_id",
        apply_text_udf(featurize, "struct<content: binary, layout: binary>").alias(
            "both"
        ),
        *category_cols,
    )
    return features_df.select("doc_id", "both.*", *_CATEGORY_BUCKETS)


def build_feature_matrix(
    features: pa.RecordBatch | pa.Table, view: str, num_buckets: int = CONTENT_BUCKETS
) -> np.ndarray:
    """Build the feature matrix for one view from the output of `extract_features`."""
    if view == "content":
        return binary_column_to_matrix(
            features["content"], np.uint8, 2 * num_buckets
        ).astype(np.float32)
    layout = binary_column_to_matrix(
        features["layout"], np.float32, _NUM_LAYOUT_FEATURES
    )
    one_hot = (
        np.eye(width, dtype=np.float32)[features[name].to_numpy()]
        for name, width in _CATEGORY_BUCKETS.items()
    )
    # Squared terms let a linear model penalize both extremes of a feature.
    return np.hstack([layout, layout**2, *one_hot])


def compute_text_features(
    texts: TextBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and layout feature matrices, with one row per text."""
    word_hash_counts = word_length_counts = 0
    for words in map(WordBatch.of, pieces(texts, WHITESPACE)):
        word_hash_counts += _histograms(
            assign_buckets(words.hashes, num_buckets), words.counts, num_buckets
        )
        word_length_counts += _histograms(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            words.counts,
            _WORD_LENGTH_BINS,
        )
    content = np.sqrt(
        np.hstack(
            [
                _normalize_histograms(word_hash_counts),
                _normalize_histograms(_trigram_counts(texts, num_buckets)),
            ]
        )
    )
    return np.rint(255 * content).astype(np.uint8), _layout_features(
        texts, word_length_counts
    )


def _trigram_counts(texts: TextBatch, num_buckets: int) -> np.ndarray:
    """Count each text's trigrams per hash bucket. The last two trigrams of a text are truncated."""
    counts = np.zeros((len(texts.lengths), num_buckets), np.int64)
    for start, end in piece_spans(texts):
        trigrams = mask_low_bytes(
            sliding_uint64(texts.data[start : end + 2])[: end - start], 3
        )
        for tail_bytes in (1, 2):
            tail_idx = texts.offsets[1:][texts.lengths >= tail_bytes] - tail_bytes
            tail_idx = tail_idx[(tail_idx >= start) & (tail_idx < end)] - start
            trigrams[tail_idx] = mask_low_bytes(trigrams[tail_idx], tail_bytes)
        counts += _histograms(
            assign_buckets(trigrams * GOLDEN_GAMMA, num_buckets),
            clip_texts(texts, start, end).lengths,
            num_buckets,
        )
    return counts


def _layout_features(texts: TextBatch, word_length_counts: np.ndarray) -> np.ndarray:
    line_batches = [
        WordBatch.of(chunk, _LINE_ENDS) for chunk in pieces(texts, _LINE_ENDS)
    ]
    num_bytes = texts.lengths
    num_lines = sum(batch.counts for batch in line_batches)
    num_words = word_length_counts.sum(axis=1)
    max_line_length = np.zeros_like(num_bytes)
    np.maximum.at(
        max_line_length,
        lengths_to_segment_ids(num_lines),
        np.concatenate([batch.ends - batch.starts for batch in line_batches]),
    )
    line_divisor = np.maximum(num_lines, 1)
    word_divisor = np.maximum(num_words, 1)
    size_features = [
        num_bytes,
        num_lines,
        max_line_length,
        num_bytes / line_divisor,
        num_words / line_divisor,
        num_bytes / word_divisor,
    ]
    distinct_line_ratio = (
        np.diff(
            WeightedSets.of(
                np.concatenate([batch.hashes for batch in line_batches]), num_lines
            ).offsets
        )
        / line_divisor
    )
    return np.column_stack(
        [
            *np.log1p(size_features),
            distinct_line_ratio,
            _normalize_histograms(word_length_counts),
        ]
    ).astype(np.float32)


def _histograms(
    bucket_ids: np.ndarray, segment_lengths: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Compute one histogram for each consecutive segment of `bucket_ids`."""
    flat_idx = (np.arange(len(segment_lengths)) * num_buckets).repeat(
        segment_lengths
    ) + bucket_ids
    return np.bincount(flat_idx, minlength=len(segment_lengths) * num_buckets).reshape(
        -1, num_buckets
    )


def _normalize_histograms(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
