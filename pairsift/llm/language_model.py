"""Score documents by their code length under a context-tree model of the corpus.

The byte n-gram counts stay distributed. Each shard emits its distinct n-grams, Spark sums their counts,
the subtrees are weighted in parallel, and each n-gram's code length is sent back to the shards that
contain it. Only the top two tree levels, which are bounded in size, are collected to the driver. A word
unigram model, counted in the same way, provides a baseline.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import Condition, is_true
from pairsift.llm.arrays import (
    spans_to_mask,
    factorize,
    lengths_to_offsets,
    lookup_indices,
)
from pairsift.llm.context_tree import (
    DEPTHS,
    SUBTREE_DEPTH,
    TreeLevel,
    compute_code_lengths,
    build_subtree_roots,
)
from pairsift.llm.exchange import (
    SelectedRecords,
    Records,
    ExchangeSpec,
    repartition_round_robin,
    shuffle_to_buckets,
    shuffle_to_shards,
)
from pairsift.llm.parcels import KeyLookup, MessageFormat, deliver
from pairsift.llm.pieces import (
    isolate_long_texts,
    clip_texts,
    piece_spans,
    count_distinct_values,
)
from pairsift.llm.shards import Shard, ShardedTable, choose_group_count
from pairsift.llm.words import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    sliding_uint64,
    mask_low_bytes,
)
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    releasing_shuffles,
)

CONTEXT_BYTES = 4
# This byte never occurs in UTF-8, so it serves as the end-of-text marker and pads the context of the first bytes.
BOUNDARY_BYTE = 0xFF
SHARD_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 16 * 2**20
GRAMS_PER_GROUP = 200_000

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_COUNTS_FORMAT = MessageFormat(key=np.uint64, count=np.uint32)
_MERGED_COUNTS_FORMAT = MessageFormat(key=np.uint64, count=np.int64)
_TOTALS_FORMAT = MessageFormat(count=np.int64)
_CODE_LENGTHS_FORMAT = MessageFormat(bits=np.float32)


def score_documents(
    docs: DataFrame,
    train_condition: Condition = None,
    context_bytes: int = CONTEXT_BYTES,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows matching `train_condition` (all by default) and score every row, lowercasing ASCII letters.

    Returns `doc_id`, `held_out` and:

    - `score`, the log10 probability of the text's bytes and end marker under context-tree weighting,
      and `bits_per_byte`, the equivalent code length per byte; the end marker counts as a byte
    - `base_score`, the sum of log10((c + 1) / (N + V + 1)) over the text's `n_tokens` tokens (its words
      plus an end marker). N is the number of training tokens (`train_tokens`), V the vocabulary size and
      c the token's training count; `n_known` tokens have c > 0. Words are identified by a 64-bit hash.

    Null text is treated as empty, and empty text consists of just the end marker. Long texts are processed
    in chunks and never truncated. Duplicate rows each count, rows with a null condition are held out, and
    null ids are passed through. With no training rows, every byte costs 8 bits. Other columns are
    ignored. Empty input gives an empty result.
    """
    if context_bytes not in DEPTHS:
        raise ValueError(
            f"a context has {DEPTHS[0]} to {DEPTHS[-1]} bytes, not {context_bytes}"
        )
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        (~is_true(train_condition)).alias("held_out"),
    )
    shards = ShardedTable.of(rows, shard_bytes).in_tasks_of(TEXT_BYTES_PER_BUCKET)
    num_buckets = shards.groups(TEXT_BYTES_PER_BUCKET)
    with releasing_shuffles(docs.sparkSession):
        unigram_scores = materialize(
            _compute_unigram_scores(shards, _Tokeniser(_tokenise_words, num_buckets))
        )
        grams = _Tokeniser(
            partial(_tokenise_byte_ngrams, depth=context_bytes),
            num_buckets,
            context_bytes,
        )
        compression_scores = materialize(
            _compute_compression_scores(
                shards, grams, _compute_ngram_code_lengths(shards, grams, context_bytes)
            )
        )
    num_partitions = shards.deal.tasks
    return (
        unigram_scores.repartition(num_partitions, "row")
        .join(compression_scores.repartition(num_partitions, "row"), "row")
        .drop("row")
    )


@dataclass(frozen=True)
class _Tokeniser:
    """Splits texts into 64-bit tokens, with an end marker last, and routes the tokens to buckets for counting.

    A token is either a word, or a single byte together with the `context` bytes that precede it.
    """

    cut: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
    buckets: int
    context: int = 0

    @property
    def route(self) -> ExchangeSpec:
        return ExchangeSpec(
            self.buckets, _COUNTS_FORMAT, _MERGED_COUNTS_FORMAT, self.merge
        )

    def of(self, shard: Shard) -> tuple[KeyLookup, np.ndarray, np.ndarray]:
        """Return the shard's token lookup, entries per text and weights. Long texts list each token once, weighted by count."""
        parts = [
            self._listed(texts, is_long)
            for texts, is_long in isolate_long_texts(shard.texts())
        ]
        tokens, counts, weights = (
            map(np.concatenate, zip(*parts)) if len(parts) > 1 else parts[0]
        )
        return KeyLookup(tokens, self.buckets), counts, weights

    def report(self, shard: Shard) -> pa.Table:
        """Emit each distinct token with its count in the shard's training texts, which may be 0."""
        lookup, counts, weights = self.of(shard)
        is_training = (
            ~shard.rows["held_out"].to_numpy(zero_copy_only=False).repeat(counts)
        )
        train_counts = np.bincount(lookup.codes, is_training * weights)
        return self.route.ask(
            shard.number, lookup.targets, key=lookup.keys, count=train_counts
        )

    def merge(self, requests: Records) -> SelectedRecords:
        """Combine a relay's requests into one per distinct token, summing the counts."""
        lookup = KeyLookup(requests.key, self.buckets)
        return lookup.targets, {
            "key": lookup.keys,
            "count": np.bincount(lookup.codes, requests.count),
        }

    def spread(self, requests: Records, responses: Records) -> SelectedRecords:
        """Fan out each token's response to all the requests that the relay merged for it."""
        lookup = KeyLookup(requests.key, self.buckets)
        fields = {
            name: lookup.per_value(values)
            for name, values in vars(responses).items()
            if name != "sender"
        }
        return np.ones(len(requests.key), bool), fields

    def _listed(
        self, texts: TextBatch, is_long: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if is_long:
            tokens, weights = count_distinct_values(self._by_piece(texts))
            return tokens, np.array([len(tokens)]), weights.astype(np.uint32)
        tokens, counts = self.cut(texts.translated(_LOWERCASE_TABLE))
        return tokens, counts, np.ones(len(tokens), np.uint8)

    def _by_piece(self, text: TextBatch) -> Iterator[np.ndarray]:
        """Tokenise one text in chunks that overlap by the context length. Only the last chunk keeps its end marker."""
        for start, end in piece_spans(text, b"" if self.context else WHITESPACE):
            overlap = min(start, self.context)
            tokens, _ = self.cut(
                clip_texts(text, start - overlap, end).translated(_LOWERCASE_TABLE)
            )
            yield tokens[overlap : None if end == len(text.data) else -1]


def _tokenise_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch.of(texts)
    return np.insert(words.hashes, words.offsets[1:], 0), words.counts + 1


def _tokenise_byte_ngrams(
    texts: TextBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(depth + texts.lengths + 1)
    padded = np.full(offsets[-1], BOUNDARY_BYTE, np.uint8)
    padded[spans_to_mask(len(padded), offsets[:-1] + depth, offsets[1:] - 1)] = (
        texts.data
    )
    grams = sliding_uint64(padded)[
        spans_to_mask(len(padded), offsets[:-1], offsets[1:] - depth)
    ]
    return mask_low_bytes(grams, depth + 1), texts.lengths + 1


def _sum_counts_by_key(
    requests: Records,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys and their total counts, plus each record's key index and sender."""
    keys, codes = factorize(requests.key)
    return (
        keys,
        np.bincount(codes, requests.count).astype(np.int64),
        codes,
        requests.sender,
    )


def _compute_unigram_scores(shards: ShardedTable, tokeniser: _Tokeniser) -> DataFrame:
    def build_responses(bucket: int, messages: pa.Table) -> pa.Table:
        _, totals, codes, senders = _sum_counts_by_key(
            tokeniser.route.gathered(messages)
        )
        responses = _TOTALS_FORMAT.pack(bucket, senders, count=totals[codes])
        is_first = np.arange(len(responses)) == 0
        responses = responses.append_column("tokens", pa.array(is_first * totals.sum()))
        return responses.append_column("types", pa.array(is_first * (totals > 0).sum()))

    requests = shards.map(tokeniser.report, tokeniser.route.schema)
    bucket_responses = deliver(
        shuffle_to_buckets(tokeniser.route, requests),
        build_responses,
        f"{_TOTALS_FORMAT.schema}, tokens BIGINT, types BIGINT",
    )
    responses, metrics = materialize_with_metrics(
        bucket_responses, tokens=F.sum("tokens"), types=F.sum("types")
    )
    total_tokens = metrics["tokens"] or 0
    vocab_size = metrics["types"] or 0
    responses = shuffle_to_shards(
        tokeniser.route, requests, responses, _TOTALS_FORMAT, tokeniser.spread
    )

    def score_shard(shard: Shard, messages: pa.Table) -> pa.Table:
        lookup, counts, weights = tokeniser.of(shard)
        train_counts = lookup.per_value(
            tokeniser.route.received(_TOTALS_FORMAT, messages).count
        )
        doc_starts = lengths_to_offsets(counts)[:-1]
        return pa.table(
            {
                "row": shard.row_numbers(),
                "doc_id": shard.rows["doc_id"],
                "held_out": shard.rows["held_out"],
                "n_tokens": np.add.reduceat(weights, doc_starts, dtype=np.int64),
                "n_known": np.add.reduceat(
                    weights * (train_counts > 0), doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(counts), total_tokens),
                "base_score": np.add.reduceat(
                    weights
                    * np.log10((train_counts + 1) / (total_tokens + vocab_size + 1)),
                    doc_starts,
                ),
            }
        )

    counts_schema = "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT"
    return shards.map_with(
        responses,
        score_shard,
        f"row BIGINT, doc_id BIGINT, held_out BOOLEAN, {counts_schema}, base_score DOUBLE",
    )


def _compute_ngram_code_lengths(
    shards: ShardedTable, grams: _Tokeniser, depth: int
) -> DataFrame:
    """Return (bucket, gram, bits) for every n-gram in the documents, including those unseen in training."""

    def sum_bucket_counts(bucket: int, messages: pa.Table) -> pa.Table:
        keys, totals, *_ = _sum_counts_by_key(grams.route.gathered(messages))
        return pa.table(
            {
                "bucket": np.full(len(keys), bucket),
                "gram": keys.view(np.int64),
                "count": totals,
            }
        )

    requests = shuffle_to_buckets(
        grams.route, shards.map(grams.report, grams.route.schema)
    )
    ngram_counts, num_ngrams = materialize_with_count(
        deliver(requests, sum_bucket_counts, "bucket BIGINT, gram BIGINT, count BIGINT")
    )
    subtree = F.shiftright("gram", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    num_groups = choose_group_count(ngram_counts, 16 * num_ngrams, 16 * GRAMS_PER_GROUP)
    counts_by_subtree = ngram_counts.withColumn(
        "target", F.pmod(F.xxhash64(subtree), F.lit(num_groups))
    )
    top_levels = _build_top_levels(counts_by_subtree, depth)

    def compute_group_code_lengths(_: int, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("gram")
        bits = compute_code_lengths(
            rows["gram"].to_numpy(), rows["count"].to_numpy(), depth, top_levels
        )
        return pa.table({"bucket": rows["bucket"], "gram": rows["gram"], "bits": bits})

    return deliver(
        counts_by_subtree,
        compute_group_code_lengths,
        "bucket BIGINT, gram BIGINT, bits DOUBLE",
    )


def _build_top_levels(counts_by_subtree: DataFrame, depth: int) -> list[TreeLevel]:
    def summarize_subtrees(_: int, rows: pa.Table) -> pa.Table:
        roots = build_subtree_roots(
            rows["gram"].to_numpy(), rows["count"].to_numpy(), depth
        )
        return pa.table(
            {
                "key": roots.keys >> 8,
                "zeros": roots.zeros,
                "ones": roots.ones,
                "log": roots.log_weighted,
            }
        )

    roots = deliver(
        counts_by_subtree,
        summarize_subtrees,
        "key BIGINT, zeros DOUBLE, ones DOUBLE, log DOUBLE",
    )
    parents = roots.groupBy("key").sum("zeros", "ones", "log").toArrow()
    level = TreeLevel.of(*(column.to_numpy() for column in parents.columns))
    return [level, level.parents()]


def _compute_compression_scores(
    shards: ShardedTable, grams: _Tokeniser, code_lengths: DataFrame
) -> DataFrame:
    def lookup_code_lengths(messages: pa.Table, bucket_lengths: pa.Table) -> pa.Table:
        requests = grams.route.gathered(messages)
        bits = bucket_lengths["bits"].to_numpy()[
            lookup_indices(
                requests.key.view(np.int64), bucket_lengths["gram"].to_numpy()
            )
        ]
        return _CODE_LENGTHS_FORMAT.pack(
            messages["target"][0].as_py(), requests.sender, bits=bits
        )

    def score_shard(shard: Shard, messages: pa.Table) -> pa.Table:
        lookup, counts, weights = grams.of(shard)
        token_bits = lookup.per_value(
            grams.route.received(_CODE_LENGTHS_FORMAT, messages).bits
        )
        bits = np.add.reduceat(
            weights * token_bits, lengths_to_offsets(counts)[:-1], dtype=np.float64
        )
        num_bytes = shard.texts().lengths + 1
        return pa.table(
            {
                "row": shard.row_numbers(),
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / num_bytes,
            }
        )

    requests = shards.map(grams.report, grams.route.schema)
    lengths_by_bucket = repartition_round_robin(grams.route, code_lengths, "bucket")
    cogrouped = (
        shuffle_to_buckets(grams.route, requests)
        .groupBy("target")
        .cogroup(lengths_by_bucket.groupBy("bucket"))
    )
    responses = shuffle_to_shards(
        grams.route,
        requests,
        cogrouped.applyInArrow(lookup_code_lengths, _CODE_LENGTHS_FORMAT.schema),
        _CODE_LENGTHS_FORMAT,
        grams.spread,
    )
    return shards.map_with(
        responses, score_shard, "row BIGINT, score DOUBLE, bits_per_byte DOUBLE"
    )
