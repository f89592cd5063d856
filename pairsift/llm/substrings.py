"""Remove passages duplicated from an earlier document, using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half a window. Every window contains a full
   block, so only the blocks need to be indexed.
2. Probe the index with every block-length word n-gram. Most probes miss and cost only four bytes.
3. Extend each hit and its matching block left and right to every window that contains them.
   Windows are grouped by a 96-bit fingerprint rather than compared pairwise, so a block shared by
   millions of documents takes linear work and is distributed across many tasks.
4. Merge the overlapping windows that also occur in an earlier document into maximal duplicate spans.

Each shard emits a key at most twice, however often it occurs, and so does each relay (see `exchange`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsift.llm.arrays import (
    assign_buckets,
    merge_spans,
    lengths_to_segment_ids,
    lookup_indices,
    concat_ranges,
    rolling_hashes,
    find_runs,
)
from pairsift.llm.batches import SPANS_TYPE, Columns, build_span_lists
from pairsift.llm.exchange import (
    SelectedRecords,
    Records,
    ExchangeSpec,
    shuffle_to_buckets,
    shuffle_to_shards,
)
from pairsift.llm.parcels import MessageFormat, deliver
from pairsift.llm.shards import MAX_ID, SHARD_BYTES, Shard, ShardedTable
from pairsift.llm.words import WordBatch
from pairsift.sources.scratch import materialize, releasing_shuffles

DEFAULT_WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 8 * 2**20

# The lowest bit of a key is 0 for an indexed block and 1 for a probe-only n-gram.
_ANCHOR_FORMAT = MessageFormat(key=np.uint32)
_EXTENSION_FORMAT = MessageFormat(
    high=np.uint64, low=np.uint32, doc_id=np.int64, start=np.uint32, recurs=np.bool_
)
_REPEAT_FORMAT = MessageFormat(start=np.uint32, first_doc_id=np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns every row with
    `text` deduplicated, plus `n_words`, `n_removed` and `removed_spans` (the maximal duplicate spans
    as word index ranges). These overwrite input columns of the same name; other columns pass through.

    Null text is treated and returned as empty. Texts are never truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Null ids sort last.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    shards = ShardedTable.of(docs, shard_bytes).in_tasks_of(TEXT_BYTES_PER_BUCKET)
    num_buckets = shards.groups(TEXT_BYTES_PER_BUCKET)
    anchor_exchange = ExchangeSpec(
        num_buckets, _ANCHOR_FORMAT, _ANCHOR_FORMAT, _merge_anchors
    )
    extension_exchange = ExchangeSpec(
        num_buckets, _EXTENSION_FORMAT, _EXTENSION_FORMAT, _merge_extensions
    )
    search = _AnchorSearch(window, anchor_exchange, extension_exchange)

    with releasing_shuffles(docs.sparkSession):
        probes_df = shards.map(search.probe, anchor_exchange.schema)
        hits_df = deliver(
            shuffle_to_buckets(anchor_exchange, probes_df),
            _find_hits,
            _ANCHOR_FORMAT.schema,
        )
        hits_df = materialize(
            shuffle_to_shards(
                anchor_exchange, probes_df, hits_df, _ANCHOR_FORMAT, _fan_out_hits
            )
        )
    extensions_df = shards.map_with(hits_df, search.extend, extension_exchange.schema)
    repeats_df = deliver(
        shuffle_to_buckets(extension_exchange, extensions_df),
        _find_repeats,
        _REPEAT_FORMAT.schema,
    )
    repeats_df = shuffle_to_shards(
        extension_exchange, extensions_df, repeats_df, _REPEAT_FORMAT, _fan_out_repeats
    )
    result_schema = (
        f"text STRING, n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}"
    )
    return shards.with_results(repeats_df, search.cut, result_schema)


@dataclass(frozen=True)
class _AnchorSearch:
    """The three passes over each shard: probe, extend and cut."""

    window: int
    anchors: ExchangeSpec
    extensions: ExchangeSpec

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: Shard) -> pa.Table:
        """Emit the key of every block-length n-gram at most twice, with indexed blocks first."""
        words = WordBatch.of(shard.texts())
        is_probe = concat_ranges(0, words.counts) % self.block > 0
        keys = _keep_first_two_per_key(
            (self._anchor_keys(words) | is_probe)[words.remaining() >= self.block]
        )
        return self.anchors.ask(shard.number, keys >> 32, key=keys)

    def extend(self, shard: Shard, parcels: pa.Table) -> pa.Table:
        """Emit each distinct window containing a hit, with its minimum document id in this shard."""
        words = WordBatch.of(shard.texts())
        hits = self.anchors.received(_ANCHOR_FORMAT, parcels)
        is_hit = (
            lookup_indices(
                self._anchor_keys(words), _combine_bucket_and_key(hits.sender, hits.key)
            )
            >= 0
        )
        contains_hit = is_hit.copy()
        for shift in range(1, self.window - self.block + 1):
            contains_hit[:-shift] |= is_hit[shift:]
        starts = np.flatnonzero(contains_hit & (words.remaining() >= self.window))

        high, low = self._fingerprints(words)
        starts = starts[np.argsort(high[starts])]
        doc_ids = shard.doc_ids()[lengths_to_segment_ids(words.counts)[starts]]
        run_starts, _ = find_runs(high[starts], low[starts])
        min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
        max_doc_ids = np.maximum.reduceat(doc_ids, run_starts)
        # Sort by text position so that ids and start offsets compress well.
        order = np.argsort(starts[run_starts])
        starts = starts[run_starts][order]
        min_doc_ids = min_doc_ids[order]
        max_doc_ids = max_doc_ids[order]
        fields = {
            "high": high[starts],
            "low": low[starts],
            "doc_id": min_doc_ids,
            "start": starts,
        }
        buckets = assign_buckets(low[starts], self.extensions.buckets)
        return self.extensions.ask(
            shard.number, buckets, recurs=min_doc_ids < max_doc_ids, **fields
        )

    def cut(self, shard: Shard, parcels: pa.Table) -> Columns:
        """Merge the windows that occur in an earlier document, and remove them with their trailing whitespace."""
        words = WordBatch.of(shard.texts())
        repeats = self.extensions.received(_REPEAT_FORMAT, parcels)
        high, low = self._fingerprints(words)
        repeat_idx = lookup_indices(high, high[repeats.start])
        starts = np.flatnonzero((repeat_idx >= 0) & (words.remaining() >= self.window))
        repeat_idx = repeat_idx[starts]
        text_idx = lengths_to_segment_ids(words.counts)
        in_later_doc = (
            shard.doc_ids()[text_idx[starts]] > repeats.first_doc_id[repeat_idx]
        )
        starts = starts[in_later_doc & (low[starts] == low[repeats.start[repeat_idx]])]
        starts, ends = merge_spans(starts, starts + self.window, words.offsets)

        next_word_starts = np.append(words.starts, len(words.texts.data))[ends]
        deduped_texts = words.texts.without(
            words.starts[starts],
            np.minimum(next_word_starts, words.texts.offsets[text_idx[starts] + 1]),
        )
        spans, removed_counts = build_span_lists(starts, ends, words.offsets)
        return {
            "text": deduped_texts.to_arrow(),
            "n_words": words.counts,
            "n_removed": removed_counts,
            "removed_spans": spans,
        }

    def _anchor_keys(self, words: WordBatch) -> np.ndarray:
        """Build 64-bit keys: the bucket in the upper 32 bits, then 31 more hash bits, then a zero flag bit."""
        hashes = rolling_hashes(words.hashes, self.block)
        return (
            assign_buckets(hashes, self.anchors.buckets).view(np.uint64) << 32
            | hashes & 0xFFFFFFFE
        )

    def _fingerprints(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rolling_hashes(words.hashes, self.window, seed=1), rolling_hashes(
            words.hashes, self.window, seed=2
        )


def _find_hits(bucket: int, parcels: pa.Table) -> pa.Table:
    """Return to each shard its keys that match an indexed block and occur more than once."""
    sent = _ANCHOR_FORMAT.unpack(parcels)
    indexed_keys = np.sort(
        sent.key.astype(np.uint64) << 32 | np.arange(len(sent.key), dtype=np.uint64)
    )
    run_starts, run_lengths = find_runs(indexed_keys >> 33)
    is_hit = (run_lengths > 1) & (indexed_keys[run_starts] >> 32 & 1 == 0)
    hit_idx = np.sort(indexed_keys[is_hit.repeat(run_lengths)].astype(np.uint32))
    return _ANCHOR_FORMAT.pack(
        bucket, sent.sender[hit_idx], key=sent.key[hit_idx] & 0xFFFFFFFE
    )


def _find_repeats(bucket: int, parcels: pa.Table) -> pa.Table:
    """Return each window's minimum document id to the shards that contain the window in a later document."""
    sent = _EXTENSION_FORMAT.unpack(parcels)
    order = np.lexsort([sent.low, sent.high])
    run_starts, run_lengths = find_runs(sent.high[order], sent.low[order])
    first_doc_id = np.empty_like(sent.doc_id)
    first_doc_id[order] = np.minimum.reduceat(sent.doc_id[order], run_starts).repeat(
        run_lengths
    )
    in_later_doc = sent.recurs | (sent.doc_id > first_doc_id)
    return _REPEAT_FORMAT.pack(
        bucket,
        sent.sender[in_later_doc],
        start=sent.start[in_later_doc],
        first_doc_id=first_doc_id[in_later_doc],
    )


def _combine_bucket_and_key(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return buckets.astype(np.uint64) << 32 | keys


def _keep_first_two_per_key(keys: np.ndarray) -> np.ndarray:
    """Sort keys, blocks first, and keep two of each: enough to tell whether a key is a block and is duplicated."""
    keys, keep_mask = np.sort(keys), np.ones(len(keys), bool)
    keep_mask[2:] = keys[2:] >> 1 != keys[:-2] >> 1
    return keys[keep_mask]


def _merge_anchors(sent: Records) -> SelectedRecords:
    keys = _keep_first_two_per_key(_combine_bucket_and_key(sent.bucket, sent.key))
    return keys >> 32, {"key": keys}


def _fan_out_hits(sent: Records, hits: Records) -> SelectedRecords:
    keys = sent.key & 0xFFFFFFFE
    is_hit = (
        lookup_indices(
            _combine_bucket_and_key(sent.bucket, keys),
            _combine_bucket_and_key(hits.sender, hits.key),
        )
        >= 0
    )
    return is_hit, {"key": keys[is_hit]}


def _deduplicate_windows(sent: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the record with the minimum document id per window, and each record's window id."""
    order = np.lexsort([sent.doc_id, sent.low, sent.high, sent.bucket])
    run_starts, run_lengths = find_runs(
        sent.bucket[order], sent.high[order], sent.low[order]
    )
    window_ids = np.empty_like(order)
    window_ids[order] = lengths_to_segment_ids(run_lengths)
    return order[run_starts], window_ids


def _merge_extensions(sent: Records) -> SelectedRecords:
    """Merge a relay's windows into the format that a shard emits, storing the window id in `start`."""
    earliest_idx, window_ids = _deduplicate_windows(sent)
    fields = {
        "high": sent.high[earliest_idx],
        "low": sent.low[earliest_idx],
        "doc_id": sent.doc_id[earliest_idx],
    }
    recurs = (
        np.bincount(
            window_ids, sent.recurs | (sent.doc_id > fields["doc_id"][window_ids])
        )
        > 0
    )
    return sent.bucket[earliest_idx], {
        **fields,
        "start": np.arange(len(earliest_idx)),
        "recurs": recurs,
    }


def _fan_out_repeats(sent: Records, repeats: Records) -> SelectedRecords:
    earliest_idx, window_ids = _deduplicate_windows(sent)
    first_doc_ids = np.full(len(earliest_idx), MAX_ID)
    first_doc_ids[repeats.start] = repeats.first_doc_id
    in_later_doc = sent.recurs | (sent.doc_id > first_doc_ids[window_ids])
    return in_later_doc, {
        "start": sent.start[in_later_doc],
        "first_doc_id": first_doc_ids[window_ids[in_later_doc]],
    }
