"""Exact substring deduplication using many small suffix arrays.

A suffix array of the whole corpus would not fit on one machine and would mostly index unique text.
Instead, windows (substrings of the minimum length) are partitioned into lanes, small partitions
that co-locate equal windows:

1. Each window has an anchor, a shorter substring determined only by the window's content (a
   minimizer). Adjacent windows usually share an anchor, so there are few anchors to count.
2. A window whose anchor occurs once cannot be a duplicate. Every other anchor is assigned a home,
   the block of text where it first occurs, and its windows are routed to that home's lane. The
   windows of a copied passage have the same home, so they are shuffled as a single row.
3. Each lane is sorted by `build_suffix_arrays`. Equal windows are then adjacent, are compared byte
   for byte, and all but the earliest are removed. Hashes are used only for routing, so a collision
   cannot cause a false match.

An anchor with more than `HOT_ANCHOR_THRESHOLD` occurrences is salted across several lanes. The
windows that remain in those lanes go through the three steps again, with the whole window as the
anchor, until every window has been compared with all of its potential duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    assign_buckets,
    spans_to_mask,
    hash_tuples,
    merge_spans,
    lengths_to_offsets,
    lookup_indices,
    find_runs,
    find_runs_from_mask,
)
from pairsift.llm.batches import SPANS_TYPE, Columns, build_span_lists
from pairsift.llm.parcels import MessageFormat, deliver
from pairsift.llm.shards import SHARD_BYTES, Shard, ShardedTable, with_target_shard
from pairsift.llm.suffix_sort import build_suffix_arrays
from pairsift.llm.words import TextBatch, sliding_uint64, mask_low_bytes
from pairsift.sources.scratch import materialize_with_metrics, releasing_shuffles

MIN_LENGTH = 100
HOT_ANCHOR_THRESHOLD = 32
# Later passes have one anchor per byte, so they use smaller home blocks to keep lanes small.
HOME_BYTES, LATER_HOME_BYTES = 1024, 256
# A hot anchor's windows are distributed across its lanes in document blocks of this many bytes.
DISTRIBUTION_UNIT_BYTES = 4096
ANCHORS_PER_BUCKET = 500_000
TEXT_BYTES_PER_SORT_GROUP = 8 * 2**20
SORT_BATCH_BYTES = 3 * 2**20

_CACHED_WINDOWS = 2**15
_ANCHOR_FORMAT = MessageFormat(key=np.uint32, count=np.uint32, stretch=np.uint16)
_ROUTE_FORMAT = MessageFormat(key=np.uint32, home=np.int64, lane_bits=np.uint8)
_PASSAGE_SCHEMA = "target BIGINT, lane BIGINT, is_final BOOLEAN, doc_id BIGINT, row BIGINT, start BIGINT, text BINARY"
# `text` is null for a removed span and non-null for a passage that needs another pass.
_PASS_RESULT_SCHEMA = (
    "doc_id BIGINT, row BIGINT, start BIGINT, length BIGINT, text BINARY"
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross documents. Returns every row with `kept_bytes`, `n_bytes`, `n_removed` and
    `removed_spans` (the maximal removed ranges). `text` is replaced by the remaining text, without any
    partially removed characters. These overwrite input columns of the same names; others pass through.

    A null text is treated as empty and returned as empty. Texts are never truncated. Rows that share
    an id are ordered as they are read, so a repeated row counts as a duplicate. Null ids sort last.
    Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError(f"a repeat has at least one byte, not {min_length}")
    documents = passages = ShardedTable.of(docs, shard_bytes)
    removed_dfs = []
    with releasing_shuffles(docs.sparkSession):
        for pass_index in count():
            pass_df, metrics = materialize_with_metrics(
                _run_dedup_pass(passages, min_length, pass_index),
                passages=F.count("text"),
            )
            removed_dfs.append(
                pass_df.filter("text IS NULL").select("row", "start", "length")
            )
            if not metrics["passages"]:
                break
            # Later passes have one anchor per byte, so use smaller shards.
            passages = ShardedTable.of_bytes(
                pass_df.filter("text IS NOT NULL"), max(1, shard_bytes // 2)
            )
    result_schema = f"text STRING, kept_bytes BINARY, n_bytes BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}"
    return documents.with_results(
        with_target_shard(union_all(removed_dfs)), _cut, result_schema
    )


def _run_dedup_pass(
    shards: ShardedTable, window_size: int, pass_index: int
) -> DataFrame:
    anchor_size = window_size if pass_index else (window_size + 1) // 2
    bytes_per_anchor = (window_size - anchor_size + 2) // 2
    num_buckets = shards.groups(ANCHORS_PER_BUCKET * bytes_per_anchor)
    dedup_pass = _DedupPass(
        window_size,
        anchor_size,
        pass_index,
        num_buckets,
        shards.groups(TEXT_BYTES_PER_SORT_GROUP),
    )
    routes = deliver(
        shards.map(dedup_pass.count_anchors, _ANCHOR_FORMAT.schema),
        _route_anchors,
        _ROUTE_FORMAT.schema,
    )
    return deliver(
        shards.map_with(routes, dedup_pass.deal, _PASSAGE_SCHEMA),
        dedup_pass.compare,
        _PASS_RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _DedupPass:
    """One pass of the three steps. Pass 0 processes documents; later passes process the remaining passages."""

    window: int
    anchor: int
    number: int
    buckets: int
    sort_groups: int

    def count_anchors(self, shard: Shard) -> pa.Table:
        """Emit each distinct anchor with its count and the block of the shard where it first occurs."""
        starts, _, keys = self._anchored_runs(shard.texts())
        order = np.argsort(keys)
        run_starts, counts = find_runs(keys[order])
        keys = keys[order[run_starts]]
        first_positions = np.minimum.reduceat(starts[order], run_starts)
        block_ids = first_positions // (LATER_HOME_BYTES if self.number else HOME_BYTES)
        return _ANCHOR_FORMAT.pack(
            shard.number, keys >> 32, key=keys, count=counts, stretch=block_ids
        )

    def deal(self, shard: Shard, parcels: pa.Table) -> pa.Table:
        """Extract the passages whose anchors occur more than once and assign each to a lane."""
        texts = shard.texts()
        routes = _ROUTE_FORMAT.unpack(parcels)
        starts, ends, keys = self._anchored_runs(texts)
        route_idx = lookup_indices(
            keys, routes.sender.astype(np.uint64) << 32 | routes.key
        )
        starts = starts[route_idx >= 0]
        ends = ends[route_idx >= 0]
        route_idx = route_idx[route_idx >= 0]

        text_idx = texts.text_at(starts)
        rows, base_offsets = self._origins(shard)
        rows = rows[text_idx]
        offsets = base_offsets[text_idx] + starts - texts.offsets[text_idx]
        lane_count = np.uint64(1) << routes.lane_bits[route_idx]
        salt = (
            hash_tuples(rows, offsets // DISTRIBUTION_UNIT_BYTES, self.number)
            & lane_count - 1
        )
        lanes = hash_tuples(routes.home[route_idx], lane_count + salt)

        is_start = np.ones(len(starts), bool)
        is_start[1:] = (
            (starts[1:] != ends[:-1])
            | (lanes[1:] != lanes[:-1])
            | (text_idx[1:] != text_idx[:-1])
        )
        run_starts, run_lengths = find_runs_from_mask(is_start)
        passages = texts.excerpts(
            starts[run_starts],
            ends[run_starts + run_lengths - 1] - starts[run_starts] + self.window - 1,
        )
        return pa.table(
            {
                "target": assign_buckets(lanes[run_starts], self.sort_groups),
                "lane": lanes[run_starts].view(np.int64),
                "is_final": lane_count[run_starts] == 1,
                "doc_id": shard.doc_ids()[text_idx[run_starts]],
                "row": rows[run_starts],
                "start": offsets[run_starts],
                "text": passages.to_arrow(),
            }
        )

    def compare(self, _: int, passages: pa.Table) -> pa.Table:
        """Sort each lane's passages from earliest to latest and find the duplicates within the lane."""
        passages = passages.sort_by(
            [(name, "ascending") for name in ("lane", "doc_id", "row", "start")]
        )
        bounds = lengths_to_offsets(find_runs(passages["lane"].to_numpy())[1])
        lane_sizes = np.diff(TextBatch.of(passages["text"]).offsets[bounds])
        batch_size = lane_sizes.sum() // -(-lane_sizes.sum() // SORT_BATCH_BYTES) + 1
        return pa.concat_tables(
            self._compare_lanes(
                passages[bounds[lane_slice.start] : bounds[lane_slice.stop]],
                lane_sizes[lane_slice],
            )
            for lane_slice in iter_bounded_slices(lane_sizes, batch_size)
        )

    def _compare_lanes(self, passages: pa.Table, lane_sizes: np.ndarray) -> pa.Table:
        texts = TextBatch.of(passages["text"])
        is_window = spans_to_mask(
            len(texts.data), texts.offsets[:-1], texts.offsets[1:] - self.window + 1
        )
        lanes = TextBatch(texts.data, lengths_to_offsets(lane_sizes))
        is_duplicate = _mark_duplicate_windows(
            lanes, build_suffix_arrays(lanes), is_window, self.window
        )
        is_pending = (
            is_window
            & ~is_duplicate
            & ~passages["is_final"].to_numpy().repeat(texts.lengths)
        )
        removed = self._spans(passages, texts, is_duplicate)
        pending = self._spans(passages, texts, is_pending, True)
        return pa.concat_tables([removed, pending])

    def _spans(
        self,
        passages: pa.Table,
        texts: TextBatch,
        window_mask: np.ndarray,
        with_text: bool = False,
    ) -> pa.Table:
        """Return the byte span covered by each run of marked windows, as `_PASS_RESULT_SCHEMA` rows."""
        continues_run = np.zeros(len(window_mask) + 1, bool)
        continues_run[1:-1] = window_mask[1:] & window_mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(window_mask > continues_run[:-1])
        lengths = np.flatnonzero(window_mask > continues_run[1:]) - starts + self.window
        passage_idx = texts.text_at(starts)
        return pa.table(
            {
                "doc_id": passages["doc_id"].take(passage_idx),
                "row": passages["row"].take(passage_idx),
                "start": passages["start"].to_numpy()[passage_idx]
                + starts
                - texts.offsets[passage_idx],
                "length": lengths,
                "text": (
                    texts.excerpts(starts, lengths).to_arrow()
                    if with_text
                    else pa.nulls(len(starts), pa.binary())
                ),
            }
        )

    def _origins(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the row number of each text's source document and the text's offset within it."""
        if self.number:
            return shard.rows["row"].to_numpy(), shard.rows["start"].to_numpy()
        return shard.row_numbers(), np.zeros(len(shard.rows), np.int64)

    def _anchored_runs(
        self, texts: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranges of window starts that share an anchor, and each anchor's key (bucket and 32-bit hash)."""
        uint64_view = sliding_uint64(texts.data)
        has_window = texts.lengths >= self.window
        range_starts = texts.offsets[:-1][has_window]
        range_ends = texts.offsets[1:][has_window] - self.window + 1
        minimizers = _minimizers(
            uint64_view, self.anchor, self.window - self.anchor + 1
        )
        is_start = np.ones(len(minimizers) + 1, bool)
        is_start[1:-1] = minimizers[1:] != minimizers[:-1]
        is_start[range_starts] = is_start[range_ends] = True
        bounds = np.flatnonzero(is_start)
        is_window = spans_to_mask(len(minimizers), range_starts, range_ends)[
            bounds[:-1]
        ]
        starts = bounds[:-1][is_window]
        ends = bounds[1:][is_window]

        positions = minimizers[starts].astype(np.int64)
        hashes = np.full(len(starts), self.number, np.uint64)
        for offset in range(0, self.anchor, 8):
            hashes += mask_low_bytes(
                uint64_view[offset:][positions], self.anchor - offset
            )
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> 29
        hashes = hash_tuples(hashes)
        return (
            starts,
            ends,
            assign_buckets(hashes, self.buckets).view(np.uint64) << 32
            | hashes & 0xFFFFFFFF,
        )


def _minimizers(uint64_view: np.ndarray, anchor_size: int, choices: int) -> np.ndarray:
    """For each position, return the leftmost of the next `choices` positions whose leading bytes have the smallest hash."""
    positions = np.zeros(len(uint64_view), np.uint32)
    for start in range(0, len(uint64_view), _CACHED_WINDOWS):
        min_keys = (
            mask_low_bytes(
                uint64_view[start : start + _CACHED_WINDOWS + choices - 1], anchor_size
            )
            * GOLDEN_GAMMA
            >> 32
            << 32
        )
        min_keys |= np.arange(start, start + len(min_keys), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        positions[start : start + len(min_keys)] = min_keys
    return positions


def _route_anchors(bucket: int, parcels: pa.Table) -> pa.Table:
    """Send the shards each recurring anchor's home block and the number of lanes to split its windows across."""
    anchors = _ANCHOR_FORMAT.unpack(parcels)
    order = np.sort(
        anchors.key.astype(np.uint64) << 32
        | np.arange(len(anchors.key), dtype=np.uint64)
    ).astype(np.uint32)
    run_starts, sender_counts = find_runs(anchors.key[order])
    totals = np.add.reduceat(anchors.count[order].astype(np.int64), run_starts).repeat(
        sender_counts
    )
    recurring_idx = order[totals > 1]
    home_idx = order[run_starts].repeat(sender_counts)[totals > 1]
    totals = totals[totals > 1]
    home = anchors.sender[home_idx] << 16 | anchors.stretch[home_idx]
    lane_bits = np.ceil(np.log2(np.maximum(totals / HOT_ANCHOR_THRESHOLD, 1)))
    return _ROUTE_FORMAT.pack(
        bucket,
        anchors.sender[recurring_idx],
        key=anchors.key[recurring_idx],
        home=home,
        lane_bits=lane_bits,
    )


def _mark_duplicate_windows(
    lanes: TextBatch, suffixes: np.ndarray, is_window: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the windows that equal an earlier window in the same lane."""
    is_window_suffix = is_window[suffixes]
    starts = suffixes[is_window_suffix]
    windows = np.ndarray(
        len(lanes.data) - window_size + 1,
        f"V{window_size}",
        np.ascontiguousarray(lanes.data),
        strides=(1,),
    )
    is_run_start = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _CACHED_WINDOWS):
        chunk = windows[starts[offset - 1 : offset + _CACHED_WINDOWS]].view(
            f"S{window_size}"
        )
        is_run_start[offset : offset + _CACHED_WINDOWS] = chunk[1:] != chunk[:-1]
    is_run_start[
        lengths_to_offsets(
            np.add.reduceat(is_window_suffix, lanes.offsets[:-1], dtype=np.int64)
        )[:-1]
    ] = True
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(starts, np.flatnonzero(is_run_start))] = False
    return is_duplicate


def _cut(shard: Shard, removed: pa.Table) -> Columns:
    texts = shard.texts()
    starts = (
        texts.offsets[shard.places_of(removed["row"].to_numpy())]
        + removed["start"].to_numpy()
    )
    starts, ends = merge_spans(
        starts, starts + removed["length"].to_numpy(), texts.offsets
    )
    spans, n_removed = build_span_lists(starts, ends, texts.offsets)
    return {
        "text": texts.without(
            *_expand_to_char_boundaries(texts, starts, ends)
        ).to_arrow(),
        "kept_bytes": texts.without(starts, ends).to_arrow(),
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed_spans": spans,
    }


def _expand_to_char_boundaries(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries. A character has at most three continuation bytes (10xxxxxx)."""
    is_continuation = np.append(texts.data >> 6 == 2, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return merge_spans(starts, ends, texts.offsets)
