"""Exact multiset overlap between candidate bags, without materialising candidate pairs.

Each bag (multiset) is encoded as a set of tokens (`Bags.as_sets`). Candidates are assigned to tiles of
bounded size. A tile's overlaps are computed as a matrix product, and only edges between labels are emitted.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.llm.arrays import factorize, lengths_to_segment_ids, find_runs
from pairsift.llm.parcels import KeyLookup, MessageFormat, deliver
from pairsift.llm.shards import Shard, ShardedTable, choose_group_count
from pairsift.llm.words import TextBatch
from pairsift.operators.skew import chunked_join

TOKEN_BYTES = 8
GROUP_BYTES = 8 * 2**20

_COLUMN_BATCH_SIZE = 4096
_MULTIPLE_LABELS = -1
_TOKEN_LABEL_FORMAT = MessageFormat(token=np.uint64, label=np.int64)
_SHARED_FLAG_FORMAT = MessageFormat(is_shared=np.bool_)


def verified_links(
    seats: DataFrame, bags: DataFrame, threshold: Fraction, tokens: int
) -> DataFrame:
    """Return edges (a, b) connecting the labels of bags that share a tile and meet the Jaccard threshold.

    `seats` holds the tile assignments (tile, bag, label), and `tokens` is the total token count across
    those rows. `bags` has columns (bag, tokens).
    """
    num_groups = choose_group_count(seats, tokens * TOKEN_BYTES, GROUP_BYTES)
    tiled_bags = chunked_join(seats.select("tile", "bag", "label"), bags, "bag")

    def find_edges(_: int, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        token_sets = TextBatch.of(rows["tokens"])
        labels = rows["label"].to_numpy()
        tokens = token_sets.data.view(np.uint64)
        offsets = token_sets.offsets // TOKEN_BYTES
        roots = labels.copy()
        for start, count in zip(*find_runs(rows["tile"].to_numpy())):
            bounds = offsets[start : start + count + 1]
            tile = slice(start, start + count)
            roots[tile] = _propagate_min_labels(
                labels[tile],
                _similarity_mask(
                    tokens[bounds[0] : bounds[-1]], np.diff(bounds), threshold
                ),
            )
        return pa.table({"a": roots[roots != labels], "b": labels[roots != labels]})

    return deliver(
        tiled_bags.withColumn("target", F.pmod("tile", F.lit(num_groups))),
        find_edges,
        "a BIGINT, b BIGINT",
    )


def find_linkable_bags(labelled_bags: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `bag` of each row (bag, label, tokens) that could match a bag with a different label.

    A bag qualifies only if at least a `threshold` fraction of its tokens also occurs under other labels.
    This linear-time filter prunes pages that share only boilerplate, as well as heavily edited copies.
    """
    shards = ShardedTable.of_bytes(
        labelled_bags.withColumnRenamed("tokens", "text"), GROUP_BYTES
    )
    num_buckets = shards.groups(GROUP_BYTES)

    def emit_token_labels(shard: Shard) -> pa.Table:
        token_sets = shard.texts()
        lookup = KeyLookup(token_sets.data.view(np.uint64), num_buckets)
        labels = _unique_label_per_code(
            lookup.codes,
            shard.rows["label"].to_numpy().repeat(token_sets.lengths // TOKEN_BYTES),
        )
        return _TOKEN_LABEL_FORMAT.pack(
            shard.number, lookup.targets, token=lookup.keys, label=labels
        )

    def flag_shared_tokens(bucket: int, messages: pa.Table) -> pa.Table:
        records = _TOKEN_LABEL_FORMAT.unpack(messages)
        _, codes = factorize(records.token)
        return _SHARED_FLAG_FORMAT.pack(
            bucket,
            records.sender,
            is_shared=_unique_label_per_code(codes, records.label)[codes]
            == _MULTIPLE_LABELS,
        )

    def filter_linkable(shard: Shard, messages: pa.Table) -> pa.Table:
        token_sets = shard.texts()
        is_shared = KeyLookup(token_sets.data.view(np.uint64), num_buckets).per_value(
            _SHARED_FLAG_FORMAT.unpack(messages).is_shared
        )
        sizes = token_sets.lengths // TOKEN_BYTES
        shared_counts = np.bincount(
            lengths_to_segment_ids(sizes)[is_shared], minlength=len(sizes)
        )
        is_linkable = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        return pa.table({"bag": shard.rows["bag"].filter(is_linkable)})

    return shards.map_with(
        deliver(
            shards.map(emit_token_labels, _TOKEN_LABEL_FORMAT.schema),
            flag_shared_tokens,
            _SHARED_FLAG_FORMAT.schema,
        ),
        filter_linkable,
        "bag BIGINT",
    )


def _similarity_mask(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking which pairs of the concatenated token sets meet the Jaccard threshold."""
    _, codes = factorize(tokens)
    is_shared_code = np.bincount(codes) > 1
    is_shared_token = is_shared_code[codes]
    rows = lengths_to_segment_ids(sizes)[is_shared_token]
    columns = (is_shared_code.cumsum() - 1)[codes[is_shared_token]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = is_shared_code.sum()
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def _propagate_min_labels(labels: np.ndarray, is_similar: np.ndarray) -> np.ndarray:
    """Return the minimum label in each row's connected component, linking rows that are similar or share a label."""
    is_linked = is_similar | (labels[:, None] == labels)
    while True:
        min_labels = np.where(is_linked, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels


def _unique_label_per_code(codes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the label shared by all occurrences of each code, or `_MULTIPLE_LABELS` if they differ."""
    label_by_code = np.empty(codes.max(initial=-1) + 1, np.int64)
    label_by_code[codes] = labels
    label_by_code[codes[label_by_code[codes] != labels]] = _MULTIPLE_LABELS
    return label_by_code
