"""Exact distances for many pairs over a few long texts, without copying both texts for every pair.

A cluster of m near-duplicates has about m * m / 2 candidate pairs. Each side's texts are therefore grouped
into blocks of bounded size, so that texts with the same candidates tend to share a block. The pairs between
two blocks form a tile, which fetches each of its texts and counts its q-grams only once.

Block assignment only determines where a distance is computed. Every pair belongs to exactly one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.gram_tokens import intersection_sizes_by_index
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.session import choose_task_count
from pairsift.sources.scratch import materialize

# Tiling takes several passes over the pairs, so it only pays off when texts are long and shared by many pairs.
MIN_GRAMS_PER_PAIR = 1024
MIN_PAIRS_PER_TEXT = 8
# A text's weight is the q-gram count of its largest pair. Small tiles share a batch.
BLOCK_WEIGHT = 2**19
BATCH_WEIGHT = 2**20
MAX_BATCHES_PER_TASK = 32

_OVERLAP_SCHEMA = "x_handle BIGINT, y_handle BIGINT, x_digest BINARY, y_digest BINARY, common INT, union_size INT"


def should_tile(pairs: ProfiledTable) -> bool:
    """Return whether the candidates (x_handle, y_handle, grams) involve long texts that each occur in many pairs."""
    pair_count = pairs.measured["rows"]
    if pairs.measured["grams"] <= pair_count * MIN_GRAMS_PER_PAIR:
        return False
    (text_count,) = pairs.rows.select(
        F.approx_count_distinct("x_handle") + F.approx_count_distinct("y_handle")
    ).first()
    return pair_count >= text_count * MIN_PAIRS_PER_TEXT


def distances_in_tiles(
    pairs: ProfiledTable, x_texts: DataFrame, y_texts: DataFrame, q: int
) -> DataFrame:
    """Return (x_handle, y_handle, x_digest, y_digest, common, union_size, distance) for all candidate pairs.

    Each side has (handle, digest, text) rows with at least one q-gram. Texts that share a handle each produce a row.
    """
    tiled_pairs = assign_tiles(pairs)
    members = ProfiledTable.of(
        tile_members(tiled_pairs),
        ["side", "handle"],
        weight=F.zeroifnull(F.sum("weight")),
    )
    num_batches = max(1, math.ceil(members.measured["weight"] / BATCH_WEIGHT))
    num_tasks = choose_task_count(
        tiled_pairs.sparkSession, num_batches, 1, MAX_BATCHES_PER_TASK
    )

    texts = union_all(
        df.withColumn("side", F.lit(side))
        for side, df in (("x", x_texts), ("y", y_texts))
    )
    batch_id = F.pmod("tile", F.lit(num_batches)).alias("batch")
    batch_texts = members.join(texts, ["side", "handle"]).select(
        batch_id, "side", "handle", "digest", "text"
    )
    batch_texts = batch_texts.withColumn("text", F.make_valid_utf8("text")).repartition(
        num_tasks, "batch"
    )
    batch_pairs = tiled_pairs.select(batch_id, "x_handle", "y_handle").toDF(
        "of_batch", "x_handle", "y_handle"
    )
    cogrouped = (
        batch_pairs.repartition(num_tasks, "of_batch")
        .groupBy("of_batch")
        .cogroup(batch_texts.groupBy("batch"))
    )
    overlaps = cogrouped.applyInArrow(_make_overlap_function(q), _OVERLAP_SCHEMA)
    return overlaps.withColumn(
        "distance", F.expr("try_divide(union_size - common, union_size)")
    )


def assign_tiles(pairs: ProfiledTable) -> DataFrame:
    """Assign each candidate pair a `tile`. X texts are clustered by their max y_handle, y texts by their min x_handle."""
    tiled_pairs = pairs.rows
    for side, cluster_key in ("x", F.max("y_handle")), ("y", F.min("x_handle")):
        handle_col = f"{side}_handle"
        weight = F.greatest(F.max("grams"), F.lit(MIN_GRAMS_PER_PAIR))
        texts = ProfiledTable.of(
            pairs.rows.groupBy(handle_col).agg(
                cluster_key.alias("family"), weight.alias("weight")
            ),
            "family",
        )
        block_counts = texts.rows.groupBy("family").agg(
            F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks")
        )
        block_id = F.xxhash64("family", F.pmod(handle_col, "blocks")).alias(
            f"{side}_block"
        )
        tiled_pairs = chunked_join(
            tiled_pairs,
            texts.join(block_counts, "family").select(handle_col, block_id),
            handle_col,
            like=pairs,
        )
    return materialize(
        tiled_pairs.select(
            "x_handle",
            "y_handle",
            "grams",
            F.xxhash64("x_block", "y_block").alias("tile"),
        )
    )


def tile_members(tiled_pairs: DataFrame) -> DataFrame:
    """Return one (tile, side, handle, weight) row for each text that a tile needs to fetch."""
    endpoints = tiled_pairs.selectExpr(
        "tile", "grams", "stack(2, 'x', x_handle, 'y', y_handle) AS (side, handle)"
    )
    return endpoints.groupBy("tile", "side", "handle").agg(
        F.max("grams").alias("weight")
    )


def _make_overlap_function(q: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compute_overlaps(pairs: pa.Table, batch_texts: pa.Table) -> pa.Table:
        texts = batch_texts.group_by(
            ["side", "handle", "digest", "text"], use_threads=False
        ).aggregate([])
        indexed = texts.drop_columns("text").append_column(
            "place", pa.array(np.arange(len(texts)))
        )
        for side in "xy":
            side_rows = indexed.filter(pc.equal(indexed["side"], side)).drop_columns(
                "side"
            )
            side_rows = side_rows.rename_columns(
                [f"{side}_{name}" for name in side_rows.column_names]
            )
            pairs = pairs.join(
                side_rows, f"{side}_handle", join_type="inner", use_threads=False
            )
        x_indices = pairs["x_place"].to_numpy()
        y_indices = pairs["y_place"].to_numpy()
        sizes = np.maximum(pc.utf8_length(texts["text"]).to_numpy() - (q - 1), 0)
        overlaps = intersection_sizes_by_index(
            texts["text"].to_pylist(), x_indices, y_indices, q
        )
        id_cols = {
            name: pairs[name]
            for name in ("x_handle", "y_handle", "x_digest", "y_digest")
        }
        return pa.table(
            {
                **id_cols,
                "common": overlaps,
                "union_size": (sizes[x_indices] - overlaps + sizes[y_indices]).astype(
                    np.int32
                ),
            }
        )

    return compute_overlaps
