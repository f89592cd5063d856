"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The forest is fitted on a bounded sample, and every vector is assigned to one leaf per tree. A query
probes leaves in priority order until their total size reaches its search budget. Queries and vectors
are then cogrouped by cell, a subtree of up to 64 leaves, where the candidates are reranked exactly.
Large cells are split into tiles along both the query and the vector side.

The sample size limits the depth of the forest. If the leaves are oversized, each tile fits a subtree
per leaf on its own rows, and queries continue best-first through that subtree, up to a second budget.

Budgets are tuned empirically: they are the smallest values at which a sample of trial queries reaches
the target recall. They are small for clustered data and large for unstructured data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsift.functions.columns import is_in_integers
from pairsift.llm.arrays import (
    assign_buckets,
    hash_tuples,
    lengths_to_segment_ids,
    find_runs,
)
from pairsift.llm.batches import binary_column_to_matrix, matrix_to_binary_column
from pairsift.llm.parcels import MessageFormat, deliver
from pairsift.llm.projection_forest import ProjectionForest
from pairsift.llm.reranking import Vectors, rerank, top_k
from pairsift.llm.shards import choose_group_count
from pairsift.session import repartition_to_all_cores
from pairsift.sources.scratch import materialize, materialize_with_metrics
from pairsift.sources.tables import create_small_df

RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"

_CELL_BITS = 6
# Leaves are split further if their mean size exceeds the target leaf size by this factor.
_OVERSIZE_FACTOR = 4
_QUERY_BATCH_SIZE = 512
_MERGE_GROUP_BYTES = 8 * 2**20
_MATCH_BYTES = 24
_MATCH_FORMAT = MessageFormat(query_id=np.int64, vec_id=np.int64, score=np.float64)


@dataclass(frozen=True)
class ForestSearchConfig:
    """Parameters for building and searching the forest.

    The trees are fitted on at most `sample_rows` vectors, and the search budget is tuned to reach `recall`
    on a sample of at most `trial_queries` queries. A tile has about `tile_rows` vectors and as many queries.
    """

    trees: int = 12
    leaf_size: int = 64
    recall: float = 0.96
    sample_rows: int = 32_768
    trial_queries: int = 256
    tile_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.trees,
            self.leaf_size,
            self.sample_rows,
            self.trial_queries,
            self.tile_rows,
        )
        if not 0 < self.recall <= 1 or min(counts) < 1:
            raise ValueError(
                f"the recall must be in (0, 1] and all counts positive: {self}"
            )


DEFAULT_SEARCH_CONFIG = ForestSearchConfig()


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: ForestSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top k vectors by inner product.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own
    id, and matches all candidates if there are at most k. Scores are exact, and ties go to the smaller id.

    Rows are dropped if their id is null, or if their vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension in `vectors`. Valid rows are deduplicated by id,
    keeping the lexicographically greatest vector. The result is empty if there are no valid rows.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    vectors = materialize(_clean_vectors(vectors))
    modal_width_row = (
        vectors.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if modal_width_row is None:
        return create_small_df(vectors.sparkSession, [], RESULT_SCHEMA)
    has_width = F.size("embedding") == modal_width_row.width
    queries = materialize(_clean_vectors(queries).filter(has_width))
    is_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (queries, vectors)
    )
    layout = _VectorLayout(
        modal_width_row.width, np.float32 if is_float32 else np.float64, k
    )

    candidates, metrics = materialize_with_metrics(
        _cap_duplicate_vectors(vectors.filter(has_width), k), radius=F.max("length")
    )
    forest = _fit_forest(candidates, metrics["rows"], metrics["radius"], layout, config)
    index = materialize(_with_leaves(candidates, forest, layout))
    leaf_sizes = _count_occurrences(
        index.select(F.explode("leaves")), forest.splits.size
    )
    trial_queries = _sample_vectors(queries, config.trial_queries, layout, config)
    ground_truth = _exact_neighbours(trial_queries, index, layout)
    cell_bits = min(
        _CELL_BITS,
        forest.depth,
        max(1, int(config.tile_rows / leaf_sizes.mean())).bit_length() - 1,
    )
    tiled_index = _TiledIndex(index, forest, cell_bits, layout, config)

    # With oversized leaves, split the allowed recall loss between the two budgets and probe every tree.
    has_oversized_leaves = leaf_sizes.mean() > _OVERSIZE_FACTOR * config.leaf_size
    tuning_config = (
        replace(config, recall=math.sqrt(config.recall))
        if has_oversized_leaves
        else config
    )
    min_budget = config.trees * max(
        k + 1, int(leaf_sizes.mean()) * has_oversized_leaves
    )
    budget = _tune_search_budget(
        trial_queries,
        ground_truth,
        index,
        forest,
        leaf_sizes,
        min_budget,
        tuning_config,
    )
    probes = materialize(
        _probes(queries, forest, leaf_sizes, budget, cell_bits, layout)
    )
    if not has_oversized_leaves:
        return tiled_index.search_with(probes, None)
    return tiled_index.search_with(
        probes,
        _leaf_budget(
            tiled_index,
            probes.filter(is_in_integers("vec_id", trial_queries.ids.tolist())),
            ground_truth,
        ),
    )


@dataclass(frozen=True)
class _VectorLayout:
    """The dimension and dtype used to serialise vectors between tasks, and the number of neighbours to return."""

    width: int
    kind: type
    k: int

    def from_arrays(self, rows: pa.RecordBatch | pa.Table) -> Vectors:
        values = pc.list_flatten(rows["embedding"]).cast(pa.float64()).to_numpy()
        return Vectors(rows["vec_id"].to_numpy(), values.reshape(len(rows), self.width))

    def pack(self, vectors: Vectors) -> dict[str, np.ndarray | pa.Array]:
        return {
            "vec_id": vectors.ids,
            "vector": matrix_to_binary_column(vectors.values.astype(self.kind)),
        }

    def unpack(self, rows: pa.RecordBatch | pa.Table) -> Vectors:
        values = binary_column_to_matrix(rows["vector"], self.kind, self.width)
        return Vectors(rows["vec_id"].to_numpy(), values.astype(np.float64))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    ).alias("length")
    with_norm = vectors.select(F.col("vec_id").cast("bigint"), "embedding", norm)
    valid_df = with_norm.filter(
        "vec_id IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max(F.struct("embedding", "length")).alias("one"))
        .select("vec_id", "one.*")
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector; the rest lose every tie. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _sample_vectors(
    vectors: DataFrame, rows: int, layout: _VectorLayout, config: ForestSearchConfig
) -> Vectors:
    ids = (
        vectors.select("vec_id")
        .orderBy(F.xxhash64("vec_id", F.lit(config.seed)))
        .limit(rows)
    )
    return layout.from_arrays(
        vectors.join(F.broadcast(ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _fit_forest(
    candidates: DataFrame,
    rows: int,
    radius: float,
    layout: _VectorLayout,
    config: ForestSearchConfig,
) -> ProjectionForest:
    sample = _sample_vectors(candidates, config.sample_rows, layout, config).values
    max_leaves = max(1, min(rows // config.leaf_size, len(sample) // 2))
    return ProjectionForest.fit(
        sample, radius, config.trees, max_leaves.bit_length() - 1, config.seed
    )


def _with_leaves(
    candidates: DataFrame, forest: ProjectionForest, layout: _VectorLayout
) -> DataFrame:
    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in map(layout.from_arrays, batches):
            leaves = pa.FixedSizeListArray.from_arrays(
                forest.leaves(vectors.values).ravel(), len(forest.splits)
            )
            yield pa.record_batch(
                {**layout.pack(vectors), "leaves": leaves.cast(pa.list_(pa.int64()))}
            )

    return candidates.mapInArrow(
        assign_leaves, "vec_id BIGINT, vector BINARY, leaves ARRAY<BIGINT>"
    )


def _count_occurrences(df: DataFrame, num_bins: int) -> np.ndarray:
    """Count the occurrences of each integer in [0, `num_bins`) in a single-column DataFrame."""
    value_counts = df.toDF("number").groupBy("number").count().toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[value_counts["number"].to_numpy()] = value_counts["count"].to_numpy()
    return counts


def _exact_neighbours(
    trial_queries: Vectors, index: DataFrame, layout: _VectorLayout
) -> DataFrame:
    """Return the exact neighbours (query_id, vec_id) of the trial queries, using one brute-force scan."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in map(layout.unpack, batches):
            all_indices = np.arange(len(trial_queries.ids)), np.arange(len(vectors.ids))
            yield from _pack_matches(
                rerank(trial_queries, vectors, [all_indices], layout.k),
                len(trial_queries.ids),
            ).to_batches()

    return materialize(
        _merge_top_k(index.mapInArrow(scan, _MATCH_FORMAT.schema), layout.k)
    ).select("query_id", "vec_id")


def _tune_search_budget(
    trial_queries: Vectors,
    ground_truth: DataFrame,
    index: DataFrame,
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    min_budget: int,
    config: ForestSearchConfig,
) -> int:
    """Return how many vectors, counted once per tree, each trial query must visit to reach the target recall."""
    neighbours = (
        index.select("vec_id", "leaves")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    neighbour_leaves = (
        pc.list_flatten(neighbours["leaves"]).to_numpy().reshape(-1, config.trees)
    )
    query_ids = neighbours["query_id"].to_numpy()

    budget = min_budget
    traversals = list(forest.walks(trial_queries.values))
    visited = [[] for _ in traversals]
    budget_used = [0] * len(traversals)
    sizes = leaf_sizes.tolist()
    while True:
        hits = 0
        for i, traversal in enumerate(traversals):
            leaves = _take_leaves_within_budget(
                traversal, sizes, budget - budget_used[i]
            )
            visited[i] += leaves
            budget_used[i] += sum(sizes[leaf] for leaf in leaves)
            hits += (
                np.isin(neighbour_leaves[query_ids == trial_queries.ids[i]], visited[i])
                .any(axis=1)
                .sum()
            )
        if hits >= config.recall * len(neighbour_leaves):
            return budget
        budget = math.ceil(budget * 1.2)


def _leaf_budget(
    tiled_index: _TiledIndex, trial_probes: DataFrame, ground_truth: DataFrame
) -> int | None:
    """Return how many vectors per oversized leaf the trial queries must visit to reach the target recall; None for all."""
    budget = max(tiled_index.search.leaf_size, tiled_index.layout.k + 1)
    required_hits = tiled_index.search.recall * ground_truth.count()
    while budget < tiled_index.search.tile_rows:
        if (
            tiled_index.search_with(trial_probes, budget)
            .join(ground_truth, ground_truth.columns, "left_semi")
            .count()
            >= required_hits
        ):
            return budget
        budget *= 2
    return None


def _take_leaves_within_budget(
    traversal: Iterator[int], leaf_sizes: list[int], budget: int
) -> list[int]:
    """Consume leaves from a traversal, up to and including the one that exhausts the budget."""
    leaves = []
    while budget > 0 and (leaf := next(traversal, None)) is not None:
        leaves.append(leaf)
        budget -= leaf_sizes[leaf]
    return leaves


def _probes(
    queries: DataFrame,
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    budget: int,
    cell_bits: int,
    layout: _VectorLayout,
) -> DataFrame:
    """Return each query with the `cells` it probes. A cell's `mask` is a bitmask of the leaves probed in it."""

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = leaf_sizes.tolist()
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = layout.from_arrays(
                    batch[start : start + _QUERY_BATCH_SIZE]
                )
                leaves_per_query = [
                    sorted(_take_leaves_within_budget(traversal, sizes, budget))
                    for traversal in forest.walks(query_batch.values)
                ]
                leaves, query_indices = np.concatenate(
                    leaves_per_query
                ), lengths_to_segment_ids(
                    np.array([len(leaves) for leaves in leaves_per_query])
                )
                run_starts, _ = find_runs(query_indices, leaves >> cell_bits)
                masks = np.bitwise_or.reduceat(
                    1 << leaves % (1 << cell_bits), run_starts
                )
                cells = pa.StructArray.from_arrays(
                    [leaves[run_starts] >> cell_bits, masks], ["cell", "mask"]
                )
                offsets = np.searchsorted(
                    query_indices[run_starts], np.arange(len(leaves_per_query) + 1)
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        **layout.pack(query_batch),
                        "cells": pa.ListArray.from_arrays(offsets, cells),
                    }
                )

    schema = (
        "vec_id BIGINT, vector BINARY, cells ARRAY<STRUCT<cell: BIGINT, mask: BIGINT>>"
    )
    return repartition_to_all_cores(queries).mapInArrow(plan_probes, schema)


@dataclass(frozen=True)
class _TiledIndex:
    """A vector index that is cogrouped with queries by cell, where a cell spans `2 ** cell_bits` leaves."""

    index: DataFrame
    forest: ProjectionForest
    cell_bits: int
    layout: _VectorLayout
    search: ForestSearchConfig

    def search_with(self, probes: DataFrame, leaf_budget: int | None) -> DataFrame:
        """Return `RESULT_SCHEMA` rows for the probes, visiting about `leaf_budget` vectors per leaf and tile (all if None)."""
        cell_bits = self.cell_bits
        layout = self.layout
        config = self.search
        radius = self.forest.radius
        tiled_queries, tiled_vectors, num_query_rows = self._tiled(probes)
        num_groups = choose_group_count(
            self.index, num_query_rows * layout.k * _MATCH_BYTES, _MERGE_GROUP_BYTES
        )

        def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
            queries = layout.unpack(query_rows)
            vectors = layout.unpack(vector_rows)
            masks = query_rows["mask"].to_numpy()
            leaves = vector_rows["leaf"].to_numpy()

            def iter_candidate_blocks(
                leaf: int,
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
                query_indices = np.flatnonzero(masks >> leaf % (1 << cell_bits) & 1)
                vector_indices = np.flatnonzero(leaves == leaf)
                if (
                    leaf_budget is None
                    or len(vector_indices) <= leaf_budget
                    or not len(query_indices)
                ):
                    return iter([(query_indices, vector_indices)])
                depth = (len(vector_indices) // config.leaf_size).bit_length() - 1
                subtree = ProjectionForest.fit(
                    vectors.values[vector_indices],
                    radius,
                    1,
                    depth,
                    config.seed + 1 + leaf,
                )
                subtree_blocks = _iter_leaf_candidates(
                    subtree,
                    queries.values[query_indices],
                    vectors.values[vector_indices],
                    leaf_budget,
                )
                return (
                    (query_indices[query_subset], vector_indices[vector_subset])
                    for query_subset, vector_subset in subtree_blocks
                )

            candidate_blocks = chain.from_iterable(
                map(iter_candidate_blocks, np.unique(leaves).tolist())
            )
            return _pack_matches(
                rerank(queries, vectors, candidate_blocks, layout.k), num_groups
            )

        tile_keys = ["cell", "block", "part"]
        tiles = tiled_queries.groupBy(tile_keys).cogroup(
            tiled_vectors.groupBy(tile_keys)
        )
        return _merge_top_k(
            tiles.applyInArrow(search_tile, _MATCH_FORMAT.schema), layout.k
        )

    def _tiled(self, probes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the queries and vectors replicated to their (cell, block, part) tiles, and the resulting query row count."""
        query_df = probes.selectExpr("vec_id", "vector", "inline(cells)")
        vector_df = self.index.selectExpr("vec_id", "vector", "explode(leaves) AS leaf")
        vector_df = vector_df.withColumn("cell", F.shiftright("leaf", self.cell_bits))
        num_cells = self.forest.splits.size >> self.cell_bits
        tile_rows = self.search.tile_rows
        query_counts, vector_counts = (
            _count_occurrences(df.select("cell"), num_cells)
            for df in (query_df, vector_df)
        )
        cell_splits = np.column_stack(
            [
                np.arange(num_cells),
                -(-query_counts // tile_rows),
                -(-vector_counts // tile_rows),
            ]
        )
        active_cells = cell_splits[cell_splits[:, 1:].all(axis=1)].tolist()
        # Safe to broadcast: there are no more cells than leaves, and the sample size bounds the leaf count.
        grid = F.broadcast(
            create_small_df(
                probes.sparkSession, active_cells, "cell BIGINT, blocks INT, parts INT"
            )
        )
        query_df = query_df.join(grid, "cell").selectExpr(
            *query_df.columns,
            "pmod(hash(vec_id), blocks) AS block",
            "explode(sequence(0, parts - 1)) AS part",
        )
        vector_df = vector_df.join(grid, "cell").selectExpr(
            *vector_df.columns,
            "explode(sequence(0, blocks - 1)) AS block",
            "pmod(hash(vec_id), parts) AS part",
        )
        return query_df, vector_df, int(query_counts @ cell_splits[:, 2])


def _iter_leaf_candidates(
    subtree: ProjectionForest, queries: np.ndarray, vectors: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, vector indices) for each leaf of a single tree that queries reach within the budget."""
    leaf_ids = subtree.leaves(vectors).ravel()
    sizes = np.bincount(leaf_ids, minlength=subtree.splits.size).tolist()
    queries_by_leaf = defaultdict(list)
    for query_index, traversal in enumerate(subtree.walks(queries)):
        for leaf in _take_leaves_within_budget(traversal, sizes, budget):
            queries_by_leaf[leaf].append(query_index)
    vectors_by_leaf = np.split(np.argsort(leaf_ids, kind="stable"), np.cumsum(sizes))
    return (
        (np.array(query_indices), vectors_by_leaf[leaf])
        for leaf, query_indices in queries_by_leaf.items()
    )


def _pack_matches(
    matches: tuple[np.ndarray, np.ndarray, np.ndarray], num_groups: int
) -> pa.Table:
    query_id, vec_id, score = matches
    return _MATCH_FORMAT.pack(
        0,
        assign_buckets(hash_tuples(query_id), num_groups),
        query_id=query_id,
        vec_id=vec_id,
        score=score,
    )


def _merge_top_k(messages: DataFrame, k: int) -> DataFrame:
    def merge(_: int, rows: pa.Table) -> pa.Table:
        matches = _MATCH_FORMAT.unpack(rows)
        top_indices, rank = top_k(matches.query_id, matches.vec_id, matches.score, k)
        ranked = {
            "query_id": matches.query_id[top_indices],
            "rank": rank.astype(np.int32),
        }
        return pa.table(
            {
                **ranked,
                "vec_id": matches.vec_id[top_indices],
                "score": matches.score[top_indices],
            }
        )

    return deliver(messages, merge, RESULT_SCHEMA)
