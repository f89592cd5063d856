"""Top-k reranking of candidates by inner product, with ties broken by id."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from pairsift.llm.arrays import concat_ranges, find_runs

# Matmul rounding error varies by position, but stays far below this fraction of the product of the two norms.
_ROUNDING_TOLERANCE = 1e-11
_VECTOR_BATCH_SIZE = 256
_MAX_BUFFERED_PAIRS = 2**20


class Vectors(NamedTuple):
    """Unique ids and their double-precision vectors."""

    ids: np.ndarray
    values: np.ndarray


def rerank(
    queries: Vectors,
    vectors: Vectors,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query_id, vec_id, score) arrays of each query's top k candidates, excluding its own id.

    Each candidate group is (query indices, candidate indices); no query-candidate pair may occur twice.
    Matrix multiplication builds a shortlist, which is rescored one dimension at a time so equal vectors tie exactly.
    """
    top_scores = np.full((len(queries.ids), k), -np.inf)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries.values, axis=1)
        * np.linalg.norm(vectors.values, axis=1).max(initial=0)
    )
    shortlist, num_buffered = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    ], 0

    def rescore_shortlist() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*shortlist))
        above_cutoff = approx_scores > top_scores[query_idx, 0] - tolerance[query_idx]
        query_idx = query_idx[above_cutoff]
        vector_idx = vector_idx[above_cutoff]
        scores = np.zeros(len(query_idx))
        for query_components, vector_components in zip(
            queries.values.T.copy(), vectors.values.T.copy()
        ):
            scores += query_components[query_idx] * vector_components[vector_idx]
        top_idx, _ = top_k(query_idx, vectors.ids[vector_idx], scores, k)
        return query_idx[top_idx], vector_idx[top_idx], scores[top_idx]

    for group_queries, candidates in candidate_groups:
        for start in range(
            0, len(candidates) if len(group_queries) else 0, _VECTOR_BATCH_SIZE
        ):
            candidate_batch = candidates[start : start + _VECTOR_BATCH_SIZE]
            scores = queries.values[group_queries] @ vectors.values[candidate_batch].T
            scores[queries.ids[group_queries, None] == vectors.ids[candidate_batch]] = (
                -np.inf
            )
            top_scores[group_queries] = np.partition(
                np.hstack([top_scores[group_queries], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                scores
                > (top_scores[group_queries, 0] - tolerance[group_queries])[:, None]
            )
            shortlist.append(
                (group_queries[row], candidate_batch[column], scores[row, column])
            )
            num_buffered += len(row)
            if num_buffered > _MAX_BUFFERED_PAIRS:
                shortlist, num_buffered = [rescore_shortlist()], 0
    query_idx, vector_idx, scores = rescore_shortlist()
    return queries.ids[query_idx], vectors.ids[vector_idx], scores


def top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top k distinct ids, by descending score, and their 1-based ranks."""
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[find_runs(query_ids[order], vec_ids[order])[0]]
    rank = concat_ranges(1, find_runs(query_ids[order])[1])
    return order[rank <= k], rank[rank <= k]
