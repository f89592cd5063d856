"""Similarity joins: find all pairs of texts within a q-gram distance without a cross join.

1. Texts are deduplicated, so the cost of a text does not depend on how often it occurs.
2. Signatures are computed for each text (see `signatures`), and the two sides are equi-joined on them.
   At this stage a text is represented only by a 64-bit hash, its handle. Signatures shared by many
   texts are processed in additional `rounds`.
3. Accidental collisions are pruned using sizes, sketches and the number of shared signatures.
4. The remaining candidates are joined to their texts and verified by exact distance. Long texts with
   many candidates each are instead fetched once per tile of pairs (see `pair_tiles`).

Optional `block` columns are blocking keys: they must be equal and non-null in both rows of a pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import union_all
from pairsift.operators.distance import (
    DEFAULT_SIMILARITY_CONFIG,
    Nearness,
    with_distance_in_batches,
)
from pairsift.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from pairsift.operators.keys import keep_first
from pairsift.operators.pair_tiles import (
    MIN_GRAMS_PER_PAIR,
    distances_in_tiles,
    should_tile,
)
from pairsift.operators.rounds import JoinRound, join_rounds
from pairsift.operators.signatures import (
    CombinationScheme,
    PrefixScheme,
    SignatureScheme,
)
from pairsift.operators.sized_filter import SizedFilter
from pairsift.operators.skew import ProfiledTable, chunked_join, many_to_many_join
from pairsift.operators.text_index import TextIndex, text_handle, build_side_indexes
from pairsift.session import is_auto_broadcast, choose_task_count
from pairsift.sources.scratch import materialize, new_scratch_path

LEAST_GRAMS_PER_TASK = 200_000
MAX_GRAMS_PER_TASK = 16_000_000
LEAST_GRAMS_TILED_APART = 32_000_000
# A side is considered for a broadcast or Bloom filter if it is small and several times smaller than the other.
SMALL_INPUT_CHARACTERS = 64_000_000
SIZE_IMBALANCE_RATIO = 5
SIGNATURE_BYTES = 56
HANDLE_COLUMNS = ("x_handle", "y_handle")

_IS_LONG = f"grams > {MIN_GRAMS_PER_PAIR}"


def similarity_join(
    left: DataFrame,
    left_text_col: str,
    right: DataFrame,
    right_text_col: str,
    config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    *,
    block: Sequence[str] = (),
    scheme: SignatureScheme | None = None,
) -> DataFrame:
    """Pair each distinct left text x with each similar distinct right text y, including those at distance 0.

    Returns (*block, x, y, common, union_size, distance). Null texts and texts shorter than one q-gram
    never match. All matching pairs are found unless `scheme` is a `MinHashScheme`.
    """
    combined_df = union_all(
        df.select(*block, F.col(text).alias("text"), F.lit(is_left).alias("is_left"))
        for df, text, is_left in (
            (left, left_text_col, True),
            (right, right_text_col, False),
        )
    )
    return near_pairs(
        *build_side_indexes(
            combined_df, "text", "is_left", config, block=block, scheme=scheme
        )
    )


def similarity_self_join(
    df: DataFrame,
    text: str,
    config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    *,
    block: Sequence[str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Self-join version of `similarity_join`: return each pair of distinct similar texts once, in either order.

    `aggregations` are named aggregates over each text's rows; `first=F.min("id")` adds `x_first` and `y_first`.
    """
    return near_pairs(TextIndex.fitted(df, text, config, block, **aggregations))


def near_pairs(left: TextIndex, right: TextIndex | None = None) -> DataFrame:
    """Return the similar pairs between two indexes, or within one, in the schema of `similarity_join`.

    A few long texts among many short ones can account for most of the q-grams. In that case their
    pairs are verified separately, in tiles.
    """
    right = right or left
    pairs = candidate_handles(left, right)
    if should_tile(pairs):
        return _verify_in_tiles(pairs, left, right)
    tiled_dfs = []
    if pairs.measured["long_grams"] > LEAST_GRAMS_TILED_APART:
        long_pairs = _materialize_candidates(pairs.rows.filter(_IS_LONG))
        if should_tile(long_pairs):
            tiled_dfs.append(_verify_in_tiles(long_pairs, left, right))
            pairs = _materialize_candidates(pairs.rows.filter(f"NOT {_IS_LONG}"))
    return union_all(
        [
            verify_candidates(
                with_texts(pairs, left, right), pairs, left.scheme.nearness
            ),
            *tiled_dfs,
        ]
    )


def candidate_pairs(left: TextIndex, right: TextIndex | None = None) -> DataFrame:
    """Return the distinct pairs (*HANDLE_COLUMNS, *block, x, y) that pass signature filtering."""
    return with_texts(candidate_handles(left, right or left), left, right or left)


def candidate_handles(left: TextIndex, right: TextIndex) -> ProfiledTable:
    """Return the `HANDLE_COLUMNS` of the candidate pairs, with their total verification cost in `grams`."""
    if left.scheme != right.scheme or left.block_types != right.block_types:
        raise ValueError(
            "both sides of a similarity join need the same scheme and block columns"
        )
    max_diff = left.scheme.nearness.allowed_differences("x_size", "y_size")
    diff_lower_bound = "greatest(abs(x_size - y_size), bit_count(x_sketch ^ y_sketch))"
    filtered_df = signature_collisions(left, right).filter(
        f"(x_home OR y_home) AND {diff_lower_bound} <= {max_diff}"
    )
    pair_stats_df = filtered_df.groupBy(*HANDLE_COLUMNS).agg(
        F.expr(
            f"count(*) >= min(least(x_capacity, y_capacity) - forgiven - {max_diff}) AS enough"
        ),
        F.expr("max(bigint(x_size) + y_size) AS grams"),
    )
    return _materialize_candidates(pair_stats_df.filter("enough").drop("enough"))


def with_texts(
    pairs: ProfiledTable, left: TextIndex, right: TextIndex, *extra_cols: Column
) -> DataFrame:
    """Join the output of `candidate_handles` to its texts, salting the handles that have many candidates."""
    handles_df = joined_df = pairs.rows.select(*HANDLE_COLUMNS, *extra_cols)
    for side, index in ("x", left), ("y", right):
        texts_df = _texts(index, side)
        handle_col = f"{side}_handle"
        if is_auto_broadcast(handles_df) and not is_auto_broadcast(texts_df):
            texts_df = texts_df.join(
                handles_df.select(handle_col), handle_col, "left_semi"
            )
        joined_df = chunked_join(joined_df, texts_df, handle_col, like=pairs)
    for name in left.block:
        joined_df = joined_df.filter(F.col(f"x_{name}") == F.col(f"y_{name}")).drop(
            f"y_{name}"
        )
    return joined_df.withColumnsRenamed({f"x_{name}": name for name in left.block})


def verify_candidates(
    candidates: DataFrame, pairs: ProfiledTable, config: Nearness
) -> DataFrame:
    """Filter the output of `with_texts` by exact distance. Rows are small but CPU-heavy, so repartition first."""
    num_tasks = choose_task_count(
        candidates.sparkSession,
        pairs.measured["grams"],
        LEAST_GRAMS_PER_TASK,
        MAX_GRAMS_PER_TASK,
    )
    repartitioned_df = candidates.repartition(num_tasks, *HANDLE_COLUMNS).drop(
        *HANDLE_COLUMNS
    )
    return with_distance_in_batches(repartitioned_df, config.q).filter(config.accepts())


def attach_rows(
    pairs: DataFrame, x_df: DataFrame, y_df: DataFrame, block: Sequence[str] = ()
) -> DataFrame:
    """Join text pairs to their source rows, (*block, x, ...) and (*block, y, ...).

    A pair of texts with m and n rows produces m * n rows; large fan-outs are spread across tasks.
    """
    x_key, y_key = [*block, "x"], [*block, "y"]
    x_joined_df = materialize(many_to_many_join(materialize(pairs), x_df, x_key))
    return many_to_many_join(x_joined_df, y_df, y_key)


def nearest_partner(pairs: DataFrame) -> DataFrame:
    """Return the best match per x as (x, y, distance, candidates): exact match first, then by distance, then y."""
    sortable_df = pairs.selectExpr("x", "y", "distance", "x <> y AS differs")
    return keep_first(
        sortable_df, "x", ["differs", "distance", "y"], candidates=F.count("*")
    ).drop("differs")


def signature_collisions(left: TextIndex, right: TextIndex) -> DataFrame:
    """Return one row per signature shared by a left and a right text, across all join rounds."""
    return union_all(map(_join_on_signatures, join_rounds(left, right)))


def _materialize_candidates(pairs: DataFrame) -> ProfiledTable:
    grams, long_grams = (
        F.expr(f"zeroifnull(sum({expr}))")
        for expr in ("grams", f"if({_IS_LONG}, grams, 0)")
    )
    return ProfiledTable.of(pairs, *HANDLE_COLUMNS, grams=grams, long_grams=long_grams)


def _verify_in_tiles(
    pairs: ProfiledTable, left: TextIndex, right: TextIndex
) -> DataFrame:
    """Tiled version of `verify_candidates`. Texts are shuffled with the result only if they are used downstream."""
    config = left.scheme.nearness
    digest = F.unhex(F.sha2("text", 256))
    indexes = [
        replace(index, texts=index.texts.withColumn("_digest", digest))
        for index in (left, right)
    ]
    text_dfs = (
        index.texts.select(
            text_handle(index.block), F.col("_digest").alias("digest"), "text"
        )
        for index in indexes
    )
    matches = ProfiledTable.of(
        distances_in_tiles(pairs, *text_dfs, config.q).filter(config.accepts()),
        *HANDLE_COLUMNS,
    )
    digest_cols = ["x_digest", "y_digest"]
    metric_cols = ["common", "union_size", "distance"]
    matched_df = with_texts(
        matches, *indexes, F.struct(*digest_cols, *metric_cols).alias("_found")
    )
    matched_df = matched_df.filter(
        "_found.x_digest = x__digest AND _found.y_digest = y__digest"
    )
    flattened_df = matched_df.select("*", *(f"_found.{name}" for name in metric_cols))
    return flattened_df.drop(*HANDLE_COLUMNS, "_found", "x__digest", "y__digest")


def _join_on_signatures(join: JoinRound) -> DataFrame:
    """Run one round's signature join, salting hot signatures such as those shared by a hub text's neighbors.

    In a self-join both sides have the same plan, so Spark computes and shuffles it only once.
    """
    left, right = join.left, join.right
    if right is left:
        x_signatures = y_signatures = join.joined_signatures(left).hint("merge")
    elif left.extent.characters <= right.extent.characters:
        x_signatures, y_signatures = _prepare_join_sides(join, left, right)
    else:
        y_signatures, x_signatures = _prepare_join_sides(join, right, left)
    sides = _prefix_columns(x_signatures, "x", ["signature"]), _prefix_columns(
        y_signatures, "y", ["signature"]
    )
    num_tasks, routing_key = (
        (join.tasks(), join.route()) if _requires_shuffle(join) else (None, None)
    )
    joined_df = join.plan.join(*sides, tasks=num_tasks, route=routing_key)
    if isinstance(left.scheme, PrefixScheme):
        joined_df = joined_df.filter(
            f"bit_count(x_sketch ^ y_sketch) <= {left.scheme.sketch_tolerance}"
        )
    elif isinstance(left.scheme, CombinationScheme):
        # Combination signatures have zero capacity and whole-text sketches, so they skip this filter.
        joined_df = joined_df.filter(
            f"x_capacity = 0 OR bit_count(x_sketch ^ y_sketch) <= {left.scheme.sketch_tolerance}"
        )
    return (
        joined_df.filter("x_handle < y_handle") if right is left else joined_df
    ).withColumn("forgiven", join.forgiven())


def _requires_shuffle(join: JoinRound) -> bool:
    """Return whether even the smaller side is too large to broadcast, estimated from its share of the characters."""
    smaller_chars, larger_chars = sorted(
        index.extent.characters for index in (join.left, join.right)
    )
    return join.signatures * smaller_chars * SIGNATURE_BYTES > MAX_BROADCAST_BYTES * (
        smaller_chars + larger_chars
    )


def _prepare_join_sides(
    join: JoinRound, smaller: TextIndex, larger: TextIndex
) -> tuple[DataFrame, DataFrame]:
    """Return both sides' signatures with join hints, since the planner cannot estimate their row counts.

    A much smaller side, such as a batch matched against a stored list, is broadcast if it fits. Otherwise
    a Bloom filter built from it drops the larger side's unmatched signatures before the shuffle.
    """
    small_df, large_df = map(join.joined_signatures, (smaller, larger))
    if smaller.extent.characters < min(
        SMALL_INPUT_CHARACTERS, larger.extent.characters / SIZE_IMBALANCE_RATIO
    ):
        small_df, is_small = broadcast_if_small(small_df, MAX_BROADCAST_BYTES)
        if is_small:
            return small_df, large_df
        bloom_filter = SizedFilter.build(
            small_df,
            "signature",
            new_scratch_path(small_df.sparkSession, "signature-filter"),
        )
        large_df = (
            bloom_filter.screen(large_df, "signature")
            if bloom_filter.fits()
            else large_df
        )
    return small_df.hint("merge"), large_df.hint("merge")


def _texts(index: TextIndex, side: str) -> DataFrame:
    """Return the texts keyed by handle. Handle collisions are harmless: they only add candidates."""
    return _prefix_columns(
        index.texts.select("*", text_handle(index.block)).withColumnRenamed(
            "text", side
        ),
        side,
        [side],
    )


def _prefix_columns(df: DataFrame, prefix: str, exclude: list[str]) -> DataFrame:
    return df.toDF(
        *[name if name in exclude else f"{prefix}_{name}" for name in df.columns]
    )
