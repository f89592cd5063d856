"""Plan the signature join of two indexes in rounds, keeping its size close to that of its input.

A signature becomes a hot key when many texts have a lot in common without being similar, such as a long
shared prefix. Hot keys are excluded from the join, and only the affected texts get new signatures, under a
stricter scheme, for another round. No pair is lost: either it still shares enough of the remaining
signatures, or both of its texts move to the next round, which is exact on its own.

At a loose threshold, the number of covering signatures doubles with each stricter scheme. Large datasets of
short texts therefore start with combinations of their rarest grams, whose count does not depend on dataset size.

The sample used to find large buckets and split them into chunks also detects hot keys, so a join without
hot keys has no extra cost. The choices made here affect performance only, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pairsift.functions.columns import is_in_integers, union_all
from pairsift.operators.signatures import (
    BUNDLE_BITS,
    TOLERANCE_INTERVAL,
    CombinationScheme,
    CoveringScheme,
    SignatureScheme,
)
from pairsift.operators.skew import CHUNK_ROWS, SAMPLE_FRACTION, ChunkPlan
from pairsift.operators.text_index import TextSizeBounds, TextIndex, text_handle
from pairsift.session import get_shuffle_partitions, choose_task_count
from pairsift.sources.scratch import materialize_with_metrics

# Approximate number of characters sampled per side on top of SAMPLE_FRACTION.
EXTRA_SAMPLE_CHARACTERS = 60_000
# Without this minimum, one similar pair in the sample would make all its shared signatures look like large buckets.
MIN_SAMPLE_HITS = 3
HOT_COLLISIONS_PER_MEMBER = 8
MAX_LISTS = 20_000
# Below this text count, even hundreds of signatures per text are cheap and do not justify a gram frequency pass.
LEAST_COMBINED_TEXTS = 50_000
# Sorting this many signatures takes about 400 MB per task.
SIGNATURES_PER_TASK = 4_000_000
# Above this many shuffle partitions, Spark sorts each task's output and writes it twice unless it fits in memory.
MOST_UNSORTED_RECEIVERS = 200
# A bundle is co-located only if a task can hold at least this many bundles of its size.
MIN_BUNDLES_PER_TASK = 8


@dataclass(frozen=True)
class JoinRound:
    """Two indexes (the same one twice for a self-join) and size estimates for their join.

    `meetings` is the estimated number of signature collisions; `crowds` maps each hot key to its own estimate.
    """

    left: TextIndex
    right: TextIndex
    plan: ChunkPlan
    signatures: float
    meetings: float
    crowds: dict[int, float]
    skips_crowds: bool = False

    @classmethod
    def surveyed(cls, left: TextIndex, right: TextIndex) -> JoinRound:
        """Build a round by estimating the signature bucket sizes in one pass over a sample."""
        sides = _distinct_sides(left, right)
        totals = Observation()
        sample_df = union_all(
            side.sample(_sample_rate(side), seed)
            .keyed_signatures()
            .select("signature", F.lit(seed).alias("side"))
            for seed, side in enumerate(sides)
        )
        buckets_df = sample_df.groupBy("signature").agg(
            F.count("*").alias("sightings"),
            (F.count_if(F.col("side") == 0) / _sample_rate(left)).alias("on_left"),
            (F.count_if(F.col("side") == len(sides) - 1) / _sample_rate(right)).alias(
                "on_right"
            ),
        )
        matches_per_row = F.col("on_right") - (
            1 / _sample_rate(left) if right is left else 0
        )
        collisions = F.when(
            F.col("sightings") >= MIN_SAMPLE_HITS, F.col("on_left") * matches_per_row
        ).otherwise(0.0)
        buckets_df = buckets_df.withColumn("meetings", collisions).observe(
            totals,
            F.expr("zeroifnull(sum(on_left + on_right)) AS rows"),
            F.expr("zeroifnull(sum(meetings)) AS met"),
        )
        is_hot_key = F.expr(
            f"meetings > {HOT_COLLISIONS_PER_MEMBER} * (on_left + on_right)"
        )
        skewed_df = buckets_df.withColumns(
            {"is_crowded": is_hot_key, "key_hash": F.xxhash64("signature")}
        )
        skewed_df = skewed_df.filter(
            f"is_crowded OR greatest(on_left, on_right) > {CHUNK_ROWS}"
        )
        top_buckets = skewed_df.orderBy(
            F.expr("(on_left + 1) * (on_right + 1)").desc(), "signature"
        ).take(MAX_LISTS)

        loads = {
            row.key_hash: (row.on_left / CHUNK_ROWS, row.on_right / CHUNK_ROWS)
            for row in top_buckets
        }
        plan = ChunkPlan.from_loads(
            sample_df.select("signature"), loads, many_to_many=True
        )
        hot_keys = {
            row.signature: row.meetings for row in top_buckets if row.is_crowded
        }
        return cls(left, right, plan, totals.get["rows"], totals.get["met"], hot_keys)

    def tasks(self) -> int | None:
        """Return the task count needed to sort the signatures in memory, or None if the session's shuffles have enough."""
        spark = self.left.texts.sparkSession
        if self.signatures <= SIGNATURES_PER_TASK * get_shuffle_partitions(spark):
            return None
        return choose_task_count(
            spark, int(self.signatures), SIGNATURES_PER_TASK, SIGNATURES_PER_TASK
        )

    def route(self) -> Column | None:
        """Return the partition key: a signature's bundle, unless that is skewed. None means partition by signature.

        Partitioning by signature spreads a text across more and more tasks as the data grows. Each of those
        tasks receives the text's handle and sketch, and shuffles the pairs it finds. Within a single task,
        these duplicates are compressed and pre-aggregated.
        """
        if not isinstance(self.left.scheme, CombinationScheme):
            return None
        bundle_expr = f"shiftright(signature, {BUNDLE_BITS})"
        num_slots = MIN_BUNDLES_PER_TASK * (
            self.tasks() or get_shuffle_partitions(self.left.texts.sparkSession)
        )
        sample_df = union_all(
            side.sample(_sample_rate(side), seed)
            .keyed_signatures()
            .withColumn("rows", F.lit(1 / _sample_rate(side)))
            for seed, side in enumerate(_distinct_sides(self.left, self.right))
        )
        bundle_sizes_df = sample_df.groupBy(F.expr(bundle_expr).alias("bundle")).agg(
            F.sum("rows").alias("rows")
        )
        skewed_bundles = {
            row.bundle
            for row in bundle_sizes_df.filter(
                F.col("rows") > self.signatures / num_slots
            ).collect()
        }
        bundle_collisions = Counter()
        for signature, count in self.crowds.items():
            bundle_collisions[signature >> BUNDLE_BITS] += count
        skewed_bundles.update(
            key
            for key, count in bundle_collisions.items()
            if count > max(self.signatures, self.meetings) / num_slots
        )
        return F.when(
            is_in_integers(bundle_expr, skewed_bundles), F.col("signature")
        ).otherwise(F.expr(bundle_expr))

    def joined_signatures(self, side: TextIndex) -> DataFrame:
        """Return one side's signatures for this round, excluding hot keys if the round skips them."""
        if (
            side.known_signatures is None
            and (self.tasks() or 0) > MOST_UNSORTED_RECEIVERS
        ):
            side = replace(
                side, texts=side.texts.repartition(self.tasks(), *side.block, "text")
            )
        signatures_df = side.keyed_signatures()
        return (
            signatures_df.filter(~is_in_integers("signature", self.crowds))
            if self.skips_crowds
            else signatures_df
        )

    def forgiven(self) -> Column:
        """Return an upper bound on the shared signatures a pair can lose to hot keys without moving to the next round."""
        return (
            F.expr(f"greatest(x_capacity, y_capacity) div {TOLERANCE_INTERVAL}")
            if self.skips_crowds
            else F.lit(0)
        )

    def stricter(self) -> SignatureScheme | None:
        """Return the next stricter scheme, or None if there is none or either side has precomputed signatures."""
        return (
            None
            if _has_precomputed_signatures(self.left, self.right)
            else self.left.scheme.stricter()
        )

    def affordable_meetings(self) -> float:
        """Return the collision budget: the number of collisions that cost as much as the round's signatures."""
        return self.signatures * self.left.scheme.MEETINGS_PER_SIGNATURE

    def cost(self) -> float:
        """Return the combined cost of signatures and collisions, measured in collisions."""
        return self.affordable_meetings() + self.meetings

    def crowded_texts(self, side: TextIndex) -> DataFrame:
        """Return the texts that have more hot-key signatures than they can safely lose."""
        hot_rows_by_handle = (
            side.keyed_signatures()
            .filter(is_in_integers("signature", self.crowds))
            .groupBy("handle")
        )
        flagged_df = hot_rows_by_handle.agg(
            F.expr(f"count(*) > min(capacity) div {TOLERANCE_INTERVAL} AS too_many")
        )
        texts_df = side.texts.select("*", text_handle(side.block))
        return texts_df.join(flagged_df.filter("too_many"), "handle", "left_semi").drop(
            "handle"
        )

    def is_crowded_by_few(self) -> bool:
        """Check whether excluding hot keys meets the collision budget and reprocesses under half the input characters."""
        if self.meetings - sum(self.crowds.values()) > self.affordable_meetings():
            return False
        sides = _distinct_sides(self.left, self.right)
        sizes_df = union_all(
            self.crowded_texts(side.sample(_sample_rate(side), seed)).select(
                (F.length("text") / _sample_rate(side)).alias("size")
            )
            for seed, side in enumerate(sides)
        )
        return (
            sizes_df.selectExpr("zeroifnull(sum(size))").first()[0]
            < sum(side.extent.characters for side in sides) / 2
        )


def join_rounds(left: TextIndex, right: TextIndex) -> list[JoinRound]:
    """Plan the join rounds that together find all similar pairs.

    If most texts have hot keys, all texts switch to the stricter scheme at once. If true matches cause
    hot keys under every scheme, the round with the lowest `cost` is used.
    """
    current = JoinRound.surveyed(*_initial_indexes(left, right))
    candidates = []
    while current.meetings > current.affordable_meetings():
        candidates.append(current)
        best = min(candidates, key=JoinRound.cost)
        scheme = current.stricter()
        if scheme is None or current.affordable_meetings() >= best.cost():
            return [best]
        if current.is_crowded_by_few():
            return [
                replace(current, skips_crowds=True),
                *join_rounds(*_build_hot_key_indexes(current, scheme)),
            ]
        current = JoinRound.surveyed(
            *_map_sides(current, methodcaller("under", scheme))
        )
    return [current]


def _initial_indexes(left: TextIndex, right: TextIndex) -> tuple[TextIndex, TextIndex]:
    """Return the first round's indexes, switching from covering to combination signatures where suitable."""
    sides = _distinct_sides(left, right)
    num_texts = sum(side.extent.texts for side in sides)
    num_chars = sum(side.extent.characters for side in sides)
    can_switch_scheme = isinstance(
        left.scheme, CoveringScheme
    ) and not _has_precomputed_signatures(left, right)
    if (
        can_switch_scheme
        and num_texts >= LEAST_COMBINED_TEXTS
        and CombinationScheme.suits(left.scheme.nearness, num_chars / num_texts)
    ):
        scheme = max(sides, key=lambda side: side.extent.texts).combination_scheme()
        sides = [side.under(scheme) for side in sides]
    return sides[0], sides[-1]


def _has_precomputed_signatures(left: TextIndex, right: TextIndex) -> bool:
    return left.known_signatures is not None or right.known_signatures is not None


def _build_hot_key_indexes(
    crowded: JoinRound, scheme: SignatureScheme
) -> tuple[TextIndex, TextIndex]:
    def build_index(side: TextIndex) -> TextIndex:
        texts_df, metrics = materialize_with_metrics(
            crowded.crowded_texts(side), extent=TextSizeBounds.aggregate()
        )
        return TextIndex(
            scheme, texts_df, TextSizeBounds(*metrics["extent"]), side.block
        )

    return _map_sides(crowded, build_index)


def _map_sides(
    join_round: JoinRound, change: Callable[[TextIndex], TextIndex]
) -> tuple[TextIndex, TextIndex]:
    mapped_sides = [
        change(side) for side in _distinct_sides(join_round.left, join_round.right)
    ]
    return mapped_sides[0], mapped_sides[-1]


def _distinct_sides(left: TextIndex, right: TextIndex) -> list[TextIndex]:
    return [left] if right is left else [left, right]


def _sample_rate(side: TextIndex) -> float:
    return min(
        1.0, SAMPLE_FRACTION + EXTRA_SAMPLE_CHARACTERS / max(1, side.extent.characters)
    )
