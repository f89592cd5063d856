"""Cluster near-duplicate documents using LSH banding of BagMinHash signatures.

Two documents are linked if the weighted Jaccard similarity of their bags (multisets) of word shingles
meets a threshold. A class is a connected component of the resulting graph.

1. Documents with identical bags are deduplicated.
2. Bags whose signatures match on a band share a bucket. All buckets with the same first bag (the
   pivot) form that bag's neighbourhood, so every candidate pair falls in some neighbourhood.
3. Each neighbourhood is verified exactly, with oversized ones split into chunks. This is enough to
   merge a large group of near duplicates into one class in linear time.
4. In oversized neighbourhoods, bags outside the largest class are then compared with all others chunk by
   chunk, unless they provably have no match. No link is missed, and no class is compared with itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.llm.arrays import hash_tuples
from pairsift.llm.bagminhash import WeightedSets, signatures
from pairsift.llm.overlap import TOKEN_BYTES, find_linkable_bags, verified_links
from pairsift.llm.shards import Shard, ShardedTable, with_target_shard
from pairsift.llm.words import TextBatch, WordBatch
from pairsift.operators.components import component_labels
from pairsift.operators.skew import ProfiledTable, chunked_join
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    releasing_shuffles,
)

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SIGNATURE_SCHEMA = "row BIGINT, doc_id BIGINT, size BIGINT, digest_a BIGINT, digest_b BIGINT, bands ARRAY<BIGINT>"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair exactly at the threshold is missed by all bands with probability
    `(1 - threshold ** band_width) ** bands`, which is 5e-8 by default. A chunk holds about `chunk_bags` bags,
    or fewer if they average over a thousand shingles. The chunk size does not affect the results.
    """

    threshold: Fraction | float | str = Fraction(4, 5)
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4
    chunk_bags: int = 512

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width, self.chunk_bags) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and all counts positive: {self}"
            )


DEFAULT_NEAR_DUPLICATE_CONFIG = NearDuplicateConfig()


def near_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = DEFAULT_NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return (doc_id, class_id, kept) for every row. `class_id` is the smallest id in the class, whose row is `kept`.

    Words are split on ASCII whitespace and compared without normalisation, and texts are never truncated.
    A text shorter than a shingle only matches texts with the same words, and all texts with no words,
    including nulls, form one class. Duplicate rows count separately, and exactly one row per class is kept:
    ties on id go to the first row read, and null ids sort last. Columns other than `doc_id` and `text`
    are ignored. Empty input gives an empty result.
    """
    return _assign_classes(ShardedTable.of(docs.select("doc_id", "text")), config).drop(
        "row"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = DEFAULT_NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, with all their columns."""
    shards = ShardedTable.of(docs)

    def drop_rows(shard: Shard, rows_to_drop: pa.Table) -> pa.Table:
        return pa.table(shard.rows).filter(
            ~np.isin(shard.row_numbers(), rows_to_drop["row"].to_numpy())
        )

    duplicates = _assign_classes(shards, config).filter("NOT kept").select("row")
    return shards.map_with(with_target_shard(duplicates), drop_rows, shards.columns)


def _assign_classes(shards: ShardedTable, config: NearDuplicateConfig) -> DataFrame:
    with releasing_shuffles(shards.table.sparkSession):
        doc_signatures = ProfiledTable.of(
            shards.map(
                lambda shard: _compute_signatures(shard, config), _SIGNATURE_SCHEMA
            ),
            _DIGEST_COLUMNS,
        )
        bag_ids = doc_signatures.rows.groupBy(_DIGEST_COLUMNS).agg(
            F.min("row").alias("bag")
        )
        rows = materialize(
            doc_signatures.join(bag_ids, _DIGEST_COLUMNS).drop(*_DIGEST_COLUMNS)
        )
        labels = _label_bags(
            shards, _neighbourhoods(rows.filter("row = bag AND size > 0")), config
        )
        labelled = ProfiledTable.of(
            _with_labels(rows.select("row", "doc_id", "bag"), labels), "label"
        )
    classes = labelled.rows.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.expr("min_by(row, struct(doc_id IS NULL, doc_id, row)) AS keeper"),
    )
    return labelled.join(classes, "label").selectExpr(
        "row", "doc_id", "class_id", "row = keeper AS kept"
    )


def _compute_signatures(shard: Shard, config: NearDuplicateConfig) -> pa.Table:
    shingles, sizes = WordBatch.of(shard.texts()).shingles(config.shingle_words)
    bags = WeightedSets.of(shingles, sizes)
    band_values = signatures(bags, config.bands * config.band_width).reshape(
        -1, config.band_width
    )
    bands = pa.FixedSizeListArray.from_arrays(
        hash_tuples(*band_values.T).view(np.int64), config.bands
    )
    digests = {
        name: bags.digests(seed).view(np.int64)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    ids = {"row": shard.row_numbers(), "doc_id": shard.rows["doc_id"].cast(pa.int64())}
    return pa.table(
        {**ids, "size": sizes, **digests, "bands": bands.cast(pa.list_(pa.int64()))}
    )


def _neighbourhoods(bags: DataFrame) -> DataFrame:
    """Return (pivot, bag, size) for each bag that shares a bucket with an earlier one. The bucket's first bag is the pivot."""
    postings = bags.select(F.explode("bands").alias("band"), "bag", "size")
    buckets = postings.groupBy("band").agg(
        F.min("bag").alias("pivot"), F.count("*").alias("bags")
    )
    candidates = chunked_join(postings, buckets.filter("bags > 1"), "band")
    return materialize(
        candidates.filter("bag <> pivot").select("pivot", "bag", "size").distinct()
    )


def _label_bags(
    shards: ShardedTable, neighbours: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return (node, component) for each bag with at least one link."""
    pivot_stats = neighbours.groupBy("pivot").agg(
        F.ceil(_fractional_chunk_count(config)).alias("chunks"),
        F.max("size").alias("most"),
    )
    chunk = F.pmod(F.xxhash64("pivot", "bag"), F.col("chunks")).alias("chunk")
    members = chunked_join(neighbours, pivot_stats, "pivot").select(
        "pivot", "bag", "size", "chunks", chunk
    )
    pivots = pivot_stats.selectExpr(
        "pivot",
        "pivot AS bag",
        "most AS size",
        "chunks",
        "explode(sequence(0, chunks - 1))",
    )
    tile_assignments, metrics = materialize_with_metrics(
        members.union(pivots).withColumns(
            {"tile": F.xxhash64("pivot", "chunk"), "label": F.col("bag")}
        ),
        tokens=F.sum("size"),
        crowded=F.count_if(F.col("chunks") > 1),
    )
    bags = materialize(_token_sets(shards, tile_assignments, config))
    labels = component_labels(
        verified_links(
            tile_assignments, bags, config.threshold, metrics["tokens"] or 0
        ),
        "a",
        "b",
    )
    if not metrics["crowded"]:
        return labels
    oversized_members = tile_assignments.filter("chunks > 1 AND bag <> pivot").select(
        "pivot", "bag", "size"
    )
    return _link_across_chunks(oversized_members, bags, labels, config)


def _link_across_chunks(
    members: DataFrame, bags: DataFrame, labels: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Update the component labels with the links between different chunks of oversized neighbourhoods."""
    members = materialize(_with_labels(members, labels))
    linkable = find_linkable_bags(
        members.select("bag", "label").distinct().join(bags, "bag"), config.threshold
    )
    # A bag is in at most one neighbourhood per band, so this join has no skewed keys.
    members, num_candidates = materialize_with_count(
        members.join(linkable, "bag", "left_semi")
    )
    if not num_candidates:
        return labels

    class_sizes = members.groupBy("pivot", "label").agg(
        _fractional_chunk_count(config).alias("share")
    )
    chunk_plans = class_sizes.groupBy("pivot").agg(
        F.expr("max_by(label, struct(share, label)) AS main"),
        F.expr("ceil(max(share)) AS main_chunks"),
        F.expr("ceil(sum(share) - max(share)) AS stray_chunks"),
    )
    # Chunks outside the main class are numbered first and paired with every chunk. Main-class chunks pair only with those.
    chunk_pairs = chunked_join(
        members, chunk_plans.filter("stray_chunks > 0"), "pivot"
    ).selectExpr(
        "*",
        "if(label = main, stray_chunks + pmod(xxhash64(bag), main_chunks), pmod(xxhash64(bag), stray_chunks)) AS chunk",
        "explode(sequence(0, stray_chunks - 1 + if(label = main, 0, main_chunks))) AS other",
    )
    tile_expr = "xxhash64(pivot, least(chunk, other), greatest(chunk, other)) AS tile"
    tile_assignments, metrics = materialize_with_metrics(
        chunk_pairs.selectExpr(tile_expr, "bag", "label", "size"), tokens=F.sum("size")
    )
    links, num_links = materialize_with_count(
        verified_links(tile_assignments, bags, config.threshold, metrics["tokens"] or 0)
    )
    return component_labels(links.union(labels), "a", "b") if num_links else labels


def _fractional_chunk_count(config: NearDuplicateConfig) -> Column:
    """Return an aggregate expression for the fractional number of chunks that a group of bags needs."""
    return F.expr(f"sum(greatest(size, 1000)) / {1000 * config.chunk_bags}")


def _token_sets(
    shards: ShardedTable, bag_ids: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return (bag, tokens) for each distinct `bag` in `bag_ids`."""

    def tokenize(shard: Shard, rows: pa.Table) -> pa.Table:
        texts = TextBatch.of(
            shard.rows["text"].take(shard.places_of(rows["row"].to_numpy()))
        )
        tokens, offsets = WeightedSets.of(
            *WordBatch.of(texts).shingles(config.shingle_words)
        ).as_sets()
        return pa.table(
            {
                "bag": rows["row"],
                "tokens": TextBatch(
                    tokens.view(np.uint8), offsets * TOKEN_BYTES
                ).to_arrow(),
            }
        )

    rows = with_target_shard(bag_ids.selectExpr("bag AS row").distinct())
    return shards.map_with(rows, tokenize, "bag BIGINT, tokens BINARY")


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `label` column with the connected component of each row's bag, or the bag id if it has no links."""
    joined = chunked_join(rows, labels.withColumnRenamed("node", "bag"), "bag", "left")
    return joined.select(*rows.columns, F.coalesce("component", "bag").alias("label"))
