"""A persistent similarity join index that successive batches of texts are matched against."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.operators.distance import Nearness
from pairsift.operators.signatures import CoveringScheme
from pairsift.operators.similarity import (
    candidate_handles,
    verify_candidates,
    with_texts,
)
from pairsift.operators.text_index import TextSizeBounds, TextIndex, text_handle
from pairsift.sources.store import VersionedStore

# A stored signature is shuffled, sorted and written before the join, which costs far more than this many candidate pairs.
CANDIDATES_PER_STORED_SIGNATURE = 16


def to_storage_index(index: TextIndex) -> TextIndex:
    """Return the index with a covering scheme tuned for storage. Texts are only compared within their block."""
    max_block_size = index.extent.texts
    if index.block and index.scheme.depth > CoveringScheme.DEPTHS[0]:
        (max_block_size,) = (
            index.texts.groupBy(*index.block)
            .agg(F.count("*").alias("_texts"))
            .agg(F.max("_texts"))
            .first()
        )
    return index.under(
        CoveringScheme.fitted(
            index.scheme.nearness,
            (max_block_size or 0) // CANDIDATES_PER_STORED_SIGNATURE,
        )
    )


class StoredIndex:
    """Texts (*block, text) and their signatures, persisted as two tables in a store. Write only within a commit.

    Signatures are clustered by value and texts by handle. A batch reads only the row groups containing
    its own signatures and then those containing its candidates, so cost scales with the batch size.
    """

    def __init__(self, store: VersionedStore, block: Sequence[str]) -> None:
        self.store = store
        self.block = tuple(block)

    @property
    def scheme(self) -> CoveringScheme:
        """The signature scheme. It is fixed at creation, because signatures from different schemes never match."""
        q, max_distance, depth = self.store.notes["scheme"]
        return CoveringScheme(Nearness(q, max_distance), depth)

    def create(self, index: TextIndex) -> TextIndex:
        """Store an index that uses this blocking key and a covering scheme; return it with its stored signatures."""
        nearness = index.scheme.nearness
        self.store.note(
            scheme=[nearness.q, str(nearness.max_distance), index.scheme.depth],
            extent=[0, 0, 0],
        )
        return self._merge(
            index.map_tables(lambda df: df.withColumn("present", F.lit(True)))
        )

    def update(self, changes: DataFrame) -> TextIndex:
        """Upsert the rows (*block, text, present) marked `present` and delete the rest; return them with signatures."""
        return self._merge(
            TextIndex.of(
                changes, "text", self.scheme, self.block, present=F.max("present")
            )
        )

    def missing(self, texts: DataFrame) -> DataFrame:
        """Return the distinct rows (*block, text) that are not in the index."""
        key = [*self.block, "text"]
        distinct_texts = texts.select(key).distinct()
        candidates = self.store.read(
            "texts", near=distinct_texts.select(text_handle(self.block))
        )
        return distinct_texts.join(
            candidates.join(distinct_texts, key, "left_semi"), key, "left_anti"
        )

    def near(self, probes: TextIndex, besides: TextIndex | None = None) -> DataFrame:
        """Return the `near_pairs` between `probes` and the stored texts, plus any additional texts in `besides`.

        Signatures of deleted texts are not filtered out, as that would shuffle all the others. Their
        candidates are dropped in the join to the texts instead.
        """
        texts = self.store.read("texts")
        signatures = self.store.read(
            "signatures", near=probes.signatures(), with_outdated=True
        )
        if besides:
            signatures = signatures.unionByName(
                besides.signatures().select(signatures.columns)
            )
        target_index = TextIndex(
            self.scheme,
            texts,
            TextSizeBounds(*self.store.notes["extent"]),
            self.block,
            signatures,
        )
        pairs = candidate_handles(probes, target_index)

        texts = self.store.read(
            "texts", near=pairs.rows.selectExpr("y_handle AS handle")
        ).drop("handle")
        if besides:
            texts = texts.unionByName(besides.texts.select(texts.columns))
        return verify_candidates(
            with_texts(pairs, probes, replace(target_index, texts=texts)),
            pairs,
            self.scheme.nearness,
        )

    def _merge(self, changes: TextIndex) -> TextIndex:
        def merge_table(
            table: str, df: DataFrame, key: list[str], expected_rows: int
        ) -> DataFrame:
            layout = {"cluster_by": key[-1], "expected_rows": expected_rows}
            return self.store.merge(
                table, df, [*self.block, *key], delete_where="NOT present", **layout
            )

        size_bounds = changes.extent
        self.store.note(
            extent=list(size_bounds.plus(TextSizeBounds(*self.store.notes["extent"])))
        )
        texts = changes.texts.select(
            *self.block, "text", "present", text_handle(self.block)
        )
        merge_table("texts", texts, ["text", "handle"], size_bounds.texts)
        signatures = replace(changes, block=(*self.block, "present")).signatures()
        return changes.with_signatures(
            merge_table(
                "signatures",
                signatures,
                ["handle", "signature"],
                size_bounds.characters,
            )
        )
