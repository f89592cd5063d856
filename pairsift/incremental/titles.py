"""Incrementally maintain the persisted n-gram index and title matches as titles are added and removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import (
    MATCH_CONDITION,
    pairs_to_matches,
    explode_entry_ngrams,
    swap_index_sides,
    parse_titles,
    get_distinct_title_entries,
)
from pairsift.functions.columns import is_true
from pairsift.incremental.changes import upsert_if_newer
from pairsift.incremental.index import StoredIndex, to_storage_index
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG
from pairsift.operators.similarity import near_pairs
from pairsift.operators.text_index import TextIndex
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table

_ENTRY_KEY = ["side", "entry"]
_NGRAM_KEY = [*_ENTRY_KEY, "gram"]
_PAIR_KEY = ["x", "y"]


class NgramIndex:
    """Persisted n-gram index (side, entry, gram, n) of the current titles."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, lines: DataFrame) -> None:
        """Build the initial index from a snapshot of the title lists."""
        with self.store.first_commit():
            self.store.replace(
                "grams",
                explode_entry_ngrams(_store_entries(self.store, lines)),
                _NGRAM_KEY,
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge title changes and return the affected index rows, with `action` set to `insert` or `delete`."""
        with self.store.commit():
            changed_entries = _merge_changes(self.store, changes)
            ngram_changes = explode_entry_ngrams(changed_entries).selectExpr(
                *_NGRAM_KEY, "n", "if(present, 'insert', 'delete') AS action"
            )
            return self.store.merge(
                "grams", ngram_changes, _NGRAM_KEY, delete_where="action = 'delete'"
            )

    def read(self) -> DataFrame:
        """Return the current index."""
        return self.store.read("grams")


class TitleMatches:
    """Persisted matches (x, y, distance) between the current titles.

    Title signatures are persisted too. An update computes signatures only for changed titles and compares
    only pairs that include one. It avoids full table scans, so cost scales with the changes, not the list size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)
        self._index = StoredIndex(self.store, ["side"])

    def create(self, lines: DataFrame) -> None:
        """Compute the initial matches. The initial list size permanently determines the signature scheme."""
        with self.store.first_commit():
            entries = _store_entries(self.store, lines)
            index = self._index.create(
                to_storage_index(
                    TextIndex.fitted(
                        entries, "entry", DEFAULT_SIMILARITY_CONFIG, ["side"]
                    )
                )
            )
            matches = near_pairs(
                index.only("side", "X"), index.only("side", "Y")
            ).filter(MATCH_CONDITION)
            self.store.replace(
                "matches", matches.select(*_PAIR_KEY, "distance"), _PAIR_KEY
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge title changes and return the affected matches, with `status` set to `added` or `removed`.

        Pairs of one added and one removed title are excluded, since the two were never present at the same time.
        """
        with self.store.commit():
            changed_index = self._index.update(
                _merge_changes(self.store, changes).withColumnRenamed("entry", "text")
            )
            removed_index = changed_index.map_tables(
                lambda df: df.filter("NOT present")
            )
            matches = pairs_to_matches(
                self._index.near(
                    swap_index_sides(changed_index), besides=removed_index
                ),
                "x_present",
            )
            pairs = matches.groupBy(*_PAIR_KEY, "distance").agg(
                F.avg(F.col("x_present").cast("int")).alias("added")
            )
            status = F.expr("CASE added WHEN 1 THEN 'added' WHEN 0 THEN 'removed' END")
            match_changes = (
                pairs.withColumn("status", status)
                .drop("added")
                .filter("status IS NOT NULL")
            )
            return self.store.merge(
                "matches", match_changes, _PAIR_KEY, delete_where="status = 'removed'"
            )

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self.store.read("matches")


def gram_index_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply title changes to the persisted n-gram index and return the inserted and deleted rows."""
    index = NgramIndex(spark, output or new_scratch_path(spark, "gram-index"))
    if index.store.is_empty:
        index.create(read_table(spark, data_dir, "title_lines"))
    return index.apply(read_table(spark, data_dir, "title_changes"))


def title_match_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply title changes and return all previous and new matches, labelled `kept`, `added` or `removed`."""
    matches = TitleMatches(spark, output or new_scratch_path(spark, "title-matches"))
    if matches.store.is_empty:
        matches.create(read_table(spark, data_dir, "title_lines"))
    previous_matches = matches.read()
    match_changes = matches.apply(read_table(spark, data_dir, "title_changes"))
    return (
        previous_matches.join(match_changes, _PAIR_KEY, "left_anti")
        .withColumn("status", F.lit("kept"))
        .union(match_changes)
    )


def _store_entries(store: VersionedStore, lines: DataFrame) -> DataFrame:
    null_version_columns = (
        "cast(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "cast(NULL AS BIGINT) AS change_id",
    )
    entries = get_distinct_title_entries(lines).selectExpr(
        *_ENTRY_KEY, "true AS present", *null_version_columns
    )
    return store.replace("entries", entries, _ENTRY_KEY, cluster_by=_ENTRY_KEY).select(
        _ENTRY_KEY
    )


def _merge_changes(store: VersionedStore, changes: DataFrame) -> DataFrame:
    """Upsert title changes into the entries table and return (side, entry, present) where `present` changed."""
    updates = parse_titles(
        changes.withColumn("present", F.col("op") != "remove"),
        "present",
        "changed_at",
        "change_id",
    )
    merged = upsert_if_newer(
        store, "entries", updates, _ENTRY_KEY, ["changed_at", "change_id"]
    )
    return merged.filter(F.col("present") != is_true("old.present")).select(
        *_ENTRY_KEY, "present"
    )
