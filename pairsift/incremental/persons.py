"""Entity resolution from registrations to persons, maintained incrementally from the register change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.functions.columns import is_true
from pairsift.functions.text import trimmed
from pairsift.incremental.components import StoredComponents
from pairsift.incremental.index import StoredIndex, to_storage_index
from pairsift.incremental.register import merge_register_changes, initialise_register
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG
from pairsift.operators.similarity import near_pairs
from pairsift.operators.text_index import TextIndex
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table, create_small_df

_PERSON_DIFF_SCHEMA = "id BIGINT, person_before BIGINT, person_after BIGINT"


class PersonMapping:
    """Maps each student to a person: the minimum id reachable through similar names with the same birth year.

    Students with the same name and birth year share a node, and the edges between nodes are stored. An
    update matches only names that are not yet indexed, and recomputes only the affected persons.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)
        self._names = StoredIndex(self.store, ["byear"])
        self._persons = StoredComponents(self.store)

    def create(self, students: DataFrame) -> None:
        """Store the initial register and its mapping."""
        members = students.select("id", _build_node_key())
        with self.store.first_commit():
            initialise_register(self.store, students)
            name_index = TextIndex.fitted(
                members.select("node.*"), "text", DEFAULT_SIMILARITY_CONFIG, ["byear"]
            )
            self._persons.create(
                members,
                _pairs_to_edges(
                    near_pairs(self._names.create(to_storage_index(name_index)))
                ),
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge register changes; return (id, person_before, person_after) for every id whose person changed.

        This includes students who are only affected indirectly. The person is null when the id is not registered.
        """
        with self.store.commit():
            upserted = merge_register_changes(self.store, changes).select(
                "id",
                "present",
                F.when(F.col("present"), _build_node_key()).alias("node"),
                is_true("old.present").alias("was_present"),
                F.when(F.col("old.present"), _build_node_key("old.")).alias("old_node"),
            )
            member_changes, count = materialize_with_count(
                upserted.filter("present <> was_present OR NOT node <=> old_node")
            )
            if not count:
                return create_small_df(self.store.spark, [], _PERSON_DIFF_SCHEMA)
            added_names = self._names.update(
                self._born_and_dead(member_changes)
            ).map_tables(lambda df: df.filter("present"))
            new_links = materialize(_pairs_to_edges(self._names.near(added_names)))
            relabelled = self._persons.update(
                member_changes.select("id", "node", "present"), new_links
            )
            return relabelled.toDF("id", "person_before", "person_after")

    def read(self) -> DataFrame:
        """Return (id, person) for the currently registered students."""
        return self._persons.members().selectExpr("id", "component AS person")

    def registrations_of(self, students: DataFrame) -> DataFrame:
        """Return (id, person) for all registrations sharing a person with the given ids. Small lookups skip most data."""
        persons = self._persons.members_with(students.select("id")).select("component")
        return self._persons.members_with(persons).selectExpr(
            "id", "component AS person"
        )

    def _born_and_dead(self, member_changes: DataFrame) -> DataFrame:
        """Return (byear, text, present) for names that are new to the index or no longer used by any student."""
        added = self._names.missing(
            member_changes.filter("node IS NOT NULL").select("node.*")
        )
        old_nodes = (
            member_changes.selectExpr("old_node AS node")
            .filter("node IS NOT NULL")
            .distinct()
        )
        remaining = self._persons.members_with(old_nodes).join(
            member_changes, "id", "left_anti"
        )
        removed = old_nodes.join(
            remaining.select("node").union(member_changes.select("node")).distinct(),
            "node",
            "left_anti",
        )
        return added.withColumn("present", F.lit(True)).union(
            removed.select("node.*", F.lit(False))
        )


def person_mapping_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the register changes to the stored mapping; return the remapped ids with their old and new person."""
    mapping = PersonMapping(spark, output or new_scratch_path(spark, "person-mapping"))
    if mapping.store.is_empty:
        mapping.create(read_table(spark, data_dir, "students"))
    return mapping.apply(read_table(spark, data_dir, "student_changes"))


def _build_node_key(prefix: str = "") -> Column:
    """Build a struct of birth year and trimmed name, or null if either is missing or the name is too short to compare."""
    byear = F.col(f"{prefix}byear")
    name = trimmed(f"{prefix}name")
    is_comparable = byear.isNotNull() & (F.length(name) >= DEFAULT_SIMILARITY_CONFIG.q)
    return F.when(
        is_comparable, F.struct(byear.alias("byear"), name.alias("text"))
    ).alias("node")


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "struct(byear, x AS text) AS a", "struct(byear, y AS text) AS b"
    )
