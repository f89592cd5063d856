"""The stored student register and two incrementally maintained views of it: the honour roll and a counting filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER, get_latest_scores
from pairsift.incremental.changes import upsert_if_newer
from pairsift.operators.prime_filter import (
    MEDIUM_PRIMES,
    PrimeFilter,
    Primes,
    bit_positions,
    pack_positions,
)
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table


class StudentRegister:
    """The student register, maintained from a change feed of inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, students: DataFrame) -> None:
        """Store the initial register."""
        with self.store.first_commit():
            initialise_register(self.store, students)

    def apply(self, changes: DataFrame) -> None:
        """Merge register changes, keeping the latest per id by `changed_at`, with ties going to the highest `change_id`."""
        with self.store.commit():
            merge_register_changes(self.store, changes)

    def read(self) -> DataFrame:
        """(id, name, byear, change_id) of the present students."""
        return (
            self.store.read("register")
            .filter("present")
            .select("id", "name", "byear", "change_id")
        )


class HonourRoll:
    """The honour roll for a fixed score list, updated incrementally as the register changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, students: DataFrame, scores: DataFrame) -> None:
        """Store the register, the ids whose latest score record qualifies, and the resulting roll."""
        with self.store.first_commit():
            initialise_register(self.store, students)
            high_mark_ids = self.store.replace(
                "high_marks",
                get_latest_scores(scores).filter(SCORE_FILTER).select("id"),
                "id",
            )
            roll = students.filter(STUDENT_FILTER).join(
                high_mark_ids, "id", "left_semi"
            )
            self.store.replace("roll", roll.select("id", "name", "byear"), "id")

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge register changes; return (id, action, name, byear) for each changed roll entry.

        `action` is `added`, `updated` or `removed`; a removed entry shows its old values.
        """
        with self.store.commit():
            entries = _get_qualifying_changes(
                merge_register_changes(self.store, changes)
            )
            with_high_marks = entries.join(
                self.store.lookup("high_marks", entries), "id", "left_semi"
            )
            roll_changes = with_high_marks.filter(
                "new IS DISTINCT FROM old"
            ).selectExpr(
                "id",
                "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'updated')) AS action",
                "coalesce(new, old).name AS name",
                "coalesce(new, old).byear AS byear",
            )
            return self.store.merge(
                "roll", roll_changes, "id", delete_where="action = 'removed'"
            )

    def read(self) -> DataFrame:
        """(id, name, byear) of the students on the roll."""
        return self.store.read("roll")


class CountingFilter:
    """A membership filter of the qualifying student ids that supports deletes by counting hits per bit position."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, students: DataFrame, primes: Primes = MEDIUM_PRIMES) -> None:
        """Store the register and its hit counts."""
        with self.store.first_commit(primes=list(primes)):
            initialise_register(self.store, students)
            members = students.filter(STUDENT_FILTER).withColumn("hits", F.lit(1))
            self.store.replace(
                "hits", _count_hits_by_position(members, primes), "position"
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge register changes; return (position, hits_before, hits_after) where the count changed."""
        with self.store.commit():
            entries = _get_qualifying_changes(
                merge_register_changes(self.store, changes)
            )
            id_deltas = entries.selectExpr(
                "id", "int(new IS NOT NULL) - int(old IS NOT NULL) AS hits"
            )
            position_deltas = _count_hits_by_position(
                id_deltas.filter("hits <> 0"), self.store.notes["primes"]
            )
            stored = self.store.read("hits").withColumnRenamed("hits", "stored")
            counts = (
                position_deltas.filter("hits <> 0")
                .join(stored, "position", "left")
                .selectExpr(
                    "position",
                    "zeroifnull(stored) AS hits_before",
                    "zeroifnull(stored) + hits AS hits",
                )
            )
            changed_counts = self.store.merge(
                "hits", counts, "position", delete_where="hits = 0"
            )
        return changed_counts.withColumnRenamed("hits", "hits_after")

    def read(self) -> PrimeFilter:
        """Return a `PrimeFilter` with a bit set for every position that has at least one hit."""
        return PrimeFilter(
            self.store.notes["primes"], pack_positions(self.store.read("hits"))
        )


def student_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored register and return the updated register."""
    register = StudentRegister(spark, output or new_scratch_path(spark, "register"))
    if register.store.is_empty:
        register.create(read_table(spark, data_dir, "students"))
    register.apply(read_table(spark, data_dir, "student_changes"))
    return register.read()


def honour_roll_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the register changes to the stored honour roll; return the added, updated and removed entries."""
    roll = HonourRoll(spark, output or new_scratch_path(spark, "roll"))
    if roll.store.is_empty:
        roll.create(
            read_table(spark, data_dir, "students"),
            read_table(spark, data_dir, "scores"),
        )
    return roll.apply(read_table(spark, data_dir, "student_changes"))


def key_filter_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the register changes to the stored counting filter; return the positions whose hit count changed."""
    counting_filter = CountingFilter(
        spark, output or new_scratch_path(spark, "counting-filter")
    )
    if counting_filter.store.is_empty:
        counting_filter.create(read_table(spark, data_dir, "students"))
    return counting_filter.apply(read_table(spark, data_dir, "student_changes"))


def initialise_register(store: VersionedStore, students: DataFrame) -> None:
    """Create the `register` table, which also tracks tombstones for deleted ids and each id's latest change."""
    null_version_cols = (
        "cast(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "cast(NULL AS BIGINT) AS change_id",
    )
    store.replace(
        "register",
        students.selectExpr(
            "id", "name", "byear", "true AS present", *null_version_cols
        ),
        "id",
    )


def merge_register_changes(store: VersionedStore, changes: DataFrame) -> DataFrame:
    """Merge changes into the `register` table; return the upserted rows, as `upsert_if_newer` does."""
    incoming = changes.selectExpr(
        "id", "name", "byear", "op <> 'delete' AS present", "changed_at", "change_id"
    )
    return upsert_if_newer(
        store, "register", incoming, ["id"], ["changed_at", "change_id"]
    )


def _get_qualifying_changes(upserted: DataFrame) -> DataFrame:
    """Return (id, old, new): name and birth year before and after a change, each null unless the student qualified."""
    entry = F.when(F.expr(f"present AND {STUDENT_FILTER}"), F.struct("name", "byear"))
    with_old_values = upserted.select(
        entry.alias("new"), "id", "old.present", "old.name", "old.byear"
    )
    return with_old_values.select("id", entry.alias("old"), "new")


def _count_hits_by_position(ids: DataFrame, primes: Primes) -> DataFrame:
    exploded = ids.select(
        F.explode(bit_positions("id", primes)).alias("position"), "hits"
    )
    return exploded.groupBy("position").agg(F.sum("hits").alias("hits"))
