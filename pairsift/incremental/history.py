"""Honour roll history, maintained incrementally from the register change feed and the exam sheet feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER
from pairsift.incremental.periods import StoredPeriods
from pairsift.operators.timelines import Timeline, filter_valid_at
from pairsift.plans.history import ON_ROLL_CONDITION, build_honour_timeline
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import SCHEMAS, read_table, create_small_df


class HonourRollHistory:
    """Each student's periods on the honour roll, equivalent to a full recompute over all rows received so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)
        self._periods = StoredPeriods(self.store, ON_ROLL_CONDITION)

    def create(
        self,
        students: DataFrame,
        changes: DataFrame | None = None,
        sheets: DataFrame | None = None,
        *,
        student_where: str = STUDENT_FILTER,
        score_where: str = SCORE_FILTER,
    ) -> None:
        """Store the initial history. Only filter results are stored, not records, so the filters cannot change later."""
        with self.store.first_commit(conditions=[student_where, score_where]):
            self._periods.create(self._timeline(students, changes, sheets))

    def apply(
        self, changes: DataFrame | None = None, sheets: DataFrame | None = None
    ) -> DataFrame:
        """Merge batches from either feed, including late data; return the revisions as `StoredPeriods.update` does."""
        if self.store.is_empty:
            raise FileNotFoundError(f"{self.store.folder} holds no history")
        with self.store.commit():
            return self._periods.update(self._timeline(None, changes, sheets))

    def read(self, students: DataFrame | None = None) -> DataFrame:
        """Return (id, period, valid_from, valid_to) for all students, or only for the ids in `students`."""
        return self._periods.read(None if students is None else students.select("id"))

    def at(self, as_of: datetime) -> DataFrame:
        """Return the periods valid at a wall-clock time, one per student on the roll at that time."""
        return filter_valid_at(
            self.read(), F.lit(as_of.isoformat()).cast("timestamp_ntz")
        )

    def _timeline(
        self,
        students: DataFrame | None,
        changes: DataFrame | None,
        sheets: DataFrame | None,
    ) -> Timeline:
        inputs = {
            "students": students,
            "student_changes": changes,
            "score_sheets": sheets,
        }
        spark = self.store.spark
        tables = (
            create_small_df(spark, [], SCHEMAS[name]) if df is None else df
            for name, df in inputs.items()
        )
        return build_honour_timeline(*tables, *self.store.notes["conditions"])


def honour_roll_history_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored history; return the added, removed and altered periods with their new and old bounds.

    A new history is initialised from the register and the sheets, so the first run reports only the effect of
    the register changes.
    """
    history = HonourRollHistory(
        spark, output or new_scratch_path(spark, "roll-history")
    )
    changes, sheets = (
        read_table(spark, data_dir, name)
        for name in ("student_changes", "score_sheets")
    )
    if not history.store.is_empty:
        return history.apply(changes, sheets)
    history.create(read_table(spark, data_dir, "students"), sheets=sheets)
    return history.apply(changes)
