"""The current score per id, maintained incrementally from the feed of marked exam sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.domain.exams import get_latest_scores
from pairsift.domain.roster import MARK_COLUMNS
from pairsift.incremental.changes import upsert_if_newer
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table

_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in ("id", "sat_at", *MARK_COLUMNS)
)


class CurrentScores:
    """Each id's marks from its latest complete sheet, falling back to its latest record in the score list."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, scores: DataFrame) -> None:
        """Initialise the table with the latest record per id from the score list."""
        null_sheet_cols = (
            "cast(NULL AS BIGINT) AS sheet_id",
            "cast(NULL AS TIMESTAMP_NTZ) AS sat_at",
        )
        with self.store.first_commit():
            self.store.replace(
                "scores",
                get_latest_scores(scores).selectExpr(
                    "id", *MARK_COLUMNS, *null_sheet_cols
                ),
                "id",
            )

    def apply(self, sheets: DataFrame) -> None:
        """Upsert sheets, keeping the latest per id by `sat_at`, with ties going to the highest `sheet_id`.

        Sheets with a null id, timestamp or mark are deduplicated and written to the quarantine table.
        """
        incomplete = sheets.filter(f"NOT ({_IS_COMPLETE})").distinct()
        if self.store.has("quarantine"):
            incomplete = incomplete.join(self.quarantined(), "sheet_id", "left_anti")
        complete = sheets.filter(_IS_COMPLETE).select(
            "id", *MARK_COLUMNS, "sheet_id", "sat_at"
        )
        with self.store.commit():
            self.store.merge("quarantine", incomplete, "sheet_id")
            upsert_if_newer(
                self.store, "scores", complete, ["id"], ["sat_at", "sheet_id"]
            )

    def read(self) -> DataFrame:
        """Return (id, s1, s2, s3, sheet_id); `sheet_id` is null when the marks come from the score list."""
        return self.store.read("scores").drop("sat_at")

    def quarantined(self) -> DataFrame:
        """Return the incomplete sheets as they were received."""
        return self.store.read("quarantine")


def score_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the sheet feed into the stored scores and return the current score per id."""
    current_scores = CurrentScores(
        spark, output or new_scratch_path(spark, "current-scores")
    )
    if current_scores.store.is_empty:
        current_scores.create(read_table(spark, data_dir, "scores"))
    current_scores.apply(read_table(spark, data_dir, "score_sheets"))
    return current_scores.read()
