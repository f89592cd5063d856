"""Honour roll criteria and standard views of the typed exam tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairsift.domain.roster import MARK_COLUMNS
from pairsift.operators.keys import keep_last

# Honour roll criteria: born in 1990 or later, with all three marks above 80. Nulls do not qualify.
STUDENT_FILTER = "byear >= 1990"
SCORE_FILTER = "s1 > 80 AND s2 > 80 AND s3 > 80"
HONOUR_ROLL_FILTER = f"{STUDENT_FILTER} AND {SCORE_FILTER}"


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return (id, line_id, s1, s2, s3) for the latest score line of each non-null id."""
    return keep_last(
        scores_df.filter("id IS NOT NULL").select("id", "line_id", *MARK_COLUMNS),
        "id",
        "line_id",
    )


def deduplicate_sheets(sheets_df: DataFrame, *columns: str) -> DataFrame:
    """Return one (sheet_id, *columns) row per sheet. Redelivered sheets are exact duplicate rows."""
    return sheets_df.select("sheet_id", *columns).distinct()
