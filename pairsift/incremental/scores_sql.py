"""DuckDB reference SQL for the `scores` module."""

from pairsift.domain.shared_sql import LATEST_SCORES_CTE

CURRENT_SCORES_SQL = f"""
WITH {LATEST_SCORES_CTE},
winning AS (
    SELECT id, s1, s2, s3, sheet_id FROM score_sheets
    WHERE id IS NOT NULL AND sat_at IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sat_at DESC, sheet_id DESC) = 1
)
SELECT * FROM winning UNION ALL SELECT id, s1, s2, s3, NULL FROM last_scores ANTI JOIN winning USING (id)"""
