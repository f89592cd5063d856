"""DuckDB reference SQL for the `export` module."""

from pairsift.domain.shared_sql import DISTINCT_SHEETS_CTE

ORDERED_SHEET_LINES_SQL = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT sheet_id, id, row_number() OVER (ORDER BY id, sheet_id) AS position,
    concat(id, chr(9), s1, ',', s2, ',', s3, ',', name, ',', byear) AS line
FROM sheets WHERE id IS NOT NULL"""
