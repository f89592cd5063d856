"""DuckDB reference query for the final output of `ingest`."""

from pairsift.domain.shared_sql import ROSTER_CTES

LINES_BY_OUTCOME = f"""
WITH {ROSTER_CTES}
SELECT file_name,
    CASE WHEN file_name NOT IN ('student.csv', 'score.csv') THEN 'ignored'
         WHEN line_id IN (SELECT line_id FROM valid_lines) THEN 'loaded' ELSE 'malformed' END AS outcome,
    count(*) AS line_count
FROM roster_lines GROUP BY 1, 2"""
