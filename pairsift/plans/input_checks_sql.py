"""DuckDB reference queries for `input_checks`."""

from pairsift.domain.shared_sql import (
    ENTRIES_CTE,
    ROSTER_CTES,
    JOIN_SIDE_EXPR,
    X_ENTRIES_SQL,
    Y_ENTRIES_SQL,
    trim_sql,
)

TAGGED_RECORDS = f"""
WITH {ROSTER_CTES} SELECT line_id, id, if(file_name = 'score.csv', 'X', 'Y') AS side, payload FROM valid_lines"""

DUPLICATE_IDS = f"""
WITH {ROSTER_CTES}
SELECT file_name, id, count(*) AS line_count, count(DISTINCT payload) AS variants,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM valid_lines GROUP BY file_name, id HAVING count(*) > 1"""

TITLE_LIST_COUNTS = rf"""
WITH {ENTRIES_CTE},
lines AS (
    SELECT {JOIN_SIDE_EXPR} AS side, line, {trim_sql("line")} AS title, CASE WHEN length(title) > 1 THEN title END AS usable
    FROM title_lines
)
SELECT side, count(*) AS line_count, count(*) FILTER (line <> title) AS padded,
    count(*) FILTER (usable IS NULL) AS too_short, count(DISTINCT usable) AS entries,
    count(usable) - count(DISTINCT usable) AS repeats,
    count(DISTINCT usable) FILTER (regexp_matches(title, '[\x00-\x20]')) AS inner_space,
    count(DISTINCT usable) FILTER (regexp_matches(title, '[^\x00-\x{{FFFF}}]')) AS beyond_bmp,
    count(DISTINCT usable) FILTER (title IN ({X_ENTRIES_SQL} INTERSECT {Y_ENTRIES_SQL})) AS on_both_sides,
    max(length(usable))::INT AS longest
FROM lines GROUP BY side"""
