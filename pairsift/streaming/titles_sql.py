"""DuckDB SQL queries for the expected final results of `titles`."""

from pairsift.domain.shared_sql import (
    ENTRIES_CTE,
    MATCHES_CTE,
    JOIN_SIDE_EXPR,
    TITLE_PAIRS_CTE,
    Y_ENTRIES_SQL,
    text_pairs_sql,
    trim_sql,
    within_distance_sql,
)
from pairsift.incremental.titles_sql import MATCHES_BEFORE_AND_AFTER_SQL

SEARCH_ANSWERS = f"""
WITH {ENTRIES_CTE}, searches AS (SELECT search_id, {trim_sql("phrase")} AS x FROM title_searches)
SELECT search_id, y AS title, distance
FROM searches
LEFT JOIN (SELECT * FROM {text_pairs_sql("SELECT x FROM searches", Y_ENTRIES_SQL)} WHERE {within_distance_sql(15)}) USING (x)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY x <> y, distance, y) = 1"""

MATCHES_OF_ADDED_TITLES = f"""
WITH entries AS (
    SELECT DISTINCT {JOIN_SIDE_EXPR} AS side, {trim_sql("line")} AS entry FROM title_changes WHERE op <> 'remove'
), {TITLE_PAIRS_CTE}, {MATCHES_CTE}
SELECT x, y, distance FROM matches"""

MATCHES_AFTER_CHANGES = f"SELECT x, y, distance FROM ({MATCHES_BEFORE_AND_AFTER_SQL}) WHERE status <> 'removed'"
