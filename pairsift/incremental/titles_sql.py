"""DuckDB reference SQL for the `titles` module, using a full recompute."""

from pairsift.domain.shared_sql import (
    ENTRY_NGRAMS_CTE,
    MATCHES_CTE,
    JOIN_SIDE_EXPR,
    TITLE_PAIRS_CTE,
    trim_sql,
)

_ENTRIES_BEFORE_AND_AFTER_CTES = f"""
listed AS (SELECT DISTINCT {JOIN_SIDE_EXPR} AS side, {trim_sql("line")} AS entry, true AS is_listed FROM title_lines),
deciding AS (
    SELECT {JOIN_SIDE_EXPR} AS side, {trim_sql("line")} AS entry, op FROM title_changes
    QUALIFY row_number() OVER (PARTITION BY side, entry ORDER BY changed_at DESC, change_id DESC) = 1
),
entries AS (
    SELECT side, entry, coalesce(is_listed, false) AS in_old, coalesce(op <> 'remove', true) AS in_new
    FROM listed FULL JOIN deciding USING (side, entry) WHERE length(entry) > 1
)"""

NGRAM_INDEX_DIFF_SQL = f"""
WITH {_ENTRIES_BEFORE_AND_AFTER_CTES}, {ENTRY_NGRAMS_CTE}
SELECT side, entry, gram, n, if(in_new, 'insert', 'delete') AS action
FROM entry_grams JOIN entries USING (side, entry) WHERE in_old <> in_new"""

MATCHES_BEFORE_AND_AFTER_SQL = f"""
WITH {_ENTRIES_BEFORE_AND_AFTER_CTES}, {TITLE_PAIRS_CTE}, {MATCHES_CTE}
SELECT x, y, distance, CASE WHEN NOT in_new THEN 'removed' WHEN in_old THEN 'kept' ELSE 'added' END AS status
FROM (
    SELECT x, y, distance, a.in_old AND b.in_old AS in_old, a.in_new AND b.in_new AS in_new
    FROM matches JOIN entries a ON a.side = 'X' AND a.entry = x JOIN entries b ON b.side = 'Y' AND b.entry = y
)
WHERE in_old OR in_new"""
