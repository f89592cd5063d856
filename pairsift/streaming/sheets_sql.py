"""DuckDB reference queries for the final outputs of `sheets`."""

from pairsift.domain.exams import HONOUR_ROLL_FILTER, SCORE_FILTER
from pairsift.domain.shared_sql import (
    CHANGED_STUDENTS_CTES,
    FILTER_POSITION_EXPR,
    DISTINCT_SHEETS_CTE,
    prime_rows_sql,
)
from pairsift.operators.prime_filter import LARGE_PRIMES

QUALIFYING_SHEETS = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT sheet_id, id, name, byear, s1, s2, s3
FROM (SELECT sheet_id, id, s1, s2, s3 FROM sheets) JOIN students USING (id) WHERE {HONOUR_ROLL_FILTER}"""

LATEST_SHEETS = """
SELECT id, sheet_id, s1, s2, s3 FROM score_sheets WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sat_at DESC NULLS LAST, sheet_id DESC) = 1"""

ROLL_AFTER_BOTH_FEEDS = f"""
WITH {CHANGED_STUDENTS_CTES}
SELECT id, name, byear, sheet_id, s1, s2, s3
FROM changed_students JOIN ({LATEST_SHEETS}) USING (id) WHERE {HONOUR_ROLL_FILTER}"""

OUTCOMES_BY_EXAM_DAY = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT day, count(*) FILTER (outcome = 1) AS late, count(*) FILTER (outcome = 2) AS unmatched,
    count(*) FILTER (outcome = 3) AS selected, count(*) FILTER (outcome = 4) AS rejected
FROM (
    SELECT sat_at::DATE AS day,
        CASE WHEN received_at > sat_at + INTERVAL 168 HOUR THEN 1 WHEN r.id IS NULL THEN 2
             WHEN {HONOUR_ROLL_FILTER} THEN 3 ELSE 4 END AS outcome
    FROM (SELECT * EXCLUDE (byear) FROM sheets) s LEFT JOIN students r ON r.id = s.id WHERE sat_at IS NOT NULL
)
GROUP BY day"""

QUALIFYING_ID_FILTER_WORDS = f"""
SELECT pos // 32 AS word, sum(1::BIGINT << (pos % 32))::BIGINT AS bits
FROM (SELECT DISTINCT {FILTER_POSITION_EXPR} AS pos FROM score_sheets, {prime_rows_sql(LARGE_PRIMES)} WHERE {SCORE_FILTER})
WHERE pos IS NOT NULL GROUP BY 1"""
