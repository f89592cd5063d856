"""DuckDB reference SQL for `register`, computed by a full rebuild."""

from pairsift.domain.exams import HONOUR_ROLL_FILTER, STUDENT_FILTER
from pairsift.domain.shared_sql import (
    CHANGED_STUDENTS_CTES,
    LATEST_SCORES_CTE,
    FILTER_POSITION_EXPR,
    prime_rows_sql,
)
from pairsift.operators.prime_filter import MEDIUM_PRIMES

CHANGED_REGISTER_SQL = f"WITH {CHANGED_STUDENTS_CTES} SELECT * FROM changed_students"

ROLL_DIFF_SQL = f"""
WITH {CHANGED_STUDENTS_CTES}, {LATEST_SCORES_CTE},
old_roll AS (SELECT id, name, byear FROM students JOIN last_scores USING (id) WHERE {HONOUR_ROLL_FILTER}),
new_roll AS (SELECT id, name, byear FROM changed_students JOIN last_scores USING (id) WHERE {HONOUR_ROLL_FILTER})
SELECT id, 'removed' AS action, name, byear FROM old_roll ANTI JOIN new_roll USING (id)
UNION ALL
SELECT id, if(id IN (SELECT id FROM old_roll), 'updated', 'added'), name, byear
FROM (SELECT * FROM new_roll EXCEPT SELECT * FROM old_roll)"""

CHANGED_HIT_COUNTS_SQL = f"""
WITH {CHANGED_STUDENTS_CTES}
SELECT {FILTER_POSITION_EXPR} AS position, count(*) FILTER (is_old) AS hits_before, count(*) FILTER (NOT is_old) AS hits_after
FROM (SELECT id, byear, true AS is_old FROM students UNION ALL SELECT id, byear, false FROM changed_students),
    {prime_rows_sql(MEDIUM_PRIMES)}
WHERE {STUDENT_FILTER} GROUP BY 1 HAVING hits_before <> hits_after"""
