"""DuckDB SQL reference queries for the plans in `joins`."""

from pairsift.domain.exams import HONOUR_ROLL_FILTER, SCORE_FILTER
from pairsift.domain.shared_sql import LATEST_SCORES_CTE, DISTINCT_SHEETS_CTE

QUALIFYING_SCORE_LINES = f"""
SELECT line_id, id, name, byear, s1, s2, s3, extra FROM scores JOIN students USING (id) WHERE {HONOUR_ROLL_FILTER}"""

ROLL_BY_LAST_SCORE = f"""
WITH {LATEST_SCORES_CTE}
SELECT id, name, byear, line_id, s1, s2, s3 FROM students JOIN last_scores USING (id) WHERE {HONOUR_ROLL_FILTER}"""

HONOUR_ROLL_SHEETS = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT sheet_id, id, r.name, r.byear, s.s1, s.s2, s.s3 FROM sheets s JOIN ({ROLL_BY_LAST_SCORE}) r USING (id)"""

RETURNED_URGENT_LINES = """
SELECT c_custkey, c_name, o_orderkey, l_linenumber, l_partkey, l_suppkey
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
WHERE l_returnflag = 'R' AND o_orderpriority = '1-URGENT' AND c_mktsegment = 'BUILDING'"""

LAST_SCORE_PER_ID = """
SELECT id, line_id, s1, s2, s3, extra, count(*) OVER (PARTITION BY id) - 1 AS replaced
FROM scores WHERE id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"""

RECORDS_PER_ID = """
SELECT coalesce(s.id, c.id) AS id, s.id IS NOT NULL AS registered, name, byear, coalesce(filed, []) AS marks,
    s.id IS NOT NULL AND coalesce(len(filed), 0) = 1 AS one_to_one
FROM students s FULL JOIN (
    SELECT id, list({line_id: line_id, s1: s1, s2: s2, s3: s3} ORDER BY line_id) AS filed
    FROM scores WHERE id IS NOT NULL GROUP BY id
) c ON s.id = c.id"""

UNMATCHED_IDS = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT source, id, count(*) AS records
FROM (
    SELECT 'students' AS source, id FROM students ANTI JOIN scores USING (id)
    UNION ALL SELECT 'scores', id FROM scores ANTI JOIN students USING (id)
    UNION ALL SELECT 'score_sheets', id FROM sheets ANTI JOIN students USING (id)
)
WHERE id IS NOT NULL GROUP BY ALL"""

FUNNEL_BY_BIRTH_YEAR = f"""
WITH {LATEST_SCORES_CTE}
SELECT byear, count(*) AS registered, count(line_id) AS scored, count(*) FILTER ({SCORE_FILTER}) AS high,
    count(*) FILTER ({HONOUR_ROLL_FILTER}) AS selected
FROM students LEFT JOIN last_scores USING (id) GROUP BY byear"""

ROLL_SIZE_BY_CUTOFFS = f"""
WITH {LATEST_SCORES_CTE}
SELECT y::INT AS min_year, m::INT AS mark_above, count(id) AS selected
FROM range(1980, 2001) years(y) CROSS JOIN range(50, 96, 5) marks(m)
LEFT JOIN (SELECT * FROM students JOIN last_scores USING (id)) ON byear >= y AND s1 > m AND s2 > m AND s3 > m
GROUP BY y, m"""

SHEETS_WITH_STUDENTS = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT sheet_id, id, name, byear, s1, s2, s3, coalesce({HONOUR_ROLL_FILTER}, false) AS qualifies
FROM (SELECT sheet_id, id, s1, s2, s3 FROM sheets) JOIN students USING (id)"""

SHEET_GAINS = f"""
WITH {DISTINCT_SHEETS_CTE}
SELECT sheet_id, line_id, id, s.s1::BIGINT + s.s2 + s.s3 - c.s1 - c.s2 - c.s3 AS gain
FROM sheets s JOIN scores c USING (id)"""

HEAVIEST_IDS = f"""
SELECT id, (row_number() OVER (ORDER BY pairs DESC, id))::INT AS rank, sheets, score_lines, pairs,
    pairs / sum(pairs) OVER () AS share, (sheets + 4999) // 5000 AS chunks
FROM (
    SELECT id, count(DISTINCT sheet_id) AS sheets, count(DISTINCT line_id) AS score_lines, count(*) AS pairs
    FROM ({SHEET_GAINS}) GROUP BY id
)
QUALIFY rank <= 100"""
