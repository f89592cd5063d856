"""DuckDB reference queries for `identity`."""

from pairsift.domain.exams import HONOUR_ROLL_FILTER
from pairsift.domain.shared_sql import (
    DISTINCT_SHEETS_CTE,
    ngram_counts_sql,
    measured,
    trim_sql,
    within_distance_sql,
)

_NAMED_CTE = f"named AS (SELECT id, byear, {trim_sql('name')} AS name FROM students)"

_COMPARED_CTE = f"""
beside AS (
    SELECT sheet_id, s.id, s.byear, n.id IS NOT NULL AS registered, {trim_sql("s.name")} AS x, n.name AS y
    FROM sheets s LEFT JOIN named n ON n.id = s.id
),
compared AS {measured("beside")}"""


def _similar_students_sql(table: str) -> str:
    """Build a subquery (id, student_id, byear, distance) that fuzzy-matches `table` (id, byear, name) to students."""
    return f"""(
    SELECT a.id, b.id AS student_id, byear, sum(least(a.n, b.n)) AS common,
        length(a.name) + length(b.name) - 2 - common AS union_size, (union_size - common) / union_size AS distance
    FROM (SELECT * FROM {table} JOIN {ngram_counts_sql(f"SELECT name FROM {table}")} ON text = name) a
    JOIN (SELECT * FROM named JOIN {ngram_counts_sql("SELECT name FROM named")} ON text = name) b USING (byear, gram)
    GROUP BY a.id, b.id, byear, a.name, b.name HAVING {within_distance_sql(15)})"""


NAME_CHECK_RESULTS = f"""
WITH {DISTINCT_SHEETS_CTE}, {_NAMED_CTE}, {_COMPARED_CTE}
SELECT sheet_id, id, distance,
    CASE WHEN distance IS NULL THEN 'unknown' WHEN distance = 0 THEN 'same'
         WHEN {within_distance_sql(15)} THEN 'near' ELSE 'far' END AS verdict
FROM compared WHERE registered"""

RECOVERED_STUDENTS = f"""
WITH {DISTINCT_SHEETS_CTE}, {_NAMED_CTE}, {_COMPARED_CTE},
doubtful AS (SELECT sheet_id AS id, byear, x AS name FROM compared WHERE distance IS NULL OR NOT {within_distance_sql(15)})
SELECT id AS sheet_id, student_id, distance, count(student_id) OVER (PARTITION BY id) AS candidates
FROM doubtful LEFT JOIN {_similar_students_sql("doubtful")} USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, student_id) = 1"""

DUPLICATE_STUDENTS = f"""
WITH {_NAMED_CTE}
SELECT id AS id_a, student_id AS id_b, byear, distance FROM {_similar_students_sql("named")} WHERE id < student_id"""

HONOUR_ROLL_BY_PERSON = f"""
WITH RECURSIVE {_NAMED_CTE},
links AS MATERIALIZED {_similar_students_sql("named")},
reached(id, other) AS (
    SELECT id, id FROM students UNION SELECT r.id, student_id FROM reached r JOIN links l ON l.id = other
),
persons AS (SELECT id, min(other) AS person_id, count(*) AS registrations FROM reached GROUP BY id)
SELECT person_id, registrations, byear, line_id, s1, s2, s3
FROM persons JOIN students USING (id) JOIN scores USING (id)
QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id) AND {HONOUR_ROLL_FILTER}"""
