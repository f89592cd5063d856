"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The constants are mostly common table expressions. They favour evident correctness over performance,
and share no logic with the Spark code that the tests compare them with.
"""

from __future__ import annotations

from collections.abc import Sequence


def trim_sql(text: str) -> str:
    """Build an expression that strips U+0000 to U+0020 from both ends of the text."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def within_distance_sql(max_percent: int | str) -> str:
    """Build a predicate on `common` and `union_size` that checks the distance is at most `max_percent` percent."""
    return f"100::BIGINT * (union_size - common) <= {max_percent} * union_size::BIGINT"


def ngram_counts_sql(texts_query: str, q: int = 2) -> str:
    """Build a (text, gram, n) subquery for the distinct values of the single-column `texts_query`."""
    return f"""(
    SELECT text, gram, count(*)::INT AS n
    FROM (
        SELECT text, unnest([substr(text, i, {q}) FOR i IN range(1, length(text) - {q} + 2)]) AS gram
        FROM (SELECT DISTINCT * FROM ({texts_query})) t(text)
    )
    GROUP BY ALL)"""


def text_pairs_sql(x_query: str, y_query: str, q: int = 2) -> str:
    """Build an (x, y, common, union_size, distance) subquery for every pair of texts that share an n-gram."""
    return f"""(
    SELECT a.text AS x, b.text AS y, sum(least(a.n, b.n))::INT AS common,
        (length(a.text) + length(b.text) - {2 * (q - 1)} - common)::INT AS union_size,
        (union_size - common) / union_size AS distance
    FROM {ngram_counts_sql(x_query, q)} a JOIN {ngram_counts_sql(y_query, q)} b USING (gram)
    GROUP BY a.text, b.text)"""


def measured(pairs_table: str) -> str:
    """Build a subquery that adds common, union_size and distance to a table of (x, y, ...) rows."""
    return f"""(
    SELECT p.*, coalesce(shared, 0)::INT AS common,
        (greatest(length(x) - 1, 0) + greatest(length(y) - 1, 0) - common)::INT AS union_size,
        CASE WHEN length(x) > 1 AND length(y) > 1 THEN (union_size - common) / union_size END AS distance
    FROM {pairs_table} p LEFT JOIN (
        SELECT x, y, sum(least(a.n, b.n)) AS shared
        FROM (SELECT DISTINCT x, y FROM {pairs_table})
        JOIN {ngram_counts_sql(f"SELECT x FROM {pairs_table}")} a ON a.text = x
        JOIN {ngram_counts_sql(f"SELECT y FROM {pairs_table}")} b ON b.text = y AND b.gram = a.gram
        GROUP BY x, y
    ) USING (x, y))"""


def prime_rows_sql(*prime_lists: Sequence[int]) -> str:
    """Build a (size, p) subquery with one row per prime, where `size` is the largest prime in its list."""
    values = ", ".join(
        f"({max(primes)}, {prime})" for primes in prime_lists for prime in primes
    )
    return f"(SELECT * FROM (VALUES {values}) primes(size, p))"


def _parse_integer_sql(field: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {type_name}) END"


FILTER_POSITION_EXPR = "((id % p + p) % p)::INT"

ROSTER_CTES = f"""
roster AS (
    SELECT *, {_parse_integer_sql("f[1]", "BIGINT")} AS id, substr(line, strpos(line, ',') + 1) AS payload,
        {_parse_integer_sql("f[2]", "INT")} AS n2, {_parse_integer_sql("f[3]", "INT")} AS n3, {_parse_integer_sql("f[4]", "INT")} AS n4
    FROM (SELECT *, string_split(line, ',') AS f FROM roster_lines)
),
student_lines AS (
    SELECT line_id, id, f[2] AS name, n3 AS byear, line, payload
    FROM roster WHERE file_name = 'student.csv' AND len(f) = 3 AND id IS NOT NULL AND n3 IS NOT NULL
),
score_lines AS (
    SELECT line_id, id, n2 AS s1, n3 AS s2, n4 AS s3,
        CASE WHEN len(f) > 4 THEN array_to_string(f[5:], ',') END AS extra, line, payload
    FROM roster
    WHERE file_name = 'score.csv' AND id IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL AND n4 IS NOT NULL
),
valid_lines AS (
    SELECT * FROM roster WHERE line_id IN (SELECT line_id FROM student_lines UNION SELECT line_id FROM score_lines)
)"""

LATEST_SCORES_CTE = """
last_scores AS (
    SELECT * FROM scores WHERE id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)"""

DISTINCT_SHEETS_CTE = "sheets AS (SELECT DISTINCT * FROM score_sheets)"

CHANGED_STUDENTS_CTES = """
deciding AS (
    SELECT * FROM student_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_students AS (
    SELECT id, name, byear, change_id FROM deciding WHERE op <> 'delete'
    UNION ALL
    SELECT id, name, byear, NULL FROM students ANTI JOIN deciding USING (id)
)"""

JOIN_SIDE_EXPR = "if(file_name = 's2.txt', 'Y', 'X')"
X_ENTRIES_SQL = "SELECT entry FROM entries WHERE side = 'X'"
Y_ENTRIES_SQL = "SELECT entry FROM entries WHERE side = 'Y'"

ENTRIES_CTE = f"""
entries AS (SELECT DISTINCT {JOIN_SIDE_EXPR} AS side, {trim_sql("line")} AS entry FROM title_lines WHERE length(entry) > 1)"""

ENTRY_NGRAMS_CTE = f"""
entry_grams AS (
    SELECT side, entry, gram, n FROM entries JOIN {ngram_counts_sql("SELECT entry FROM entries")} ON text = entry
)"""

TITLE_PAIRS_CTE = f"title_pairs AS {text_pairs_sql(X_ENTRIES_SQL, Y_ENTRIES_SQL)}"

MATCHES_CTE = f"matches AS (SELECT * FROM title_pairs WHERE distance > 0 AND {within_distance_sql(15)})"

MATCH_DIFFERENCES_CTES = f"""
{ENTRIES_CTE}, {ENTRY_NGRAMS_CTE}, {TITLE_PAIRS_CTE}, {MATCHES_CTE},
match_differences AS (
    SELECT x, y, distance, gram
    FROM (
        SELECT x, y, distance, gram, n FROM matches JOIN entry_grams ON side = 'X' AND entry = x
        UNION ALL SELECT x, y, distance, gram, -n FROM matches JOIN entry_grams ON side = 'Y' AND entry = y
    )
    GROUP BY x, y, distance, gram HAVING sum(n) <> 0
)"""

REVIEWS_CTES = f"""
trimmed_reviews AS (
    SELECT review_id, is_same, {trim_sql("title_x")} AS x, {trim_sql("title_y")} AS y FROM title_reviews
),
reviews AS {measured("trimmed_reviews")}"""
