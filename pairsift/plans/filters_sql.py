"""DuckDB reference queries for `filters`. Each filter is modelled as a set of bit positions."""

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER
from pairsift.domain.shared_sql import FILTER_POSITION_EXPR, prime_rows_sql
from pairsift.operators.prime_filter import (
    LARGE_PRIMES,
    MEDIUM_PRIMES,
    SMALL_PRIMES,
    TINY_PRIMES,
)

_FILTER_CTES = f"""
sourced AS (
    SELECT 'students' AS source, 'scores' AS other, id AS row_id, id, {STUDENT_FILTER} AS qualifies FROM students
    UNION ALL
    SELECT 'scores', 'students', line_id, id, {SCORE_FILTER} FROM scores WHERE id IS NOT NULL
),
hits AS (SELECT *, {FILTER_POSITION_EXPR} AS pos FROM sourced, {prime_rows_sql(TINY_PRIMES, SMALL_PRIMES, MEDIUM_PRIMES, LARGE_PRIMES)}),
kinds AS (SELECT unnest([false, true]) AS qualified),
filters AS (SELECT DISTINCT qualified, source, size, pos FROM hits, kinds WHERE qualifies OR NOT qualified),
tested AS (
    SELECT k.qualified, h.size, h.source, h.other, h.row_id, h.id, bool_and(f.pos IS NOT NULL) AS passes
    FROM hits h CROSS JOIN kinds k
    LEFT JOIN filters f ON f.qualified = k.qualified AND f.source = h.other AND f.size = h.size AND f.pos = h.pos
    GROUP BY ALL
),
words AS (
    SELECT qualified, source, size, pos // 32 AS word, sum(1::BIGINT << (pos % 32))::BIGINT AS bits
    FROM filters GROUP BY ALL
)"""

ID_FILTER_WORDS = f"""
WITH {_FILTER_CTES}
SELECT source, size, word, bits FROM words WHERE NOT qualified AND size IN (1789, 7919, 104729)"""

QUALIFIED_FILTER_WORDS = f"""
WITH {_FILTER_CTES} SELECT source, size, word, bits FROM words WHERE qualified AND size IN (7919, 7561009)"""

STUDENTS_AGAINST_SCORE_FILTERS = f"""
WITH {_FILTER_CTES}
SELECT id, EXISTS (SELECT 1 FROM scores c WHERE c.id = t.id) AS has_score,
    bool_or(passes AND size = 1789) AS passes_1789, bool_or(passes AND size = 7919) AS passes_7919,
    bool_or(passes AND size = 104729) AS passes_104729, bool_or(passes AND size = 7561009) AS passes_7561009
FROM tested t WHERE source = 'students' AND NOT qualified GROUP BY id"""

SURVIVING_ROWS = f"""
WITH {_FILTER_CTES}
SELECT size, source, row_id, id,
    NOT EXISTS (SELECT 1 FROM sourced s WHERE s.source = t.other AND s.id = t.id AND qualifies) AS false_positive
FROM tested t WHERE qualified AND passes AND size IN (7919, 7561009)"""

SURVIVORS_BY_SETUP = f"""
WITH {_FILTER_CTES},
setups AS (
    SELECT *, mode = 'qualified' AS qualified
    FROM (VALUES ('one_way', 1789), ('mutual', 1789), ('mutual', 7919), ('mutual', 104729),
                 ('qualified', 7919), ('qualified', 7561009)) s(mode, size)
)
SELECT mode, size,
    (SELECT count(*) FROM filters f WHERE f.source = 'scores' AND f.size = s.size AND f.qualified = s.qualified)
        AS score_bits,
    count(*) FILTER (source = 'students' AND passes) AS students_kept,
    count(*) FILTER (source = 'scores' AND (passes OR mode = 'one_way')) AS scores_kept
FROM setups s LEFT JOIN tested USING (qualified, size) GROUP BY mode, s.size, s.qualified"""

SHRINKING_SET_SIZES = f"""
WITH RECURSIVE {_FILTER_CTES},
alive(step, source, other, id, total_before) AS (
    SELECT DISTINCT 0, source, other, id, -1::BIGINT FROM sourced WHERE qualifies
    UNION ALL (
        WITH placed AS (SELECT *, {FILTER_POSITION_EXPR} AS pos FROM alive, {prime_rows_sql(MEDIUM_PRIMES)})
        SELECT step + 1, h.source, other, id, (SELECT count(*) FROM alive)
        FROM placed h LEFT JOIN (SELECT DISTINCT source, pos FROM placed) f ON f.source = other AND f.pos = h.pos
        WHERE total_before <> (SELECT count(*) FROM alive)
        GROUP BY step, h.source, other, id HAVING bool_and(f.pos IS NOT NULL)
    )
),
sizes AS (
    SELECT step, count(*) FILTER (source = 'students') AS student_ids,
        count(*) FILTER (source = 'scores') AS score_ids, count(*) = min(total_before) AS stable
    FROM alive GROUP BY step
)
SELECT step AS round, student_ids, score_ids FROM sizes WHERE NOT stable
UNION ALL
SELECT count(*)::INT, 0, 0 FROM sizes HAVING count(*) FILTER (stable) = 0"""

FILTER_FILL_BY_DAY = f"""
WITH daily AS (
    SELECT DISTINCT received_at::DATE AS day, {FILTER_POSITION_EXPR} AS pos
    FROM score_sheets, {prime_rows_sql(LARGE_PRIMES)} WHERE id IS NOT NULL
)
SELECT day, count(*) AS day_bits, count(*) FILTER (day = first_day) AS new_bits,
    (sum(new_bits) OVER (ORDER BY day))::BIGINT AS merged_bits
FROM (SELECT day, min(day) OVER (PARTITION BY pos) AS first_day FROM daily) GROUP BY day"""
