"""DuckDB reference queries for `history`."""

from pairsift.domain.exams import HONOUR_ROLL_FILTER

_MIN_TIMESTAMP = "'-infinity'::TIMESTAMP"

_RECORDS_CTE = f"""
records AS (
    SELECT id, {_MIN_TIMESTAMP} AS since, name, byear, true AS present FROM students
    UNION ALL
    SELECT id, changed_at, name, byear, op <> 'delete' FROM student_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
sheets AS (SELECT DISTINCT *, coalesce(sat_at, {_MIN_TIMESTAMP}) AS since FROM score_sheets)"""

HONOUR_ROLL_PERIODS = f"""
WITH {_RECORDS_CTE},
moments AS (SELECT id, since FROM records UNION SELECT id, since FROM sheets),
judged AS (
    SELECT m.id, m.since, coalesce(present AND {HONOUR_ROLL_FILTER}, false) AS on_roll
    FROM moments m
    LEFT JOIN records r ON r.id = m.id AND r.since <= m.since
    LEFT JOIN (SELECT * EXCLUDE (name, byear) FROM sheets) s ON s.id = m.id AND s.since <= m.since
    QUALIFY row_number() OVER (PARTITION BY m.id, m.since ORDER BY r.since DESC, s.since DESC, sheet_id DESC) = 1
),
flips AS (SELECT * FROM judged QUALIFY on_roll <> lag(on_roll, 1, false) OVER (PARTITION BY id ORDER BY since))
SELECT id, ((row_number() OVER in_turn + 1) // 2)::INT AS period,
    nullif(since, {_MIN_TIMESTAMP}) AS valid_from, lead(since) OVER in_turn AS valid_to
FROM flips WINDOW in_turn AS (PARTITION BY id ORDER BY since) QUALIFY on_roll"""

ROLL_SIZE_BY_DAY = f"""
WITH periods AS (SELECT valid_from::DATE AS first_day, valid_to::DATE AS last_day FROM ({HONOUR_ROLL_PERIODS})),
days AS (SELECT first_day AS day FROM periods UNION SELECT last_day FROM periods WHERE last_day IS NOT NULL)
SELECT day, count(*) FILTER (first_day IS NOT DISTINCT FROM day) AS entries, count(*) FILTER (last_day = day) AS exits,
    count(*) FILTER ((first_day IS NULL OR first_day <= day) AND coalesce(last_day > day, true)) AS on_roll
FROM days, periods GROUP BY day"""

SHEETS_WITH_AS_OF_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT sheet_id, s.id, sat_at, coalesce(present, false) AS registered,
    if(present, r.name, NULL) AS name, if(present, r.byear, NULL) AS byear
FROM sheets s LEFT JOIN records r ON r.id = s.id AND r.since <= s.since
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY r.since DESC) = 1"""
