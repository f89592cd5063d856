"""DuckDB reference SQL for `persons`, computed by rebuilding the old and new mappings from scratch."""

from pairsift.domain.shared_sql import (
    CHANGED_STUDENTS_CTES,
    ngram_counts_sql,
    trim_sql,
    within_distance_sql,
)

CHANGED_PERSONS_SQL = f"""
WITH RECURSIVE {CHANGED_STUDENTS_CTES},
named AS (
    SELECT true AS is_old, id, byear, {trim_sql("name")} AS name FROM students
    UNION ALL SELECT false, id, byear, {trim_sql("name")} FROM changed_students
),
grams AS (SELECT * FROM named JOIN {ngram_counts_sql("SELECT name FROM named")} ON text = name),
links AS MATERIALIZED (
    SELECT is_old, a.id, b.id AS partner, sum(least(a.n, b.n)) AS common,
        length(a.name) + length(b.name) - 2 - common AS union_size
    FROM grams a JOIN grams b USING (is_old, byear, gram)
    GROUP BY is_old, a.id, b.id, a.name, b.name HAVING {within_distance_sql(15)}
),
reached(is_old, id, other) AS (
    SELECT is_old, id, id FROM named
    UNION SELECT r.is_old, r.id, partner FROM reached r JOIN links l ON l.is_old = r.is_old AND l.id = other
)
SELECT id, min(other) FILTER (is_old) AS person_before, min(other) FILTER (NOT is_old) AS person_after
FROM reached GROUP BY id HAVING person_before IS DISTINCT FROM person_after"""
