"""DuckDB reference SQL for `history`, computed as the diff of two fully rebuilt histories."""

from pairsift.plans.history_sql import HONOUR_ROLL_PERIODS

REVISED_PERIODS_SQL = f"""
WITH no_changes AS (SELECT * FROM student_changes WHERE false),
was AS (WITH student_changes AS (SELECT * FROM no_changes) SELECT * FROM ({HONOUR_ROLL_PERIODS})),
now AS ({HONOUR_ROLL_PERIODS})
SELECT id, period,
    CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed' ELSE 'altered' END AS status,
    now.valid_from, now.valid_to, was.valid_from AS was_from, was.valid_to AS was_to
FROM was FULL JOIN now USING (id, period)
WHERE status <> 'altered' OR now.valid_from IS DISTINCT FROM was_from OR now.valid_to IS DISTINCT FROM was_to"""
