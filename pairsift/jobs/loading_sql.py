"""DuckDB reference SQL for the `loading` module."""

from pairsift.domain.shared_sql import ROSTER_CTES

LOADED_STUDENTS_SQL = (
    f"WITH {ROSTER_CTES} SELECT line_id, id, name, byear FROM student_lines"
)

LOADED_SCORES_SQL = (
    f"WITH {ROSTER_CTES} SELECT line_id, id, s1, s2, s3, extra FROM score_lines"
)

MALFORMED_LINES_SQL = f"""
WITH {ROSTER_CTES}
SELECT line_id, file_name, line,
    CASE WHEN line = '' THEN 'empty'
         WHEN if(file_name = 'student.csv', len(f) <> 3, len(f) < 4) THEN 'field_count'
         WHEN id IS NULL THEN 'bad_id' ELSE 'bad_number' END AS reason
FROM roster ANTI JOIN valid_lines USING (line_id)
WHERE file_name IN ('student.csv', 'score.csv')"""
