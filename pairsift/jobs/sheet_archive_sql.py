"""DuckDB reference SQL for the `sheet_archive` module, using a full scan of the sheets."""

SHEETS_OF_DELETED_IDS_SQL = """
SELECT DISTINCT sheet_id, id, received_at::DATE AS day, name, byear, s1, s2, s3, sat_at, received_at
FROM score_sheets WHERE id IN (SELECT id FROM student_changes WHERE op = 'delete')"""
