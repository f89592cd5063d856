"""Export the score sheet feed as globally sorted key-value text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.domain.roster import MARK_COLUMNS
from pairsift.functions.text import format_key_value_line
from pairsift.operators.ordering import with_positions
from pairsift.sources.publish import publishing
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table
from pairsift.sources.text import write_lines


def export_sheets(sheets: DataFrame, output_folder: str) -> DataFrame:
    """Write `id TAB s1,s2,s3,name,byear` once per sheet with a non-null id; return (sheet_id, id, position, line).

    Read in file name order, the lines are sorted by `position`: by id, then sheet_id. Because sheet_id
    is part of the sort key, a skewed id can span multiple files.
    """
    line = format_key_value_line("id", *MARK_COLUMNS, "name", "byear").alias("line")
    lines = sheets.filter("id IS NOT NULL").select("sheet_id", "id", line).distinct()
    with publishing(sheets.sparkSession, output_folder) as staging_dir:
        sorted_lines = with_positions(lines, "id", "sheet_id")
        write_lines(sorted_lines, "line", staging_dir)
    return sorted_lines.select("sheet_id", "id", "position", "line")


def ordered_sheet_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full score sheet feed and return each line with its position."""
    sheets = read_table(spark, data_dir, "score_sheets")
    return export_sheets(sheets, output or new_scratch_path(spark, "export"))
