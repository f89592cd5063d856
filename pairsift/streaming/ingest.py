"""Streaming ingestion of roster lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairsift.domain.roster import (
    SCORE_FIELDS,
    SCORE_FILE,
    STUDENT_FIELDS,
    STUDENT_FILE,
    filter_malformed_lines,
    parse_roster,
    get_roster_join_side,
    filter_valid_lines,
)
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import SCHEMAS, stream_table
from pairsift.streaming.batches import BatchTable, start_batches


class LineIngest:
    """Routes incoming lines to typed tables by file name and quarantines malformed ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.students = BatchTable(
            spark, f"{folder}/students", f"line_id BIGINT, {SCHEMAS['students']}"
        )
        self.scores = BatchTable(spark, f"{folder}/scores", SCHEMAS["scores"])
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['roster_lines']}, reason STRING"
        )
        self.tallies = BatchTable(
            spark, f"{folder}/tallies", "file_name STRING, outcome STRING, count BIGINT"
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of (line_id, file_name, line)."""
        return start_batches(lines, self.folder, self._route, interval)

    def read(self) -> DataFrame:
        """Return (file_name, outcome, line_count) totals; the outcome is `loaded`, `malformed` or `ignored`."""
        return (
            self.tallies.read()
            .groupBy("file_name", "outcome")
            .sum()
            .toDF("file_name", "outcome", "line_count")
        )

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        parsed_df = parse_roster(lines)
        self.students.append(
            filter_valid_lines(parsed_df, STUDENT_FILE).select(
                "line_id", *STUDENT_FIELDS
            ),
            batch_id,
        )
        self.scores.append(
            filter_valid_lines(parsed_df, SCORE_FILE).select("line_id", *SCORE_FIELDS),
            batch_id,
        )
        self.quarantine.append(filter_malformed_lines(parsed_df), batch_id)
        outcomes_df = parsed_df.selectExpr(
            "file_name", "if(reason IS NULL, 'loaded', 'malformed') AS outcome"
        )
        ignored_df = lines.filter(get_roster_join_side().isNull()).selectExpr(
            "file_name", "'ignored' AS outcome"
        )
        self.tallies.append(
            outcomes_df.union(ignored_df).groupBy("file_name", "outcome").count(),
            batch_id,
        )


def stream_line_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all available roster lines and return line counts by file and outcome."""
    job = LineIngest(spark, output or new_scratch_path(spark, "line-ingest"))
    job.start(stream_table(spark, data_dir, "roster_lines")).awaitTermination()
    return job.read()
