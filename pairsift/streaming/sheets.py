"""Streaming jobs over score sheets, which can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsift.domain.exams import HONOUR_ROLL_FILTER, SCORE_FILTER, STUDENT_FILTER
from pairsift.domain.roster import MARK_COLUMNS
from pairsift.functions.columns import is_true
from pairsift.operators.prime_filter import (
    LARGE_PRIMES,
    PrimeFilter,
    Primes,
    build_filter_words,
)
from pairsift.operators.skew import chunked_join
from pairsift.sources.scratch import new_scratch_path
from pairsift.sources.tables import read_table, stream_table
from pairsift.streaming.batches import BatchTable, UpsertTable, start_batches

LATE_AFTER = "INTERVAL 168 HOURS"
OUTCOMES = ("late", "unmatched", "selected", "rejected")

_MARKS_SCHEMA = "s1 INT, s2 INT, s3 INT"


class HonourSheets:
    """Publishes each sheet whose marks and student qualify for the honour roll, exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = f"sheet_id BIGINT, id BIGINT, name STRING, byear INT, {_MARKS_SCHEMA}"
        self.table = BatchTable(spark, f"{folder}/sheets", schema)

    def start(
        self, sheets: DataFrame, students: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a sheet stream and a static student table. State holds only qualifying sheet ids."""
        eligible_students = students.filter(STUDENT_FILTER).select(
            "id", "name", "byear"
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(chunked_join(batch_df, eligible_students, "id"), batch_id)

        qualifying_sheets = sheets.filter(f"id IS NOT NULL AND {SCORE_FILTER}").select(
            "sheet_id", "id", *MARK_COLUMNS
        )
        return start_batches(
            qualifying_sheets.dropDuplicates(["sheet_id"]),
            self.folder,
            append_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """(sheet_id, id, name, byear, s1, s2, s3) of the sheets published so far."""
        return self.table.read()


class LatestSheets:
    """Maintains the latest sheet per id by `sat_at` (null is earliest), breaking ties by highest `sheet_id`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(
            spark, f"{folder}/latest", f"id BIGINT, sheet_id BIGINT, {_MARKS_SCHEMA}"
        )

    def start(self, sheets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a sheet stream.

        Partial aggregation reduces a hot key to one row per task before it reaches the state store.
        """
        latest_sheets = (
            sheets.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max(_recency_struct()).alias("sheet"))
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(batch_df.select("id", "sheet.*"), batch_id)

        return start_batches(
            latest_sheets, self.folder, upsert_batch, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return (id, sheet_id, s1, s2, s3) as of the last batch."""
        return self.table.read()


class LiveHonourRoll:
    """Maintains the honour roll from the student change and score sheet streams."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = f"id BIGINT, name STRING, byear INT, sheet_id BIGINT, {_MARKS_SCHEMA}"
        self.table = UpsertTable(spark, f"{folder}/roll", schema)

    def start(
        self,
        changes: DataFrame,
        sheets: DataFrame,
        students: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on both streams, with `students` as the snapshot before any change.

        State holds the latest change and latest sheet per id, regardless of arrival order. Every id
        in a batch is re-evaluated, then upserted into the honour roll or deleted from it.
        """
        change_struct = F.struct(
            "changed_at", "change_id", "op", "name", "byear"
        ).alias("change")
        events = changes.select("id", change_struct).unionByName(
            sheets.filter("id IS NOT NULL").select(
                "id", _recency_struct().alias("sheet")
            ),
            allowMissingColumns=True,
        )
        latest_events = events.groupBy("id").agg(
            F.max("change").alias("change"), F.max("sheet").alias("sheet")
        )
        initial_students = students.select(
            "id", F.struct("name", "byear").alias("starting")
        )
        current_student = F.expr(
            """CASE WHEN change IS NULL THEN starting
                    WHEN change.op <> 'delete' THEN struct(change.name, change.byear) END"""
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            affected_students = initial_students.join(
                batch_df.select("id"), "id", "left_semi"
            )
            enriched_df = batch_df.join(affected_students, "id", "left").withColumn(
                "student", current_student
            )
            updates_df = enriched_df.select("id", "student.*", "sheet.*")
            self.table.merge(
                updates_df, batch_id, delete_where=~is_true(HONOUR_ROLL_FILTER)
            )

        return start_batches(
            latest_events, self.folder, merge_batch, interval, "update"
        )

    def read(self) -> DataFrame:
        """(id, name, byear, sheet_id, s1, s2, s3) as of the last batch."""
        return self.table.read()


class DailyJoinCounts:
    """Counts sheets by exam day and join outcome. Each sheet gets the first of `OUTCOMES` that applies."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = ", ".join(["day DATE", *(f"{outcome} BIGINT" for outcome in OUTCOMES)])
        self.table = UpsertTable(spark, f"{folder}/counts", schema)

    def start(
        self, sheets: DataFrame, students: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a sheet stream and a static student table. Sheets with a null `sat_at` are dropped."""
        student_lookup = students.select("id", is_true(STUDENT_FILTER).alias("young"))
        outcome = F.expr(
            """CASE WHEN is_late THEN 'late' WHEN young IS NULL THEN 'unmatched'
                    WHEN young AND high THEN 'selected' ELSE 'rejected' END"""
        )

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            joined_df = chunked_join(batch_df, student_lookup, "id", "left")
            indicators_df = joined_df.select(
                "day",
                *[(outcome == name).cast("bigint").alias(name) for name in OUTCOMES],
            )
            totals_df = (
                indicators_df.union(self.read())
                .groupBy("day")
                .agg(*[F.sum(name).alias(name) for name in OUTCOMES])
            )
            self.table.merge(totals_df, batch_id)

        flagged_sheets = sheets.filter("sat_at IS NOT NULL").select(
            "sheet_id",
            "id",
            F.col("sat_at").cast("date").alias("day"),
            F.expr(f"received_at > sat_at + {LATE_AFTER}").alias("is_late"),
            is_true(SCORE_FILTER).alias("high"),
        )
        return start_batches(
            flagged_sheets.dropDuplicates(["sheet_id"]),
            self.folder,
            update_counts,
            interval,
        )

    def read(self) -> DataFrame:
        """Return (day, late, unmatched, selected, rejected) as of the last batch."""
        return self.table.read()


class LiveKeyFilter:
    """Maintains a membership filter of the ids that have had a sheet with honour marks."""

    def __init__(
        self, spark: SparkSession, folder: str, primes: Primes = LARGE_PRIMES
    ) -> None:
        self.folder = folder
        self.primes = list(primes)
        self.table = UpsertTable(spark, f"{folder}/filter", "word INT, bits BIGINT")
        if self.table.notes().get("primes", self.primes) != self.primes:
            raise ValueError(f"the filter in {folder} was begun with other primes")

    def start(self, sheets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a sheet stream. The state is the filter itself, so the primes bound its size."""

        def overwrite_filter(filter_words: DataFrame, batch_id: int) -> None:
            self.table.replace(
                filter_words.select("word", "bits"), batch_id, primes=self.primes
            )

        filter_words = build_filter_words(
            sheets.filter(SCORE_FILTER), "id", self.primes
        )
        return start_batches(
            filter_words, self.folder, overwrite_filter, interval, "complete"
        )

    def read(self) -> PrimeFilter:
        """Return the complete filter as of the last batch."""
        return PrimeFilter(self.primes, self.table.read())


def stream_honour_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join all available sheets to the student table and return the qualifying ones."""
    job = HonourSheets(spark, output or new_scratch_path(spark, "honour-sheets"))
    job.start(
        _read_sheet_stream(spark, data_dir), read_table(spark, data_dir, "students")
    ).awaitTermination()
    return job.read()


def stream_latest_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available sheets and return the latest one for each id."""
    job = LatestSheets(spark, output or new_scratch_path(spark, "latest-sheets"))
    job.start(_read_sheet_stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_two_feed_honour_roll(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available student changes and sheets, and return the honour roll."""
    job = LiveHonourRoll(spark, output or new_scratch_path(spark, "live-roll"))
    changes = stream_table(spark, data_dir, "student_changes")
    students = read_table(spark, data_dir, "students")
    job.start(changes, _read_sheet_stream(spark, data_dir), students).awaitTermination()
    return job.read()


def stream_daily_join_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the late, unmatched, selected and rejected sheets for each exam day."""
    job = DailyJoinCounts(spark, output or new_scratch_path(spark, "daily-counts"))
    job.start(
        _read_sheet_stream(spark, data_dir), read_table(spark, data_dir, "students")
    ).awaitTermination()
    return job.read()


def stream_key_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the membership filter of ids with a qualifying sheet so far, and return its bitset words."""
    job = LiveKeyFilter(spark, output or new_scratch_path(spark, "live-filter"))
    job.start(_read_sheet_stream(spark, data_dir)).awaitTermination()
    return job.read().words


def _read_sheet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "score_sheets")


def _recency_struct() -> Column:
    """Pack a sheet into a struct that sorts by recency, so that `max` selects the latest sheet."""
    return F.struct("sat_at", "sheet_id", *MARK_COLUMNS)
