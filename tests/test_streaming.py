"""Streaming output is unaffected by micro-batch boundaries, restarts and batch retries."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from pairsift.jobs.loading_sql import (
    LOADED_SCORES_SQL,
    LOADED_STUDENTS_SQL,
    MALFORMED_LINES_SQL,
)
from pairsift.streaming import (
    batches,
    ingest,
    ingest_sql,
    sheets,
    sheets_sql,
    titles,
    titles_sql,
)
from tests.support import append_part_file, to_multiset, run_sql, write_tables

STREAMS = {
    ingest.stream_line_ingest: (["roster_lines"], ingest_sql.LINES_BY_OUTCOME),
    sheets.stream_honour_sheets: (["score_sheets"], sheets_sql.QUALIFYING_SHEETS),
    sheets.stream_latest_sheet: (["score_sheets"], sheets_sql.LATEST_SHEETS),
    sheets.stream_two_feed_honour_roll: (
        ["score_sheets", "student_changes"],
        sheets_sql.ROLL_AFTER_BOTH_FEEDS,
    ),
    sheets.stream_daily_join_counts: (
        ["score_sheets"],
        sheets_sql.OUTCOMES_BY_EXAM_DAY,
    ),
    sheets.stream_key_filter: (["score_sheets"], sheets_sql.QUALIFYING_ID_FILTER_WORDS),
    titles.stream_search_match: (["title_searches"], titles_sql.SEARCH_ANSWERS),
    titles.stream_title_match: (["title_changes"], titles_sql.MATCHES_OF_ADDED_TITLES),
    titles.stream_title_match_retractions: (
        ["title_changes"],
        titles_sql.MATCHES_AFTER_CHANGES,
    ),
}


@pytest.fixture(scope="module")
def crash_once():
    """Make every stream fail once, after its second batch is written but before the checkpoint commit."""
    crashed_folders = set()

    def start_with_crash(stream, folder, handler, *args):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and folder not in crashed_folders:
                crashed_folders.add(folder)
                raise RuntimeError("crash made up for the test")

        return batches.start_batches(stream, folder, handle_and_crash, *args)

    with pytest.MonkeyPatch.context() as patched:
        for module in ingest, sheets, titles:
            patched.setattr(module, "start_batches", start_with_crash)
        yield


@pytest.fixture(scope="module")
def interrupted_runs(spark, table_rows, crash_once, tmp_path_factory):
    """Run each stream on shuffled rows in three batches, restarting for each batch and after the crash."""

    def run_stream(query, folder):
        feeds = STREAMS[query][0]
        output_dir = str(folder / "job")
        write_tables(
            folder,
            {name: rows for name, rows in table_rows.items() if name not in feeds},
        )
        for batch_index in range(3):
            for feed in feeds:
                append_part_file(
                    folder,
                    feed,
                    random.Random(1).sample(table_rows[feed], len(table_rows[feed]))[
                        batch_index::3
                    ],
                )
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="made up for the test"
                ):
                    query(spark, str(folder), output_dir)
            result = query(spark, str(folder), output_dir)
        return folder, to_multiset(result)

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_stream, query, tmp_path_factory.mktemp("stream"))
            for query in reversed(STREAMS)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_output_is_written_exactly_once(query, interrupted_runs, tables):
    _, rows = interrupted_runs[query].result()
    assert rows == run_sql(tables, STREAMS[query][1])[1]


def test_ingested_lines_are_routed_to_correct_tables(spark, interrupted_runs, tables):
    folder, _ = interrupted_runs[ingest.stream_line_ingest].result()
    job = ingest.LineIngest(spark, str(folder / "job"))
    for table, sql in (
        (job.students, LOADED_STUDENTS_SQL),
        (job.scores, LOADED_SCORES_SQL),
        (job.quarantine, MALFORMED_LINES_SQL),
    ):
        assert to_multiset(table.read()) == run_sql(tables, sql)[1]


def test_live_key_filter_rejects_mismatched_primes(spark, interrupted_runs):
    folder, _ = interrupted_runs[sheets.stream_key_filter].result()
    with pytest.raises(ValueError, match="other primes"):
        sheets.LiveKeyFilter(spark, str(folder / "job"), primes=[7919])
