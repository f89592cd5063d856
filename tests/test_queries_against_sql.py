"""Test that every query expressible in SQL returns exactly the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pairsift.incremental import history as stored_history
from pairsift.incremental import history_sql as stored_history_sql
from pairsift.incremental import (
    persons,
    persons_sql,
    register,
    register_sql,
    scores,
    scores_sql,
)
from pairsift.incremental import titles as stored_titles
from pairsift.incremental import titles_sql as stored_titles_sql
from pairsift.jobs import (
    export,
    export_sql,
    loading,
    loading_sql,
    sheet_archive,
    sheet_archive_sql,
)
from pairsift.learning import reviews, reviews_sql
from pairsift.plans import (
    filters,
    filters_sql,
    history,
    history_sql,
    identity,
    identity_sql,
    input_checks,
    input_checks_sql,
    joins,
    joins_sql,
    title_reports,
    title_reports_sql,
)
from pairsift.streaming import history as history_stream
from pairsift.streaming import ingest, ingest_sql, sheets, sheets_sql
from pairsift.streaming import titles as title_streams
from pairsift.streaming import titles_sql as title_streams_sql
from tests.support import to_multiset, get_physical_plan, run_sql

REFERENCE_SQL_BY_QUERY = {
    loading.load_student_file: loading_sql.LOADED_STUDENTS_SQL,
    loading.load_score_file: loading_sql.LOADED_SCORES_SQL,
    loading.malformed_line_quarantine: loading_sql.MALFORMED_LINES_SQL,
    input_checks.tagged_roster_records: input_checks_sql.TAGGED_RECORDS,
    input_checks.repeated_key_check: input_checks_sql.DUPLICATE_IDS,
    input_checks.title_list_check: input_checks_sql.TITLE_LIST_COUNTS,
    export.ordered_sheet_export: export_sql.ORDERED_SHEET_LINES_SQL,
    joins.filtered_key_join: joins_sql.QUALIFYING_SCORE_LINES,
    joins.sort_merge_key_join: joins_sql.QUALIFYING_SCORE_LINES,
    joins.last_score_lookup_join: joins_sql.ROLL_BY_LAST_SCORE,
    joins.screened_sheet_join: joins_sql.HONOUR_ROLL_SHEETS,
    joins.order_line_filtered_join: joins_sql.RETURNED_URGENT_LINES,
    joins.last_score_per_student: joins_sql.LAST_SCORE_PER_ID,
    joins.cogroup_by_student: joins_sql.RECORDS_PER_ID,
    joins.unmatched_ids: joins_sql.UNMATCHED_IDS,
    joins.join_funnel_by_birth_year: joins_sql.FUNNEL_BY_BIRTH_YEAR,
    joins.cutoff_sweep: joins_sql.ROLL_SIZE_BY_CUTOFFS,
    joins.hot_key_sheet_join: joins_sql.SHEETS_WITH_STUDENTS,
    joins.many_to_many_sheet_join: joins_sql.SHEET_GAINS,
    joins.heaviest_join_keys: joins_sql.HEAVIEST_IDS,
    history.honour_roll_history: history_sql.HONOUR_ROLL_PERIODS,
    history.honour_roll_turnover: history_sql.ROLL_SIZE_BY_DAY,
    history.sheet_register_as_of: history_sql.SHEETS_WITH_AS_OF_RECORDS,
    sheet_archive.archive_sheet_lookup: sheet_archive_sql.SHEETS_OF_DELETED_IDS_SQL,
    filters.key_filter_build: filters_sql.ID_FILTER_WORDS,
    filters.qualified_filter_build: filters_sql.QUALIFIED_FILTER_WORDS,
    filters.key_filter_probe: filters_sql.STUDENTS_AGAINST_SCORE_FILTERS,
    filters.mutual_filter_survivors: filters_sql.SURVIVING_ROWS,
    filters.filter_variant_comparison: filters_sql.SURVIVORS_BY_SETUP,
    filters.mutual_filter_fixpoint: filters_sql.SHRINKING_SET_SIZES,
    filters.daily_filter_merge: filters_sql.FILTER_FILL_BY_DAY,
    title_reports.gram_workload: title_reports_sql.GRAM_JOIN_SIZES,
    title_reports.given_pair_distances: title_reports_sql.REVIEWED_PAIR_DISTANCES,
    title_reports.match_gram_differences: title_reports_sql.GRAMS_DIFFERING_IN_MATCHES,
    title_reports.distance_threshold_sweep: title_reports_sql.MATCHES_BY_THRESHOLD,
    identity.sheet_name_check: identity_sql.NAME_CHECK_RESULTS,
    identity.sheet_identity_recovery: identity_sql.RECOVERED_STUDENTS,
    identity.duplicate_student_pairs: identity_sql.DUPLICATE_STUDENTS,
    identity.merged_student_honour_roll: identity_sql.HONOUR_ROLL_BY_PERSON,
    register.student_upsert: register_sql.CHANGED_REGISTER_SQL,
    register.honour_roll_refresh: register_sql.ROLL_DIFF_SQL,
    register.key_filter_refresh: register_sql.CHANGED_HIT_COUNTS_SQL,
    persons.person_mapping_refresh: persons_sql.CHANGED_PERSONS_SQL,
    stored_history.honour_roll_history_refresh: stored_history_sql.REVISED_PERIODS_SQL,
    scores.score_upsert: scores_sql.CURRENT_SCORES_SQL,
    stored_titles.gram_index_refresh: stored_titles_sql.NGRAM_INDEX_DIFF_SQL,
    stored_titles.title_match_refresh: stored_titles_sql.MATCHES_BEFORE_AND_AFTER_SQL,
    ingest.stream_line_ingest: ingest_sql.LINES_BY_OUTCOME,
    sheets.stream_honour_sheets: sheets_sql.QUALIFYING_SHEETS,
    sheets.stream_latest_sheet: sheets_sql.LATEST_SHEETS,
    sheets.stream_two_feed_honour_roll: sheets_sql.ROLL_AFTER_BOTH_FEEDS,
    sheets.stream_daily_join_counts: sheets_sql.OUTCOMES_BY_EXAM_DAY,
    sheets.stream_key_filter: sheets_sql.QUALIFYING_ID_FILTER_WORDS,
    history_stream.stream_honour_roll_history: history_sql.HONOUR_ROLL_PERIODS,
    title_streams.stream_search_match: title_streams_sql.SEARCH_ANSWERS,
    title_streams.stream_title_match: title_streams_sql.MATCHES_OF_ADDED_TITLES,
    title_streams.stream_title_match_retractions: title_streams_sql.MATCHES_AFTER_CHANGES,
    reviews.learn_distance_threshold: reviews_sql.THRESHOLD_SCORES_SQL,
    reviews.learn_gram_weights: reviews_sql.NGRAM_WEIGHTS_SQL,
    reviews.title_match_evidence: reviews_sql.EVIDENCE_PER_MATCH_SQL,
}


@pytest.fixture(scope="module")
def running(request, spark, tables):
    """Yield a future for each selected query. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, tables)
        return result_df.columns, to_multiset(result_df), get_physical_plan(result_df)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(query, running, tables):
    columns, rows, plan = running[query].result()
    assert rows, "the tables should give every query something to return"
    assert (columns, rows) == run_sql(tables, REFERENCE_SQL_BY_QUERY[query])
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
