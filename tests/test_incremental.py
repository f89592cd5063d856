"""Test that incremental results match a full recompute when the change feed is split, reordered or replayed."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pairsift.domain.exams import HONOUR_ROLL_FILTER, STUDENT_FILTER
from pairsift.domain.shared_sql import CHANGED_STUDENTS_CTES, LATEST_SCORES_CTE
from pairsift.functions.text import TRIM_CHARS
from pairsift.incremental.persons import PersonMapping
from pairsift.incremental.register import CountingFilter, HonourRoll, StudentRegister
from pairsift.incremental.register_sql import CHANGED_REGISTER_SQL
from pairsift.incremental.scores import CurrentScores
from pairsift.incremental.scores_sql import CURRENT_SCORES_SQL
from pairsift.incremental.titles import NgramIndex, TitleMatches
from pairsift.operators.prime_filter import MEDIUM_PRIMES
from pairsift.plans.identity import resolve_persons
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table
from tests.support import (
    to_multiset,
    count_qgrams,
    brute_force_similar_pairs,
    run_sql,
    split_title_sides,
    snapshot_mtimes,
    create_input_df,
)

INPUTS = {
    PersonMapping: (["students"], "student_changes"),
    TitleMatches: (["title_lines"], "title_changes"),
    NgramIndex: (["title_lines"], "title_changes"),
    HonourRoll: (["students", "scores"], "student_changes"),
    CountingFilter: (["students"], "student_changes"),
    StudentRegister: (["students"], "student_changes"),
    CurrentScores: (["scores"], "score_sheets"),
}


@pytest.fixture(scope="module")
def updated(spark, tables, table_rows, tmp_path_factory):
    """Yield a lookup of materialized views by class, each updated with the newer half of its feed, the older half, then a full replay."""

    def build_and_update(view_cls, store_dir):
        initial_tables, feed_name = INPUTS[view_cls]
        view_cls(spark, str(store_dir)).create(
            *(read_table(spark, tables, name) for name in initial_tables)
        )
        rows = sorted(
            table_rows[feed_name], key=lambda row: (row[-2] or row[-1], row[0])
        )
        for batch in rows[len(rows) // 2 :], rows[: len(rows) // 2]:
            view_cls(spark, str(store_dir)).apply(
                create_input_df(spark, feed_name, batch)
            )
        version_mtimes = snapshot_mtimes(store_dir / "versions")
        diff_df = view_cls(spark, str(store_dir)).apply(
            read_table(spark, tables, feed_name)
        )
        assert diff_df is None or diff_df.isEmpty()
        assert snapshot_mtimes(store_dir / "versions") == version_mtimes
        return view_cls(spark, str(store_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {
            view_cls: pool.submit(
                build_and_update, view_cls, tmp_path_factory.mktemp("store")
            )
            for view_cls in INPUTS
        }
        yield lambda view_cls: futures[view_cls].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def changed_sides(table_rows):
    sides = split_title_sides(table_rows["title_lines"])
    for _, file_name, op, line, *_ in sorted(
        table_rows["title_changes"], key=lambda row: (row[4], row[0])
    ):
        side = sides[file_name == "s2.txt"]
        (side.discard if op == "remove" else side.add)(line.strip(TRIM_CHARS))
    return sides


def test_student_register(updated, tables):
    assert (
        to_multiset(updated(StudentRegister).read())
        == run_sql(tables, CHANGED_REGISTER_SQL)[1]
    )


def test_current_scores_and_quarantined_rows(updated, tables, table_rows):
    current_scores = updated(CurrentScores)
    assert to_multiset(current_scores.read()) == run_sql(tables, CURRENT_SCORES_SQL)[1]
    incomplete_rows = {
        row for row in table_rows["score_sheets"] if None in (row[1], *row[4:])
    }
    assert to_multiset(current_scores.quarantined()) == to_multiset(incomplete_rows)


def test_honour_roll(updated, tables):
    reference_sql = f"""WITH {CHANGED_STUDENTS_CTES}, {LATEST_SCORES_CTE}
        SELECT id, name, byear FROM changed_students JOIN last_scores USING (id) WHERE {HONOUR_ROLL_FILTER}"""
    assert to_multiset(updated(HonourRoll).read()) == run_sql(tables, reference_sql)[1]


def test_person_mapping(updated):
    expected_df = resolve_persons(updated(StudentRegister).read()).select(
        "id", "person_id"
    )
    assert to_multiset(updated(PersonMapping).read()) == to_multiset(expected_df)


def test_counting_filter(updated, tables):
    words = updated(CountingFilter).read().words.collect()
    _, member_rows = run_sql(
        tables, f"SELECT id FROM ({CHANGED_REGISTER_SQL}) WHERE {STUDENT_FILTER}"
    )
    set_bits = {
        32 * word_index + bit
        for word_index, bits in words
        for bit in range(32)
        if bits >> bit & 1
    }
    assert set_bits == {
        key % prime for (key,) in member_rows for prime in MEDIUM_PRIMES
    }


def test_ngram_index(updated, changed_sides):
    assert to_multiset(updated(NgramIndex).read()) == to_multiset(
        (side, title, ngram, count)
        for side, titles in zip("XY", changed_sides, strict=True)
        for title in titles
        for ngram, count in count_qgrams(title).items()
    )


def test_title_matches(updated, changed_sides):
    expected = [
        (x, y, distance)
        for x, y, _, _, distance in brute_force_similar_pairs(*changed_sides)
        if distance
    ]
    assert to_multiset(updated(TitleMatches).read()) == to_multiset(expected)


def test_interrupted_update_can_be_retried(spark, tables, tmp_path, monkeypatch):
    students_df, scores_df, changes_df = (
        read_table(spark, tables, name)
        for name in ("students", "scores", "student_changes")
    )
    roll = HonourRoll(spark, str(tmp_path))
    roll.create(students_df, scores_df)
    rows_before = to_multiset(roll.read())
    original_merge = VersionedStore.merge

    def interrupt_roll_merge(store, name, *args, **kwargs):
        if name == "roll":
            raise KeyboardInterrupt
        return original_merge(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedStore, "merge", interrupt_roll_merge)
        roll.apply(changes_df)
    reopened_roll = HonourRoll(spark, str(tmp_path))
    assert to_multiset(reopened_roll.read()) == rows_before
    assert (1, "removed", "Ann", 1990) in to_multiset(reopened_roll.apply(changes_df))
