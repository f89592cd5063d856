"""Tests for the end-to-end and staged title matching jobs on a folder of text files."""

from collections import Counter

import pytest

from pairsift.cli import main
from pairsift.jobs.title_match import (
    run_ngram_stage,
    run_posting_stage,
    run_staged_title_match,
    run_title_match,
)
from pairsift.sources.publish import IncompleteOutputError
from tests.awkward_rows import X_TITLES, Y_TITLES
from tests.support import (
    to_multiset,
    count_qgrams,
    brute_force_similar_pairs,
    read_output_lines,
    read_rows,
    split_title_sides,
    snapshot_mtimes,
    write_text_files,
)

FILES = {"s1.txt": X_TITLES[:10], "s2.txt.old": X_TITLES[5:], "s2.txt": Y_TITLES}
SIDES = split_title_sides(
    [(0, name, line) for name, lines in FILES.items() for line in lines]
)
MATCHES = [pair for pair in brute_force_similar_pairs(*SIDES) if pair[-1] > 0]
MATCH_LINES = sorted(f"{x} {y}\t{float(distance)}" for x, y, _, _, distance in MATCHES)


@pytest.fixture
def lists(tmp_path):
    return write_text_files(tmp_path / "in", FILES)


def test_writes_matches_as_text_and_fails_if_output_exists(spark, lists, tmp_path):
    assert to_multiset(
        run_title_match(spark, lists, str(tmp_path / "out"))
    ) == to_multiset(MATCHES)
    assert sorted(read_output_lines(tmp_path / "out" / "final")) == MATCH_LINES
    with pytest.raises(FileExistsError):
        run_title_match(spark, lists, str(tmp_path / "out"))


def test_stages_write_ngrams_then_chunked_posting_lists(spark, lists, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(IncompleteOutputError):
        run_posting_stage(spark, output_dir)
    expected_ngrams = [
        (side, entry, gram, n)
        for side, entries in zip("XY", SIDES, strict=True)
        for entry in entries
        for gram, n in count_qgrams(entry).items()
    ]
    assert to_multiset(run_ngram_stage(spark, lists, output_dir)) == to_multiset(
        expected_ngrams
    )

    postings = run_posting_stage(spark, output_dir, chunk_rows=4).collect()
    assert to_multiset(
        [(row.side, row.entry, row.gram, row.n) for row in postings]
    ) == to_multiset(expected_ngrams)
    posting_lengths = Counter((gram, side) for side, _, gram, _ in expected_ngrams)
    chunk_sizes = Counter(
        (gram, side, position // 4)
        for (gram, side), length in posting_lengths.items()
        for position in range(length)
    )
    assert Counter((row.gram, row.side, row.chunk) for row in postings) == chunk_sizes
    for row in postings:
        own_length, other_length = (
            posting_lengths[row.gram, side]
            for side in sorted("XY", key=row.side.__ne__)
        )
        assert (row.chunks, row.other_chunks) == (
            (own_length + 3) // 4,
            (other_length + 3) // 4,
        )


def test_restart_resumes_without_input_ignores_partial_output_and_is_idempotent(
    spark, lists, tmp_path
):
    output_dir = tmp_path / "out"
    missing_input = str(tmp_path / "gone")
    assert main(["title-grams", lists, str(output_dir)]) == 0
    first_stage_mtimes = snapshot_mtimes(output_dir / "intermediate1")
    # Simulate partial output left behind by killed writers.
    write_text_files(
        output_dir,
        {
            "intermediate2/part-0.parquet": ["torn"],
            "final/part-0.txt": ["stale pair\t0.1"],
        },
    )

    assert to_multiset(
        run_staged_title_match(spark, missing_input, str(output_dir))
    ) == to_multiset(MATCHES)
    assert sorted(read_output_lines(output_dir / "final")) == MATCH_LINES
    assert snapshot_mtimes(output_dir / "intermediate1") == first_stage_mtimes

    final_mtimes = snapshot_mtimes(output_dir)
    assert to_multiset(
        run_staged_title_match(spark, missing_input, str(output_dir))
    ) == to_multiset(MATCHES)
    assert snapshot_mtimes(output_dir) == final_mtimes


def test_cli_imports_folder_and_runs_named_query(spark, lists, tmp_path):
    tables_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "out")
    assert main(["import-lines", lists, f"{tables_dir}/title_lines.parquet"]) == 0
    ordered_lines = [(name, line) for name in sorted(FILES) for line in FILES[name]]
    assert sorted(read_rows(tables_dir, "title_lines")) == [
        (line_number, *row) for line_number, row in enumerate(ordered_lines, 1)
    ]

    assert (
        main(
            [
                "query",
                "plans.input_checks.title_list_check",
                tables_dir,
                "--result",
                result_dir,
            ]
        )
        == 0
    )
    assert [
        row.entries for row in sorted(spark.read.parquet(result_dir).collect())
    ] == list(map(len, SIDES))
    assert main(["query", "plans.titles.no_such_query", tables_dir]) == 1
