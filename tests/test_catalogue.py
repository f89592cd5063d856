"""Tests that the catalogue selects the same canonical titles as a sequential greedy pass."""

import random
from collections import Counter, defaultdict

import pytest

from pairsift import cli, greedy_representatives
from pairsift.functions.text import TRIM_CHARS
from pairsift.jobs import catalogue
from pairsift.operators import representatives
from pairsift.sources.tables import create_small_df
from tests.awkward_rows import THRESHOLD_PAIR
from tests.support import (
    to_multiset,
    brute_force_similar_pairs,
    read_output_lines,
    record_return_values,
    create_input_df,
    write_tables,
    write_text_files,
)


def assign_representatives(nodes, edges):
    """Map each node to the earliest adjacent representative selected so far, or to itself if there is none."""
    neighbours, selected, assignments = defaultdict(set), [], {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        assignments[node] = next(
            (candidate for candidate in selected if candidate in neighbours[node]), node
        )
        selected += [node] * (assignments[node] == node)
    return assignments


def brute_force_catalogue(lines, reviews):
    counts = Counter(
        line.strip(TRIM_CHARS) for line in lines if len(line.strip(TRIM_CHARS)) > 1
    )
    votes = Counter()
    for _, x, y, is_same in reviews:
        votes[tuple(sorted([x.strip(TRIM_CHARS), y.strip(TRIM_CHARS)]))] += {
            True: 1,
            False: -1,
            None: 0,
        }[is_same]
    similar_pairs = [
        (x, y)
        for x, y, *_ in brute_force_similar_pairs(counts, counts)
        if x < y and votes[x, y] == 0
    ]
    canonical_by_title = assign_representatives(
        sorted(counts, key=lambda title: (-counts[title], title)),
        [*similar_pairs, *+votes],
    )
    return [
        (title, canonical_by_title[title], count) for title, count in counts.items()
    ]


def test_greedy_representatives_handles_random_edges_hubs_and_long_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(representatives, "MOST_WALKED_LINKS", 700)
    walk_results = record_return_values(monkeypatch, representatives, "_walk")
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)] + [
        (node, 2000) for node in range(0, 1000, 9)
    ]
    edges += [(node + 1, node) for node in range(100, 1100)]
    result_df = greedy_representatives(
        create_small_df(spark, [*edges, (1, None)], "x INT, y INT"), "x", "y"
    )
    assert to_multiset(result_df) == to_multiset(
        row
        for row in assign_representatives(range(2001), edges).items()
        if row[0] != row[1]
    )
    assert 1 < len(walk_results) < 5


def test_reviews_override_distance_and_output_is_atomic_and_write_once(
    spark, table_rows, tmp_path, monkeypatch
):
    lines = [line for _, _, line in table_rows["title_lines"]] + [
        "Far_apart",
        "Far_apart",
        "Nothing_alike",
    ]
    reviews = table_rows["title_reviews"] + [
        (-1, " Nothing_alike", "Far_apart", True),
        (-2, "acaba", "abaca", False),
    ]
    reviews += [
        (-3, "Far_apart", "Not_listed", True),
        (-4, "bacab", "abaca", False),
        (-5, "abaca", "bacab", True),
    ]
    input_dir = write_text_files(
        tmp_path / "lists", {"s1.txt": lines[::2], "s2.txt": lines[1::2]}
    )
    output_dir = tmp_path / "out" / "catalogue"

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalogue, "write_lines", lambda *_: 1 / 0)
        small_input_dir = write_text_files(tmp_path / "few", {"s1.txt": ["One_title"]})
        catalogue.run_title_catalogue(
            spark,
            small_input_dir,
            create_input_df(spark, "title_reviews", []),
            str(output_dir),
        )
    assert list(output_dir.parent.iterdir()) == []

    tables_dir = write_tables(tmp_path, {"title_reviews": reviews})
    command = [
        "title-catalogue",
        input_dir,
        f"{tables_dir}/title_reviews.parquet",
        str(output_dir),
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    expected = brute_force_catalogue(lines, reviews)
    canonical_by_title = {title: canonical for title, canonical, _ in expected}
    assert [
        canonical_by_title[title] for title in ("Nothing_alike", "acaba", "bacab")
    ] == ["Far_apart", "acaba", "abaca"]
    assert canonical_by_title[THRESHOLD_PAIR[1]] == THRESHOLD_PAIR[0]
    assert to_multiset(catalogue.read_catalogue(spark, str(output_dir))) == to_multiset(
        expected
    )
    assert sorted(read_output_lines(output_dir / catalogue.TITLES_DIR)) == sorted(
        set(canonical_by_title.values())
    )
    assert to_multiset(
        spark.read.parquet(str(output_dir / catalogue.REDIRECTS_DIR))
    ) == to_multiset(r for r in expected if r[0] != r[1])
