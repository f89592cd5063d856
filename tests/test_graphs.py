"""Test connected components and one-to-one matching against sequential reference implementations."""

import random

import pytest

from pairsift import connected_components, greedy_matching
from pairsift.operators import matching
from pairsift.sources.tables import create_small_df
from tests.support import to_multiset, brute_force_greedy_matching, record_return_values


def test_connected_components_on_chain_star_and_degenerate_edges(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(2000, leaf) for leaf in range(1000, 1400)]
    degenerate_edges = [(5001, 5000), (5000, 5001), (6000, 6000), (7000, None)]
    edges_df = create_small_df(
        spark, chain_edges + star_edges + degenerate_edges, "p BIGINT, q BIGINT"
    )
    result_df = connected_components(edges_df, "p", "q")
    components = [range(301), [*range(1000, 1400), 2000], [5000, 5001]]
    assert to_multiset(result_df) == to_multiset(
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ]
    )


def test_connected_components_on_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(400)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        create_small_df(spark, edges, "p BIGINT, q BIGINT"), "p", "q"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
            if len(component) > 1
        ]
    )


@pytest.mark.parametrize("chain_length", [120, 14, 0])
def test_greedy_matching_equals_sequential_reference(spark, chain_length):
    rng = random.Random(chain_length)
    random_edges = {
        (rng.randrange(6), f"y{rng.randrange(6)}"): rng.randrange(3) for _ in range(12)
    }
    chain_edges = {(100 + (i + 1) // 2, f"z{i // 2}"): i for i in range(chain_length)}
    pairs = [(x, y, cost) for (x, y), cost in (random_edges | chain_edges).items()]
    pairs_df = create_small_df(spark, pairs, "x INT, y STRING, cost INT")
    result_df = greedy_matching(pairs_df, "x", "y", ["cost"])
    assert to_multiset(result_df) == to_multiset(
        brute_force_greedy_matching(pairs, key=lambda pair: (pair[2], pair[0], pair[1]))
    )


def test_stalled_component_is_matched_sequentially_in_bounded_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "MOST_WALKED_PAIRS", 300)
    monkeypatch.setattr(matching, "STALLED_SHARE", 0.2)
    sequential_results = record_return_values(monkeypatch, matching, "_walk")
    rng = random.Random(3)
    chain_edges = {((i + 1) // 2, f"y{i // 2}"): i for i in range(800)}
    random_edges = {
        (rng.randrange(450), f"y{rng.randrange(450)}"): rng.randrange(800)
        for _ in range(300)
    }
    pairs = [(x, y, cost) for (x, y), cost in (random_edges | chain_edges).items()]
    result_df = greedy_matching(
        create_small_df(spark, pairs, "x INT, y STRING, cost INT"), "x", "y", ["cost"]
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_greedy_matching(pairs, key=lambda pair: (pair[2], pair[0], pair[1]))
    )
    num_ranges = sequential_results[0].rdd.getNumPartitions()
    assert 1 < len(sequential_results) <= num_ranges
