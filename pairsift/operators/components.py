"""Connected components via large-star/small-star (Kiveris et al., "Connected components in MapReduce and beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.operators.skew import ProfiledTable

# Once no node matches either predicate, every component is a star centred on its minimum node.
_IS_INTERMEDIATE_NODE = "smaller > 0 AND larger > 0"
_HAS_MULTIPLE_SMALLER_NEIGHBOURS = "smaller > 1"


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component, members) for each node linked to another; `component` is the component's minimum node."""
    nodes = _contract_to_stars(edges_df, src_col, dst_col)
    component_sizes_df = nodes.rows.filter("smaller = 0").selectExpr(
        "least", "larger + 1 AS members"
    )
    return nodes.join(component_sizes_df, "least").selectExpr(
        "node", "least AS component", "members"
    )


def component_labels(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Like `connected_components` without `members`, which saves a join."""
    return _contract_to_stars(edges_df, src_col, dst_col).rows.selectExpr(
        "node", "least AS component"
    )


def to_simple_graph(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and deduplicate edges, returning (a, b) with the smaller node first."""
    non_loop_edges_df = edges_df.filter(F.col(src_col) != F.col(dst_col))
    return non_loop_edges_df.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    ).distinct()


def _contract_to_stars(
    edges_df: DataFrame, src_col: str, dst_col: str
) -> ProfiledTable:
    """Rewire the edges until every component is a star, and return the neighbourhood statistics of each node.

    Large-star links each node's larger neighbours to its minimum neighbour; small-star does the same for its smaller ones.
    Neither step increases the edge count or needs a whole neighbourhood in one task, and two steps halve a chain.
    """
    graph = ProfiledTable.of(to_simple_graph(edges_df, src_col, dst_col), "a", "b")
    use_large_star = False
    while True:
        nodes = ProfiledTable.of(
            _neighbourhoods(graph.rows),
            "least",
            relays=F.count_if(F.expr(_IS_INTERMEDIATE_NODE)),
            forks=F.count_if(F.expr(_HAS_MULTIPLE_SMALLER_NEIGHBOURS)),
        )
        num_intermediate = nodes.measured["relays"]
        num_multi_parent = nodes.measured["forks"]
        if not num_intermediate and not num_multi_parent:
            return nodes
        use_large_star = bool(num_intermediate) and not (
            use_large_star and num_multi_parent
        )
        star_step = _large_star if use_large_star else _small_star
        graph = ProfiledTable.of(star_step(graph, nodes.rows).distinct(), "a", "b")


def _neighbourhoods(graph: DataFrame) -> DataFrame:
    """Return each node's minimum over itself and its neighbours (`least`) and its `smaller` and `larger` neighbour counts."""
    endpoints_df = graph.selectExpr("explode(array(a, b)) AS node", "a")
    return endpoints_df.groupBy("node").agg(
        F.min("a").alias("least"),
        F.expr("count_if(node <> a) AS smaller"),
        F.expr("count_if(node = a) AS larger"),
    )


def _large_star(graph: ProfiledTable, nodes: DataFrame) -> DataFrame:
    intermediate_nodes_df = nodes.filter(_IS_INTERMEDIATE_NODE).selectExpr(
        "node AS a", "least"
    )
    return graph.join(intermediate_nodes_df, "a", "left").selectExpr(
        "coalesce(least, a) AS a", "b"
    )


def _small_star(graph: ProfiledTable, nodes: DataFrame) -> DataFrame:
    multi_parent_nodes_df = nodes.filter(_HAS_MULTIPLE_SMALLER_NEIGHBOURS).selectExpr(
        "node AS b", "least"
    )
    return graph.join(multi_parent_nodes_df, "b", "left").selectExpr(
        "coalesce(least, a) AS a", "if(least < a, a, b) AS b"
    )
