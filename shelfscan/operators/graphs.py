"""Iterative graph algorithms. Both shorten long paths geometrically and materialize each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfscan.operators.joins import skew_join
from shelfscan.sources.scratch import materialize


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each node, given (`node`, `parent`) rows with one parent per node.

    Both are null if the path leads into a cycle. Uses pointer jumping: each iteration resolves at least the
    unresolved node closest to a root, so an iteration that makes no progress means only cyclic paths remain.
    """
    unresolved = materialize(
        parents.selectExpr(
            "node", "parent", "parent AS ancestor", "1L AS depth", "false AS settled"
        ),
        "walks",
    )
    resolved = unresolved.limit(0)
    unresolved_count = unresolved.count()
    while unresolved_count:
        ancestors = unresolved.unionByName(resolved).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS further_depth",
            "settled AS further_settled",
        )
        updated = unresolved.join(ancestors, "ancestor", "left").selectExpr(
            "node",
            "parent",
            "coalesce(further, ancestor) AS ancestor",
            "depth + coalesce(further_depth, 0) AS depth",
            "coalesce(further_settled, true) AS settled",
        )
        updated = materialize(updated, "walks")
        resolved = resolved.unionByName(updated.filter("settled"))
        unresolved = updated.filter("NOT settled")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count == previous_count:
            break
    return resolved.unionByName(unresolved).selectExpr(
        "node",
        "parent",
        "if(settled, ancestor, NULL) AS root",
        "if(settled, depth, NULL) AS depth",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbours = symmetric_edges.groupBy("node").agg(
        expr("min(least(node, neighbour)) AS low")
    )
    return skew_join(
        symmetric_edges.filter("neighbour > node"), min_neighbours, "node", "inner"
    ).selectExpr("neighbour AS high", "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_join(edges, min_neighbours, "high", "inner")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < node) AS inner_node"))
    )
    return nodes.filter("inner_node").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given a two-column edge list without self-loops.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and neighbours are aggregated without collecting adjacency lists.
    """
    canonical_edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(canonical_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()
