"""Scalable connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from quaytally.session import materialize_as_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with its smallest reachable node as `component`.

    The smallest node of each component is omitted, and edges with a null endpoint are ignored.
    Each step connects nodes to the smallest node within two hops, so long chains converge in few
    iterations. High-degree nodes only pass through aggregations and a join whose skewed partitions
    adaptive query execution can split.
    """
    edges = raw_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize_as_table(edges.distinct())
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        nodes = materialize_as_table(
            symmetric_edges.groupBy("node").agg(
                least("node", F.min("other")).alias("lowest"),
                expr("min(other) < node AND count(*) > 1").alias("unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        edges = step(edges, nodes).filter("a <> b")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes, expr("b = node")).selectExpr("a", "lowest AS b")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(nodes, expr("a = node"))
    return joined.selectExpr("IF(b = lowest, a, b) AS a", "lowest AS b")
