"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from quayside.operators.joins import attach
from quayside.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node in its ``component``.

    The minimum node itself is omitted from the output, as are nodes that have only self-loops.
    """
    edges = (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while True:
        edges = materialize(edges, "edges")
        nodes = materialize(_aggregate_neighbours(edges), "nodes")
        if nodes.where("least < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "component")
        edges = _small_star(_large_star(edges, nodes))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.selectExpr("node AS other", "least")
    return (
        attach(edges, min_neighbours, ["other"])
        .selectExpr("node", "least AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return (
        attach(edges, min_neighbours, ["node"])
        .selectExpr("IF(other = least, node, other) AS node", "least AS other")
        .distinct()
    )
