"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, long paths shrink geometrically, and a node's neighbours are only ever aggregated to
their minimum, so a giant component does not cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmanac.operators.relational import skew_join
from postalmanac.sinks.scratch import write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to its ``component``, the smallest node in it.

    The result omits isolated nodes and the smallest node of each component.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    graph = write_scratch(oriented_edges.distinct(), "edges")
    while not _is_star_forest(graph.rows):
        previous = graph
        graph = write_scratch(_small_star(_large_star(graph.rows)), "edges")
        previous.discard()
    return graph.rows.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    bounds = neighbours.agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return bounds.filter("lowest < node AND lowest != highest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = skew_join(edges, min_neighbours, "other", "left")
    return joined.selectExpr("node", "coalesce(lowest, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        skew_join(edges, min_neighbours, "node")
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )
