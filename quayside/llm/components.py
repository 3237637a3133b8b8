"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Neither step collects adjacency lists: each needs only the minimum neighbour, which is aggregated before
the shuffle and joined back. Every iteration is written to shared storage to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.operators.joins import lookup_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "high")
    new_edges = lookup_join(edges, min_neighbours, ["high"], "inner").selectExpr(
        "explode(array(high, low)) AS high", "lowest AS low"
    )
    return new_edges.filter("high > low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from ``(left, right)`` edges, where ``component`` is the smallest reachable node.

    The smallest node of each component is omitted. Self-loops, duplicate edges and edges with a null are ignored.
    The result is materialised to shared storage.
    """
    edges = input_edges.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = store(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
