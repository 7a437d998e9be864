"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, explode, expr, least

from backthen.operators.skew import salted_join
from backthen.stores.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(id, component)` for every edge endpoint, labelled with its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, the edge count
    never grows, and a high-degree node's edges are never collected in a single task.
    """
    normalized = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS other"
    )
    distinct_edges = materialize(normalized.distinct(), "links")
    edges = distinct_edges.filter("id != other")
    self_loops = distinct_edges.filter("id = other")
    while True:
        min_neighbours, converged = _min_neighbours(edges.union(self_loops))
        if converged:
            return min_neighbours.toDF("id", "component")
        edges = materialize(_small_star(_large_star(edges, min_neighbours)), "links")


def _min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum id among each node and its neighbours, and a convergence flag.

    The graph has converged when every component is a star centred on its minimum id, that is, when
    no node with a smaller neighbour has a second neighbour. The flag is materialized rather than
    observed: in Spark 4.1 an `Observation` stops the session's ML models from serialising.
    """
    unconverged = bool_or(col("other") < col("id")) & (
        count_if(expr("id != other")) > 1
    )
    nodes = (
        edges.union(edges.select("other", "id"))
        .groupBy("id")
        .agg(F.min(least("id", "other")).alias("lowest"), unconverged.alias("tangled"))
    )
    nodes = materialize(nodes, "lowest")
    return nodes.drop("tangled"), nodes.filter("tangled").isEmpty()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS id", "id AS other")
    rewired = salted_join(reversed_edges, min_neighbours, "id", spread_by="other")
    return rewired.selectExpr("other AS id", "lowest AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("id").agg(F.min("other").alias("lowest"))
    rewired = salted_join(edges, min_neighbours, "id", spread_by="other").select(
        explode(array("id", "other")).alias("id"), col("lowest").alias("other")
    )
    return rewired.filter("id != other").distinct()
