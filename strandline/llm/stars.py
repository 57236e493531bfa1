"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each edge is stored once, as (high, low). Both steps aggregate a minimum per node and attach it with a broadcast
or salted join, so no task collects all neighbours of a high-degree node, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from strandline.plans.skew import lookup_join
from strandline.plans.workspace import materialize_table


def _with_min_neighbour(edges: DataFrame, endpoint_col: str, n_edges: int) -> DataFrame:
    """Add a `least` column holding the minimum of the node in `endpoint_col` and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    joined = lookup_join(
        edges, min_neighbours, [endpoint_col], edges.columns, "left", at_most=n_edges
    )
    return joined.withColumn("least", coalesce("least", endpoint_col))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low", n_edges).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "high", n_edges).selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.where("hangs = 1 AND degree > 1").count() == 0


def star_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another, labelling components by their minimum node id."""
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize_table(oriented.where("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        n_edges = edges.count()
        edges = materialize_table(
            _small_star(_large_star(edges, n_edges), n_edges).distinct(), "edges"
        )
    return edges.union(edges.selectExpr("low AS high", "low").distinct()).toDF(
        "node", "component"
    )
