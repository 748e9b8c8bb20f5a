"""Connected components of a graph of any size and diameter.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It never increases the edge count and converges in a
logarithmic number of iterations.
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
    when,
)

from tickloom.operators.skew import join_lookup
from tickloom.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its component, omitting the roots.

    ``edges`` must have two columns of the same sortable type. Edge direction is ignored.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(oriented.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _with_min_neighbour(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of each edge's ``join_key`` endpoint."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    return join_lookup(
        edges, min_neighbours, [join_key], spread_by=["node", "root"], how=how
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum node of its neighbourhood."""
    with_min = _with_min_neighbour(edges, "root", "left")
    return with_min.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum node among them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min = _with_min_neighbour(edges, "node", "inner")
    return with_min.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf with one lower neighbour or has only higher neighbours."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.sum("is_upper").alias("down"), count("*").alias("all")
    )
    return degrees.where((col("down") > 0) & (col("all") > 1)).isEmpty()
