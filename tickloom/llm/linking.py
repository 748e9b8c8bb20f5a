"""Group linked rows into connected components without materializing all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tickloom.operators.components import find_connected_components
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize


class UnionFind:
    """Task-local union-find that reduces any number of edges to one per node."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest node in its component."""
        parent = self._parent
        current = parent[nodes]
        while not np.array_equal(ancestors := parent[current], current):
            parent[current] = parent[ancestors]
            current = ancestors
        parent[nodes] = current
        return current

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def with_roots(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each row's component. Requires ``id`` and ``node``."""
    rooted_df = join_lookup(
        members,
        find_connected_components(edges),
        ["node"],
        spread_by=["id"],
        how="left",
    )
    return rooted_df.withColumn("root", coalesce("root", "node"))


def with_component_ids(rooted_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum id, which is null only if all its ids are."""
    rooted_df = materialize(rooted_df)
    # Materializing both sides lets Spark also split skewed groups that are too small to be salted.
    component_ids = materialize(
        rooted_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return join_lookup(rooted_df, component_ids, ["root"], spread_by=["id"])
