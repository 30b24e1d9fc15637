"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.session import materialize


class UnionFind:
    """Vectorised union-find over ids. Lets a task emit components instead of a possibly quadratic number of edges."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair, given as indices into the original ``ids`` array."""
        left = self._nodes[left]
        right = self._nodes[right]
        while True:
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in the component of each input id."""
        return self._ids[self._roots[self._nodes]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node``: the smallest id reachable through ``edges``.

    Every edge (``node``, ``smaller``) must satisfy ``smaller < node``. The smallest node of each component is
    omitted from the result.

    Each iteration connects a node's smaller neighbours to its minimum neighbour, then redirects every edge to its
    target's minimum neighbour (pointer jumping), roughly halving every path. This repeats until every component is
    a star. A star's centre is only ever used as a join key between two materialised tables, so Spark's skew join
    handling can split it if it becomes a hot key.
    """
    node = F.col("node")
    smaller = F.col("smaller")
    min_neighbour = F.col("least")
    state = _with_min_neighbour(
        edges.select("node", "smaller", F.lit(True).alias("moved"))
    )
    while not state.filter(F.col("moved") | (smaller != min_neighbour)).isEmpty():
        rewired = state.select(
            F.when(smaller == min_neighbour, node).otherwise(smaller).alias("node"),
            min_neighbour.alias("target"),
        )
        parents = state.filter(smaller == min_neighbour).select(
            node.alias("target"), min_neighbour.alias("beyond")
        )
        state = _with_min_neighbour(
            rewired.join(parents, "target", "left").select(
                "node",
                F.coalesce("beyond", "target").alias("smaller"),
                F.col("beyond").isNotNull().alias("moved"),
            )
        )
    return state.select("node", min_neighbour.alias("component_id"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.groupBy("node", "smaller").agg(F.max("moved").alias("moved"))
    return materialize(
        distinct_edges.withColumn(
            "least", F.min("smaller").over(Window.partitionBy("node"))
        )
    )
