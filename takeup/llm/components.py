"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.operators.joins import LookupTable
from takeup.sources.scratch import materialize


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of any orderable type; self-loops and edges with a null endpoint are ignored. In each
    iteration a node selects its smallest neighbour as parent, shortcuts to its grandparent, and relinks its other
    edges to the parents (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    Path lengths halve each time, the edge count never grows, and no step collects a high-degree node's neighbours.
    """
    endpoint_cols = edges.columns
    directed = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("neighbour"),
    )
    edges = materialize(directed.filter("node != neighbour").distinct())
    while True:
        parents = LookupTable.of(
            edges.groupBy("node").agg(F.min("neighbour").alias("root"))
        )
        with_parent = parents.attach(edges, ["node"]).selectExpr(
            "node AS child", "root AS parent", "neighbour AS node"
        )
        relinked = parents.attach(with_parent, ["node"], "left").selectExpr(
            "IF(node = parent, child, parent) AS one",
            "coalesce(root, node) AS other",
            "node != parent OR root IS NOT NULL AS changed",
        )
        edges = materialize(
            relinked.selectExpr(
                "greatest(one, other) node", "least(one, other) neighbour", "changed"
            )
        )
        if edges.filter("changed").isEmpty():
            return parents
        edges = edges.filter("node != neighbour")
