"""Distributed connected components using star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.operators.keys import salted_join
from adprism.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the edge list `links` (node, other) to its `component`, the smallest reachable node id.

    The root (smallest node) of each component is omitted. Each iteration sets a node's parent to its smallest
    neighbour and rewires edge endpoints to their parents. A path graph converges in O(log n) iterations.
    """
    while True:
        oriented_edges = links.select(
            *aliased_columns(high="greatest(node, other)", low="least(node, other)")
        )
        edges = materialize(oriented_edges.filter("high != low").distinct())
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lesser)")
        nodes = endpoints.groupBy("node").agg(
            *aliased_columns(parent="min(lesser)", degree="count(*)")
        )
        # In a star, every node is either the root (no smaller neighbour) or a leaf (degree 1).
        active_nodes = materialize(
            nodes.filter("parent IS NOT NULL AND degree > 1").select("node", "parent")
        )
        n_active = active_nodes.count()
        if not n_active:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )

        joined = salted_join(
            edges,
            active_nodes.toDF("high", "high_parent"),
            ["high"],
            "low",
            table_rows=n_active,
        )
        joined = salted_join(
            joined,
            active_nodes.toDF("low", "low_parent"),
            ["low"],
            "high",
            table_rows=n_active,
            keys_like=edges,
        )
        links = joined.select(
            *aliased_columns(
                node="if(high_parent < low, high_parent, high)",
                other="coalesce(low_parent, low)",
            )
        )
