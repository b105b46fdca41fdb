"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.joins import Lookup, join_lookups
from lanewise.runtime import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, returned as ``root``.

    Input edges must point from a ``node`` to a smaller ``root``. Component roots get no row of their own.
    Each iteration is materialized to shared storage. Edges of high-degree nodes are aggregated before
    the shuffle and salted in the join, so no single task has to process an entire component.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(has_root) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_lookups(edges, Lookup(min_roots, ["root"], "left")).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookups(edges, Lookup(_min_root_per_node(edges), ["node"]))
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
