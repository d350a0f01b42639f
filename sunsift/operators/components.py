"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in practice, even for long chains. Each step is an aggregation and a lookup join, so
the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sunsift.operators.joins import lookup
from sunsift.workspace import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest node.

    Root nodes do not get a row of their own.
    """
    edges = materialize(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest of its parent and that parent's neighbours."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return (
        lookup(edges, _min_parent_per_node(edges), ["node"])
        .selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, is_child)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(expr("any(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
