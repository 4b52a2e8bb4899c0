"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The steps never increase the edge count and shorten paths geometrically, so a million-edge chain
converges in a few dozen iterations. Neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from changelake.operators.joins import salted_lookup_join
from changelake.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given a two-column DataFrame of undirected edges.

    The root is the smallest node in the component and has no row of its own.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).where("node != root")
    directed_edges = materialize(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min_neighbour = salted_lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return with_min_neighbour.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = salted_lookup_join(edges, _min_neighbours(edges), "node")
    return with_min_neighbour.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) and count(*) > 1 as is_tangled")
    )
    return nodes.where("is_tangled").isEmpty()
