"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is aggregated and joined back, so no task holds all the edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import join_null_safe
from oreline.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Roots are not listed as nodes. Edges are undirected and may contain duplicates. Self-loops and edges with a null
    endpoint are ignored.
    """
    src, dst = (pairs_df[column] for column in pairs_df.columns)
    oriented_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges_df = materialize(oriented_df.toDF("node", "root").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _symmetrize_edges(edges_df)
    min_ids_df = neighbours_df.groupBy("centre").agg(
        F.least("centre", F.min("neighbour")).alias("root")
    )
    return join_null_safe(
        edges_df.toDF("node", "centre"), min_ids_df, ["centre"]
    ).select("node", "root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_ids_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    relinked_df = join_null_safe(edges_df, min_ids_df, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return relinked_df.distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats_df.filter("degree > 1 AND least < centre").count() == 0
