"""Connected components for in-memory edge arrays and edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from vectormill.frames import Materializer
from vectormill.llm.spreading import join_skewed_aggregate


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the (left, right) edges into the union-find array `roots` in place.

    `roots` maps each index to the smallest index in its component.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute connected components from (node, root) edges.

    Returns (node, root) for every non-root node, where the root is the smallest node in the
    component. Alternates large-star and small-star operations (Kiveris et al., 2014), converging
    in O(log^2 n) rounds even on a path graph. Only min aggregations and joins are used, so a
    node's neighbours are never collected. Each round is persisted with `materialize`.
    """
    oriented_df = df.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges_df = materialize(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame, name: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(name)).agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = join_skewed_aggregate(
        edges_df, _min_neighbours(edges_df, "root"), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined_df = join_skewed_aggregate(
        edges_df, _min_neighbours(edges_df, "node"), "node"
    )
    endpoints_df = joined_df.selectExpr(
        "explode(array(node, root)) AS node", "lowest AS root"
    )
    return endpoints_df.filter("node != root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return not nodes_df.filter("tangled").count()
