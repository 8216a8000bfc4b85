"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.workspace import Materializer


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges ``left[i]``-``right[i]`` into ``roots``, which maps each node to its component's smallest node."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count,
    until every component is a star. Minima are aggregated before each shuffle, and high-degree nodes are salted.
    """
    cols = edges.columns
    stars = edges.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("root")
    ).filter("node != root")
    stars = materializer(stars.distinct())
    while not _is_star_forest(stars):
        parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        large_star = lookup_join(stars, parents, "root", "node").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("least"))
        joined = lookup_join(large_star, min_roots, "node", "root", "inner", like=stars)
        stars = materializer(
            joined.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            ).distinct()
        )
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_up", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_up").alias("points_up"), F.count("*").alias("degree")
    )
    return degrees.filter("points_up = 1 AND degree > 1").count() == 0
