"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a pre-aggregated minimum and a join, so a node's neighbours are never collected in one
place. The number of iterations is logarithmic in component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from callrank.frames import Store


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    # AQE can only split a skewed key if both sides are shuffled specifically for the join.
    return min_neighbours.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Root nodes themselves are omitted.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = store(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")
