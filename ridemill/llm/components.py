"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of rounds is polylogarithmic in the size of the largest component.
Adjacency lists are never collected: each step is a min aggregation, combined map-side, and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.shuffling import join_lookup, settle
from ridemill.operators.frames import explode_variants


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return join_lookup(edges, min_neighbours, join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _with_min_neighbour(edges, "high")
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = explode_variants(
        {"node": F.col("high"), "is_leaf": F.lit(True)},
        {"node": F.col("low"), "is_leaf": F.lit(False)},
    )
    not_converged = (F.max("is_leaf") & (F.count("*") > 1)).alias("unfinished")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(not_converged)
        .filter("unfinished")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must be distinct pairs with ``high > low``. Root nodes get no output row.
    """
    edges = settle(edges, "links")
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges).distinct()).distinct(), "links")
    return edges.selectExpr("high AS node", "low AS root")
