"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root (no lower neighbour) or a leaf (a single edge, to a lower node)."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("down"), count("*").alias("degree")
    )
    return degrees.where((col("down") > 0) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], spread=["high"], how="left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = lookup_join(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("lowest")),
        ["high"],
        spread=["low"],
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each node's ``id`` and ``component``, the minimum id reachable from it. Component roots are omitted.

    The number of iterations is logarithmic in the longest path length, and adjacency lists are never collected.
    """
    ordered = pairs.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = materialize(ordered.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("id"), col("low").alias("component"))
