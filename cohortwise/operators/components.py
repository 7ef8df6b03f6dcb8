"""Connected components by alternating star contraction.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of edges never
grows, and even long chains converge in a logarithmic number of iterations.
"""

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

from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component) for each non-isolated node. A component's id is its lowest node.

    `pairs` has two columns of the same type. Self-loops and pairs containing a null are ignored.
    """
    a, b = col("a"), col("b")
    edges = pairs.toDF("a", "b").where(a != b)
    edges = edges.select(
        greatest(a, b).alias("high"), least(a, b).alias("low")
    ).distinct()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbor, if it is lower."""
    min_neighbors = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    joined = join_summary(edges, min_neighbors, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    new_edges = join_summary(edges, min_neighbors, ["high"]).select(
        high.alias("high"), col("lowest").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.where((col("degree") > 1) & (col("end") == 0)).isEmpty()
