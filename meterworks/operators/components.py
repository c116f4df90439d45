"""Compute the connected components of a graph from its edge list.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Long chains shrink geometrically, the edge count never grows, and each step is a
pre-aggregated minimum and a lookup join, so it scales to both long chains and nodes with millions of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from meterworks.operators.joins import lookup_join
from meterworks.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges["low"]).alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "points")
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, the smallest node connected to it. These root nodes have no row."""
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    current_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
