"""Connected components of a graph, by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and the edge count never increases. Neighbours are
processed only by a partial aggregate and a join, so a high-degree node never overloads one task.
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

from tallyworks.operators.joins import join_group_aggregates
from tallyworks.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with its `component`, identified by the minimum node ID in it.

    Isolated nodes and the minimum node of each component are omitted.
    """
    current_edges = materialize(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    joined = join_group_aggregates(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_group_aggregates(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
