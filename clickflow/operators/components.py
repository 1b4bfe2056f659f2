"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows with
the logarithm of a component's size rather than with its diameter, and the edge count never increases.
Each node's minimum neighbour is aggregated and joined back, so no task holds a full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import truncate_lineage


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Nodes that are their own root are omitted.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = truncate_lineage(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    high_endpoint = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(high_endpoint.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "leads_down"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("leads_down").alias("leads_down"), F.count("*").alias("links")
    )
    return nodes.filter(F.col("leads_down") & (F.col("links") > 1)).isEmpty()
