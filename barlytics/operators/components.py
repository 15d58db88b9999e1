"""Connected components of a graph of any size and diameter.

This is the alternating star algorithm of Kiveris et al., *Connected Components in MapReduce and
Beyond* (2014). Neighbourhoods are handled by aggregates and joins, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column ``edges``.

    The root is the smallest node in its component.
    """
    src, dst = edges.columns
    current_edges = _stage_edges(edges.select(F.greatest(src, dst), F.least(src, dst)))
    while not _is_star_forest(current_edges):
        current_edges = _stage_edges(_small_star(_large_star(current_edges)))
    return current_edges


def _stage_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.toDF("node", "root").where(F.col("node") != F.col("root")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest member of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    # Stage first: Spark cannot split a skewed key in a join that directly follows an aggregate.
    joined_df = edges.join(stage(min_neighbours), "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        edges.join(min_neighbours, "node")
        .select("root", "smallest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points") > 0) & (F.col("links") > 1)).isEmpty()
