"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `root`, given `left`/`right` edges.

    Root nodes have no row of their own. The iteration count grows with the logarithm of component
    size rather than with path length, and no step collects a node's adjacency list.
    """
    endpoint_columns = ("left", "right")
    directed_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = edges.join(min_neighbours, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one root, or only a root."""
    endpoints = edges.select("node", F.lit(1).alias("roots")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
