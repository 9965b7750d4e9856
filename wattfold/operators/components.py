"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge set never
grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.session import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's minimum node.

    `edges` must have two columns of the same orderable type and is treated as undirected.
    """
    endpoints = ("a", "b")
    links = edges.toDF(*endpoints).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = truncate_lineage(links.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = truncate_lineage(_small_star(_large_star(links)))
    return links


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root and no root points to another."""
    endpoints = union_by_name(edges, edges.select(F.col("root").alias("node")))
    degrees = endpoints.groupBy("node").agg(
        F.count("root").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
