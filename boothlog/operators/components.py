"""Connected components of a graph, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number of
edges never increases.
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

from boothlog.operators.joins import null_safe_join
from boothlog.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list.

    The root is the smallest node in its component.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    links = stage(links.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)), "links")
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = (
        links.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = null_safe_join(links, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = null_safe_join(links, min_roots, ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.select(
        posexplode(array("root", "node")).alias("is_member", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_member").alias("roots"), count("*").alias("n")
    )
    return degrees.filter("roots > 0 AND n > 1").isEmpty()
