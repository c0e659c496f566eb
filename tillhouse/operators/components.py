"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and a node's neighbours are never collected into a single list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edges` to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = skew_safe_join(
        edges, _find_min_neighbours(edges).toDF("root", "least"), "root"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_safe_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has two roots, and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("up"), lit(0).alias("down"))
    endpoints = endpoints.union(edges.select("root", lit(0), lit(1)))
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
