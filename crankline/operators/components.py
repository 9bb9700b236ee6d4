"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in path length, the edge count never grows, and adjacency lists are never collected.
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

from crankline.operators.joins import skew_aware_join
from crankline.session import materialize_to_parquet


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component."""
    pairs = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    pairs = materialize_to_parquet(pairs.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(pairs):
        pairs = materialize_to_parquet(_small_star(_large_star(pairs)))
    return pairs.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = skew_aware_join(edges, _min_neighbour(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbour(edges, "high"), "high")
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter((col("hangs") == 1) & (col("edges") > 1)).isEmpty()
