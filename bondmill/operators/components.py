"""Connected components of a graph represented as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A path of length n converges in about log2(n) iterations, and the
number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    current_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    current_edges = materialize(current_edges.distinct())
    while True:
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
        if current_edges.filter("moved").isEmpty():
            return current_edges.select(
                col("high").alias("node"), col("low").alias("root")
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that one."""
    is_non_min = col("low") != col("lowest")
    rewired_edges = lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_non_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_non_min).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
