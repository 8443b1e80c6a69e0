"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows and long chains shrink geometrically, so any graph converges in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import JoinSide
from filmstrata.operators.sizing import fits_broadcast
from filmstrata.session import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, given edges as two id columns.

    The smallest node of each component is omitted from the result.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented = edges.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current = _materialize_edges(oriented.distinct())
    # Each step broadcasts at most one row per edge, so one size check covers all iterations.
    is_small = fits_broadcast(current)
    while not _is_star_forest(current):
        relinked = _large_star(current, is_small)
        current = _materialize_edges(
            _small_star(
                relinked if is_small else materialize(relinked), is_small
            ).distinct()
        )
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = _join_min_neighbour(edges, "low", is_small)
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _join_min_neighbour(edges, "high", is_small)
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _join_min_neighbour(edges: DataFrame, join_key: str, is_small: bool) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
    return JoinSide(min_neighbours, is_small).join_onto(edges, [join_key])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write the edges to the shared scratch folder and read them back.

    A checkpoint would preserve the optimizer's size estimate, which each iteration raises to a higher power.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "edges")
    edges.write.parquet(folder)
    return spark.read.schema(edges.schema).parquet(folder)
