"""Connected components of a large graph, by alternating star contraction.

Every round hangs each node's larger neighbours on its smallest neighbour, then
each node's smaller neighbours on the smallest of them. The number of edges
never grows, and the graph ends as one star around the smallest node of each
component after a number of rounds that is logarithmic in practice. Each round
is written to the shared checkpoint folder, so no round is ever recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.sources.tables import remove_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    ``edges`` holds ``a`` and ``b`` of one ordered type; direction, repeats and
    loops make no difference, and edges with a NULL end are left out. Returns
    ``node`` and ``component``, the smallest node that ``node`` can reach.
    """
    spark = edges.sparkSession
    current, path = stage(_downward(edges), "edges")
    before = _state(current)
    while before[0]:
        stars, next_path = stage(_small_star(_large_star(current)), "edges")
        after = _state(stars)
        remove_staged(spark, path)
        current, path = stars, next_path
        if after == before:
            break
        before = after
    centres = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour or itself."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of each node, and the node, on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
