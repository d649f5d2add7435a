"""Connected components of large graphs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def with_least(edges: DataFrame, shared_only: bool = False) -> DataFrame:
    """Add ``least``, the smallest ``b`` of each ``a``; a busy ``a`` spans several tasks.

    ``shared_only`` leaves out each ``a`` that has a single ``b``.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    if shared_only:
        least = least.filter("least < most")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    least = least.drop("most").withColumn("salt", salts)
    return (edges.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS)))
            .join(least, ["a", "salt"]).drop("salt"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for undirected ``a``-``b``.

    A node is listed if an edge leads to a smaller one.  Each round shortens all
    paths; the number of rounds grows with the logarithm of the longest one.  Null
    nodes, loops and repeated edges are ignored.
    """
    edges = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_least(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = with_least(large)
        edges = (small.select(F.explode(F.array(
                    F.struct("a", F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").filter("a != b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
