"""Connected components of a table of links, computed by Spark.

Alternating star contraction: every node points its larger neighbours at its smallest one, then
its smaller ones too, until nothing changes. The number of rounds grows with the logarithm of a
chain's length, and no step gathers a component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import settled


def _contracted(edges: DataFrame, both_ways: bool) -> DataFrame:
    """``edges`` point from ``a`` to a smaller ``b``. Connect neighbours to the smallest one."""
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = seen.join(least, "a")
    if both_ways:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node without larger neighbours keeps its link to its smallest one.
        own = least.filter("least < a").select("a", F.col("least").alias("b"))
        moved = moved.unionByName(own)
    else:
        moved = linked.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has ``a`` and ``b`` of one ordered type. Returns ``node`` and ``root``, the
    smallest node reachable, for every node that has a link to another one. Loops, repeats and
    NULLs in ``links`` change nothing."""
    edges = settled(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(state) == mark or state[0] == 0:
            break
        mark = tuple(state)
        edges = settled(_contracted(_contracted(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
