"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import checkpointed


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` pairs; the root is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to the smallest
    one it knows, then its smaller ones.  The number of pairs never grows, and chains shorten
    exponentially.  Nulls and self-pairs are ignored.
    """
    pairs = pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs = checkpointed(pairs)
    before = _signature(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("p"))
            .select("p.*").where("node <> root").distinct())
        pairs = checkpointed(smaller)
        now = _signature(pairs)
        if now == before:
            roots = pairs.select(F.col("root").alias("node"), "root").distinct()
            return pairs.unionByName(roots)
        before = now
