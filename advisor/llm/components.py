"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest v of its u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).drop("w")


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """The component (its smallest node) of every node that has an edge, from edges (u, v) of longs.

    Rounds of large and small stars: every node hands its larger, then its
    smaller neighbours to the smallest node it knows, until all stars have
    the smallest node of their component as centre.  The number of rounds
    grows with the logarithm of the component's size.  Each round is written
    to the shared folder.  Returns node and component; loops are ignored.
    """
    now = stage(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                .filter(F.col("u") != F.col("v")).distinct(), "edges")
    state = None
    for _ in range(most_rounds):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least(both).filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _with_least(large)
        now = stage(small.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "stars")
        total = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = total
    raise RuntimeError("the components did not settle")
