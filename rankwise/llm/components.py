"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: long) to the smallest node it can reach.

    Returns ``node``, ``root``, without the roots themselves. Loops and repeated
    edges are allowed; an empty table gives an empty result. Large-star and
    small-star steps alternate until the edges no longer change. Each step
    hangs neighbours on the smallest node in sight, so the number of rows
    never grows and no component has to fit into one task.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("node != root").distinct()

    now = stored(tidy(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))), "edges")
    before = None
    while (mark := _fingerprint(now)) != before and mark[0]:
        before = mark
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = stored(tidy(both.where("root > node").join(stored(least, "least"), "node")
                            .select(F.col("root").alias("node"), F.col("least").alias("root"))), "large-star")
        least = stored(large.groupBy("node").agg(F.min("root").alias("least")), "least")
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.greatest("root", "least").alias("node"), F.col("least").alias("root")))).alias("e"))
        now = stored(tidy(small.select("e.*")), "small-star")
    return now


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
