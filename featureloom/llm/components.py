"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.session import checkpoint_root

SPREAD = 8  # a hub's links are dealt over this many partitions


def saved(df: DataFrame) -> DataFrame:
    """The frame's rows, written once to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hung(links: DataFrame) -> DataFrame:
    """Links every ``other`` of a node to the least member of the node's star (``node`` itself included)."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    dealt = links.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(SPREAD)).cast("int"))
    return dealt.join(least, ["node", "part"]).select("node", "other", "least")


def components(links: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component``, the least node it is connected with, for every node that has a link.

    ``links`` holds two columns of node numbers; direction, repeated links and links of a node to itself do not
    matter. Each round hangs the larger neighbours of every node, then the smaller ones, on the least member of
    its star. The rounds needed grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    pairs, state = saved(pairs.distinct()), None
    while True:
        both = pairs.union(pairs.select("other", "node"))
        large = _hung(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = _hung(large.where("node != other").distinct())
        small = hung.select("other", "least").union(hung.select("node", "least")).toDF("node", "other")
        pairs = saved(small.where("node != other").distinct())
        # The links are stars once a round leaves them as they were.
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("other").alias("component")).union(
                pairs.select("other", "other").distinct()
            )
