"""Drops that were delivered twice: an exact similarity join of drops by the rows they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import key_not_null
from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.session import checkpoint_root

CONTENT = tuple(OBSERVATION_SCHEMA.fieldNames())


def resent(drops: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each drop, the earlier one that holds the most similar rows, if their similarity reaches ``threshold``.

    A drop's content is its distinct rows without NULLs; the similarity of two drops is the number of rows in both
    over the number in either. Returns ``drop_id``, ``resent_of`` (the earliest in landing order on a tie),
    ``n_common`` and ``similarity``.

    Drops are not compared all with all. Rows are put in order of how many drops hold them. If two drops are similar
    enough, they share one of the first rows of both, up to a place that each drop's size gives (the prefix filter).
    A drop whose first rows are its own has no partner, which is the usual case. Equal drops are compared with the
    earliest of them only, so a drop sent a thousand times gives a thousand pairs.
    """
    checkpoint_root(drops.sparkSession)
    landed = drops.groupBy("drop_id").agg(F.min("landed_at").alias("landed_at"))
    rows = drops.where(key_not_null(*CONTENT)).groupBy(*CONTENT).agg(F.collect_set("drop_id").alias("holders"))
    held = rows.select(*CONTENT, F.size("holders").alias("n_holders"), F.explode("holders").alias("drop_id"))

    counts = held.groupBy("drop_id", "n_holders").agg(
        F.count("*").alias("n_rows"), F.sum(F.xxhash64(*CONTENT).cast("decimal(38,0)")).alias("mark")
    )
    rarest_first = Window.partitionBy("drop_id").orderBy("n_holders")
    whole = Window.partitionBy("drop_id")
    counts = counts.select(
        "drop_id",
        "n_holders",
        F.sum("n_rows").over(rarest_first).alias("n_up_to"),
        F.sum("n_rows").over(whole).alias("size"),
        F.sum("mark").over(whole).alias("mark"),
    )
    # The least tolerance keeps a product such as 0.6 * 5 from being rounded up past its whole number.
    first_rows = F.col("size") - F.ceil(F.col("size") * threshold - 1e-6) + 1
    sizes = counts.where(F.col("n_up_to") >= first_rows).groupBy("drop_id", "size", "mark")
    sizes = sizes.agg(F.min("n_holders").alias("up_to")).join(landed, "drop_id").checkpoint()  # one row for each drop

    place = F.struct("landed_at", "drop_id")
    firsts = sizes.groupBy("size", "mark").agg(F.min(place).alias("first"))
    equal = sizes.join(firsts, ["size", "mark"]).where(place > F.col("first"))
    equal = equal.select(F.col("first.drop_id").alias("resent_of"), "drop_id")

    distinct = sizes.join(equal, "drop_id", "left_anti").select("drop_id", "size", "up_to", place.alias("place"))
    shared = held.where("n_holders > 1").checkpoint()
    near = shared.join(distinct, "drop_id").where("n_holders <= up_to")
    a, b = near.alias("a"), near.alias("b")
    meet = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in CONTENT]
    alike = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-6
    similar = a.join(b, meet).where((F.col("a.place") < F.col("b.place")) & alike)
    pairs = similar.select(F.col("a.drop_id").alias("resent_of"), F.col("b.drop_id").alias("drop_id")).distinct().union(equal)

    earlier = shared.select(F.col("drop_id").alias("resent_of"), *CONTENT)
    common = pairs.join(earlier, "resent_of").join(shared.select("drop_id", *CONTENT), ["drop_id", *CONTENT])
    common = common.groupBy("drop_id", "resent_of").agg(F.count("*").alias("n_common"))
    mine = sizes.select("drop_id", "size")
    theirs = sizes.select(F.col("drop_id").alias("resent_of"), F.col("size").alias("other_size"), place.alias("place"))
    ratio = F.col("n_common") / (F.col("size") + F.col("other_size") - F.col("n_common"))
    judged = common.join(mine, "drop_id").join(theirs, "resent_of").withColumn("similarity", ratio)
    best = Window.partitionBy("drop_id").orderBy(F.desc("similarity"), "place")
    found = judged.where(F.col("similarity") >= threshold).withColumn("rank", F.row_number().over(best))
    return found.where("rank = 1").select("drop_id", "resent_of", "n_common", "similarity")
