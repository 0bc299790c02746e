"""Per-drop merge metrics of a sequence of drops, computed in one pass instead of one merge per drop.

When drops apply in landing order, the rows a key holds just before a drop
are the rows of the previous drop holding that key. So per (key, drop) row
counts and a ``lag`` over each key's drops give every drop's replaced and
matched rows; per (date, drop) net changes and a running sum over each
date's drops give the rows stored on a date before each drop, hence the
copied rows; a running sum over drops gives the table size after each drop.
Windows only ever see one aggregated row per (key, drop), (date, drop) or
drop, never raw rows, so a hot key cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featureloom.functions import key_not_null, landing_rank
from featureloom.operators.upsert import RANK_COL, SILVER_KEY


def merge_metrics(drops: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """``drop_id, source_rows, replaced_rows, matched_rows, inserted_rows, copied_rows, table_rows``."""
    ranked = drops.withColumn(RANK_COL, landing_rank()).withColumn("ds", F.to_date("ts"))
    per_key = (
        ranked.where(key_not_null(*keys))
        .groupBy(*keys, "ds", RANK_COL, "drop_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("prev_n", F.lag("n").over(Window.partitionBy(*keys).orderBy(RANK_COL)))
    )
    removed = per_key.select(
        "ds",
        RANK_COL,
        "drop_id",
        F.lit(0).cast("long").alias("added"),
        F.coalesce("prev_n", F.lit(0)).cast("long").alias("removed"),
        F.when(F.col("prev_n").isNotNull(), F.col("n")).otherwise(0).cast("long").alias("matched"),
    )
    added = ranked.select(
        "ds", RANK_COL, "drop_id", F.lit(1).cast("long").alias("added"), F.lit(0).cast("long").alias("removed"),
        F.lit(0).cast("long").alias("matched"),
    )
    by_date = (
        added.unionByName(removed)
        .groupBy("ds", RANK_COL, "drop_id")
        .agg(*[F.sum(c).alias(c) for c in ("added", "removed", "matched")])
    )
    before = F.sum(F.col("added") - F.col("removed")).over(
        Window.partitionBy("ds").orderBy(RANK_COL).rowsBetween(Window.unboundedPreceding, -1)
    )
    by_date = by_date.withColumn("stored_before", F.coalesce(before, F.lit(0)))
    per_drop = by_date.groupBy(RANK_COL, "drop_id").agg(
        F.sum("added").alias("source_rows"),
        F.sum("removed").alias("replaced_rows"),
        F.sum("matched").alias("matched_rows"),
        F.sum(F.col("stored_before") - F.col("removed")).alias("copied_rows"),
    )
    running = Window.orderBy(RANK_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_drop.select(
        "drop_id",
        F.col("source_rows").cast("long").alias("source_rows"),
        F.col("replaced_rows").cast("long").alias("replaced_rows"),
        F.col("matched_rows").cast("long").alias("matched_rows"),
        (F.col("source_rows") - F.col("matched_rows")).cast("long").alias("inserted_rows"),
        F.col("copied_rows").cast("long").alias("copied_rows"),
        F.sum(F.col("source_rows") - F.col("replaced_rows")).over(running).cast("long").alias("table_rows"),
    )
