"""Profiles of raw drops: sizes, NULLs, keys, lateness, skew and value distributions.

All are single aggregates (partial then final), so a hot entity or key is
combined map-side and never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import key_not_null, ts_literal


def drop_counts(drops: DataFrame) -> DataFrame:
    """Per drop: landing time, rows, NULLs per column, distinct non-NULL ``(ts, part)`` and ``ts`` range."""
    return drops.groupBy("drop_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in ("id", "ts", "part", "value")],
        F.count_distinct(F.when(key_not_null("ts", "part"), F.struct("ts", "part"))).alias("n_keys"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def touched_dates(drops: DataFrame, landed_since=None) -> DataFrame:
    """Dates of ``ts`` that drops landed at or after ``landed_since`` rewrite (NULL ``ts`` as one NULL date)."""
    if landed_since is not None:
        drops = drops.where(F.col("landed_at") >= ts_literal(landed_since))
    return drops.groupBy(F.to_date("ts").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(key_not_null("ts", "part"), F.struct("ts", "part"))).alias("n_keys"),
        F.min("landed_at").alias("first_landed"),
    )


def late_rows(drops: DataFrame, source: str, allowed_seconds: int = 86400) -> DataFrame:
    """Per drop with late rows: rows whose ``landed_at - ts`` exceeds the allowed lateness."""
    late = F.col("ts").isNotNull() & (
        F.col("landed_at") > F.col("ts") + F.make_dt_interval(secs=F.lit(allowed_seconds))
    )
    return (
        drops.where(late)
        .groupBy("drop_id")
        .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_late"), F.min("ts").alias("oldest_ts"))
        .select(F.lit(source).alias("source"), "drop_id", "landed_at", "n_late", "oldest_ts")
    )


def approx_keys_per_drop(drops: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per drop: exact rows and HyperLogLog estimates of distinct ``(ts, part)`` and ``part``.

    A sketch holds ``2 ** lg_k`` registers at most and counts small drops nearly
    exactly. Sketches merge map-side, so the cost is one pass with a few
    kilobytes of state per drop, whatever the drop's size.
    """
    key = F.when(key_not_null("ts", "part"), F.xxhash64("ts", "part"))
    return drops.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_sketch_agg("part", lg_k)).alias("approx_parts"),
    )


def value_quantiles(
    rows: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per ``part`` (NULL its own group): exact count of non-NULL values and approximate quantiles.

    ``percentile_approx`` returns stored values with rank error at most
    ``1 / accuracy`` of the group's size, from sketches merged map-side.
    """
    with_values = rows.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    agg = with_values.groupBy("part").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select(
        "part", "n_values", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def hot_keys(drops: DataFrame, total_rows: int, share: float = 0.01) -> DataFrame:
    """Entities holding at least ``share`` of all rows and ``(ts, part)`` keys holding ``share / 100``.

    ``total_rows`` is a single number computed beforehand, so each level is
    one aggregate filtered by a constant.
    """
    total = F.lit(float(total_rows))
    parts = (
        drops.groupBy("part")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= F.lit(share) * total)
        .select(F.lit("part").alias("level"), "part", F.lit(None).cast("timestamp_ntz").alias("ts"), "n_rows")
    )
    keys = (
        drops.where(key_not_null("ts", "part"))
        .groupBy("part", "ts")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= F.lit(share / 100) * total)
        .select(F.lit("key").alias("level"), "part", "ts", "n_rows")
    )
    return parts.unionByName(keys).withColumn("share", F.col("n_rows") / total)


def with_positions(df: DataFrame, order: Sequence[str], position_col: str = "_pos") -> DataFrame:
    """``df`` sorted by ``order`` (NULLs first) with each row's 0-based global position.

    A global range sort is written once to the checkpoint folder (cutting
    lineage, so every later pass sees the same partitions). Per-partition row
    counts, one small row per partition, give each partition's first
    position; a row's position is that plus its index inside the partition.
    No task ever holds more than one sorted partition, unlike a top-k merge
    that gathers ``offset + length`` rows from every task into one.
    """
    sorted_rows = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).checkpoint(eager=True)
    pid = F.spark_partition_id()
    sizes = {r["pid"]: r["count"] for r in sorted_rows.groupBy(pid.alias("pid")).count().collect()}
    starts, running = {}, 0
    for p in sorted(sizes):
        starts[p] = running
        running += sizes[p]
    if not starts:
        return sorted_rows.withColumn(position_col, F.lit(None).cast("long"))
    start_map = F.create_map(*[x for p in sorted(starts) for x in (F.lit(p), F.lit(starts[p]))])
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return sorted_rows.withColumn(position_col, start_map[pid] + index)


def slice_by_position(df: DataFrame, order: Sequence[str], offset: int, length: int) -> DataFrame:
    """Rows at positions ``offset + 1`` .. ``offset + length`` of ``df`` sorted by ``order`` (NULLs first).

    Row counts per value of the first order column (one row each in the running sum) tell which of its values hold
    the slice; only their rows are sorted.
    """
    lead = F.col(order[0])
    groups = df.groupBy(lead.alias("lead")).agg(F.count(F.lit(1)).alias("n_rows"))
    ahead = Window.orderBy(F.col("lead").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n_rows").over(ahead), F.lit(0)))
    held = (
        groups.where((F.col("before") < offset + length) & (F.col("before") + F.col("n_rows") > offset))
        .agg(F.min("before").alias("before"), F.min("lead").alias("low"), F.max("lead").alias("high"), F.max(F.col("lead").isNull()).alias("nulls"))
        .first()
    )
    if held.before is None:
        return df.limit(0)
    inside = lead.between(held.low, held.high)
    positioned = with_positions(df.where(inside | lead.isNull() if held.nulls else inside), order)
    start = offset - held.before
    return positioned.where((F.col("_pos") >= start) & (F.col("_pos") < start + length)).drop("_pos")
