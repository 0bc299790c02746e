"""Interval bookkeeping: which hours each model still has to build, and in what batches.

Hours are half-open ``[h, h + 1 hour)`` on zone-less timestamps. Finished
intervals are expanded into the whole hours they cover and matched to
candidate hours by an equi-join on ``(model, env, hour)``, so no range join
is needed. Expansions are clamped to the candidate range, which bounds them
whatever the recorded intervals look like.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featureloom.functions import ts_literal

DEFAULT_MODELS = ("mean_cust_retention", "cust_cost_spread", "train")
DEFAULT_ENVS = ("dev", "prod")
BATCH_HOURS = 24


def _hour() -> Column:
    return F.make_dt_interval(hours=F.lit(1))


def floor_hour(c: Column) -> Column:
    """The whole hour at or before ``c``, staying zone-less."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ceil_hour(c: Column) -> Column:
    f = floor_hour(c)
    return F.when(f == c, f).otherwise(f + _hour())


def _as_datetime(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(v)


def candidate_hours(
    spark: SparkSession, start, end, models: Sequence[str], envs: Sequence[str]
) -> DataFrame:
    """One row per (model, env, clock hour) with ``start <= hour`` and ``hour + 1h <= end``."""
    start_dt, end_dt = _as_datetime(start), _as_datetime(end)
    hour = start_dt.replace(minute=0, second=0, microsecond=0)
    start_dt = hour if hour == start_dt else hour + dt.timedelta(hours=1)
    n_hours = max(0, int((end_dt - start_dt).total_seconds() // 3600))
    base = ts_literal(start_dt)
    return (
        spark.range(n_hours)
        .select(
            F.explode(F.array(*[F.lit(m) for m in models])).alias("model"),
            (base + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("interval_start"),
        )
        .select("model", F.explode(F.array(*[F.lit(e) for e in envs])).alias("env"), "interval_start")
        .select("model", "env", "interval_start", (F.col("interval_start") + _hour()).alias("interval_end"))
    )


def finished_hours(finished: DataFrame, start, end) -> DataFrame:
    """Distinct (model, env, hour) fully covered by a finished interval, within ``[start, end)``."""
    lo, hi = ts_literal(_as_datetime(start)), ts_literal(_as_datetime(end))
    done = finished.where(F.col("finished_at").isNotNull())
    first = F.greatest(ceil_hour(F.col("interval_start")), ceil_hour(lo))
    last = F.least(floor_hour(F.col("interval_end")), floor_hour(hi)) - _hour()
    return (
        done.select("model", "env", first.alias("_first"), last.alias("_last"))
        .where(F.col("_first") <= F.col("_last"))
        .select("model", "env", F.explode(F.sequence("_first", "_last", _hour())).alias("interval_start"))
        .distinct()
    )


def missing_hours(
    spark: SparkSession,
    finished: DataFrame,
    start,
    end,
    models: Sequence[str] = DEFAULT_MODELS,
    envs: Sequence[str] = DEFAULT_ENVS,
) -> DataFrame:
    """Candidate hours in ``[start, end)`` that no finished interval of the same model and env covers."""
    return candidate_hours(spark, start, end, models, envs).join(
        finished_hours(finished, start, end), ["model", "env", "interval_start"], "left_anti"
    )


def batches(missing: DataFrame, batch_hours: int = BATCH_HOURS) -> DataFrame:
    """Cuts each run of consecutive missing hours into batches of at most ``batch_hours``.

    Gaps and islands: within a (model, env), ``hour - row_number`` hours is
    constant along a run of consecutive hours. Windows are per (model, env)
    over one row per missing hour, which the time range bounds.
    """
    by_model = Window.partitionBy("model", "env").orderBy("interval_start")
    seq = missing.withColumn("_rn", F.row_number().over(by_model))
    island = seq.withColumn(
        "_island", F.col("interval_start") - F.make_dt_interval(hours=F.col("_rn").cast("int"))
    )
    in_island = Window.partitionBy("model", "env", "_island").orderBy("interval_start")
    cut = island.withColumn("_batch", F.floor((F.row_number().over(in_island) - 1) / batch_hours))
    grouped = cut.groupBy("model", "env", "_island", "_batch").agg(
        F.min("interval_start").alias("batch_start"),
        F.max("interval_end").alias("batch_end"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )
    return grouped.select(
        "model",
        "env",
        F.row_number().over(Window.partitionBy("model", "env").orderBy("batch_start")).cast("int").alias("batch_no"),
        "batch_start",
        "batch_end",
        "n_hours",
    )


def hour_bucket_join(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pairs each row with every interval holding its ``ts`` (``start <= ts < end``).

    Intervals are expanded into the hour buckets they overlap and joined on
    ``(model, bucket)``, then the exact bounds are applied; no range join.
    """
    expanded = intervals.where(F.col("interval_end") > F.col("interval_start")).select(
        "*",
        F.explode(
            F.sequence(floor_hour(F.col("interval_start")), floor_hour(F.col("interval_end") - F.expr("INTERVAL 1 MICROSECOND")), _hour())
        ).alias("_bucket"),
    )
    keyed = rows.withColumn("_bucket", floor_hour(F.col("ts")))
    joined = keyed.join(expanded, ["model", "_bucket"], "inner")
    return joined.where((F.col("ts") >= F.col("interval_start")) & (F.col("ts") < F.col("interval_end"))).drop("_bucket")
