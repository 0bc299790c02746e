"""Jobs that plan incremental work from the record of finished model intervals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import intervals as iv
from featureloom.plans.jobs_common import COST_DROPS, PROJECT_END, PROJECT_START, RETENTION_DROPS, drops_of, read_input
from featureloom.schemas import FINISHED_INTERVALS_SCHEMA

FEATURE_MODELS = ("mean_cust_retention", "cust_cost_spread")


def finished_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "finished_intervals", FINISHED_INTERVALS_SCHEMA)


def missing_intervals(
    spark: SparkSession,
    source_dir: str,
    start=PROJECT_START,
    end=PROJECT_END,
    models: Sequence[str] = iv.DEFAULT_MODELS,
    envs: Sequence[str] = iv.DEFAULT_ENVS,
) -> DataFrame:
    """Unfinished hours per model and environment between ``start`` and ``end``."""
    return iv.missing_hours(spark, finished_intervals(spark, source_dir), start, end, models, envs)


def backfill_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The missing hours cut into numbered batches of at most 24 adjacent hours."""
    return iv.batches(missing_intervals(spark, source_dir))


def run_bounds(start_date=None, end_date=None) -> tuple[dt.datetime, dt.datetime]:
    """Hour range a run covers: ``start_date`` 00:00 up to the end of ``end_date`` (whole day)."""
    lo = dt.datetime.fromisoformat(str(start_date)) if start_date else dt.datetime.fromisoformat(PROJECT_START)
    if end_date:
        d = dt.date.fromisoformat(str(end_date)[:10])
        hi = dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)
    else:
        hi = dt.datetime.fromisoformat(PROJECT_END)
    return lo, hi


def bounded_run(
    spark: SparkSession,
    source_dir: str,
    start_date=None,
    end_date=None,
    restate: bool = False,
    models: Sequence[str] = iv.DEFAULT_MODELS,
    envs: Sequence[str] = iv.DEFAULT_ENVS,
) -> DataFrame:
    """Hours a run bounded by optional dates must build; with ``restate`` finished hours too."""
    lo, hi = run_bounds(start_date, end_date)
    project_start = dt.datetime.fromisoformat(PROJECT_START)
    if restate:
        return iv.candidate_hours(spark, max(lo, project_start), hi, models, envs)
    lo = max(lo, project_start)
    hi = min(hi, dt.datetime.fromisoformat(PROJECT_END))
    return iv.missing_hours(spark, finished_intervals(spark, source_dir), lo, hi, models, envs)


def stale_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished feature intervals whose input rows landed after the interval last finished.

    Input rows are first counted per ``(model, ts, landed_at)`` (drops land
    whole, so this shrinks them to a few rows per drop and hour), then
    matched to intervals through hour buckets.
    """
    last = (
        finished_intervals(spark, source_dir)
        .where(F.col("model").isin(*FEATURE_MODELS) & F.col("finished_at").isNotNull())
        .groupBy("model", "env", "interval_start", "interval_end")
        .agg(F.max("finished_at").alias("last_finished"))
    )
    retention = drops_of(spark, source_dir, RETENTION_DROPS).select(
        F.lit("mean_cust_retention").alias("model"), "ts", "landed_at"
    )
    cost = (
        drops_of(spark, source_dir, COST_DROPS)
        .where(F.col("part") < 4)
        .select(F.lit("cust_cost_spread").alias("model"), "ts", "landed_at")
    )
    rows = (
        retention.unionByName(cost)
        .where(F.col("ts").isNotNull())
        .groupBy("model", "ts", "landed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    matched = iv.hour_bucket_join(rows, last).where(F.col("landed_at") > F.col("last_finished"))
    return matched.groupBy("model", "env", "interval_start", "interval_end", "last_finished").agg(
        F.sum("_n").alias("n_late_rows")
    )


_HOURS = """
hours AS (
    SELECT m.model, e.env, h.interval_start, h.interval_start + INTERVAL 1 HOUR AS interval_end
    FROM (SELECT unnest(['mean_cust_retention', 'cust_cost_spread', 'train']) AS model) m,
         (SELECT unnest(['dev', 'prod']) AS env) e,
         (SELECT unnest(range(TIMESTAMP '{lo}', TIMESTAMP '{hi}', INTERVAL 1 HOUR)) AS interval_start) h
)"""

_MISSING = (
    "WITH "
    + _HOURS
    + """
SELECT h.* FROM hours h
WHERE NOT EXISTS (
    SELECT 1 FROM finished_intervals f
    WHERE f.model = h.model AND f.env = h.env AND f.finished_at IS NOT NULL
      AND f.interval_start <= h.interval_start AND f.interval_end >= h.interval_end
)"""
)

MISSING_INTERVALS_SQL = _MISSING.format(lo="2024-11-02 00:00:00", hi="2024-12-01 00:00:00")

BOUNDED_RUN_SQL = MISSING_INTERVALS_SQL

BACKFILL_BATCHES_SQL = (
    "WITH missing AS ("
    + MISSING_INTERVALS_SQL
    + """),
seq AS (
    SELECT *, interval_start - to_hours(row_number() OVER (PARTITION BY model, env ORDER BY interval_start)) AS island
    FROM missing
),
cut AS (
    SELECT *, (row_number() OVER (PARTITION BY model, env, island ORDER BY interval_start) - 1) // 24 AS b
    FROM seq
),
g AS (
    SELECT model, env, min(interval_start) AS batch_start, max(interval_end) AS batch_end,
           CAST(count(*) AS INTEGER) AS n_hours
    FROM cut GROUP BY model, env, island, b
)
SELECT model, env, CAST(row_number() OVER (PARTITION BY model, env ORDER BY batch_start) AS INTEGER) AS batch_no,
       batch_start, batch_end, n_hours
FROM g
"""
)

STALE_INTERVALS_SQL = """
WITH last AS (
    SELECT model, env, interval_start, interval_end, max(finished_at) AS last_finished
    FROM finished_intervals
    WHERE model IN ('mean_cust_retention', 'cust_cost_spread') AND finished_at IS NOT NULL
    GROUP BY ALL
),
rows AS (
    SELECT 'mean_cust_retention' AS model, ts, landed_at FROM retention_drops WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'cust_cost_spread' AS model, ts, landed_at FROM cost_drops WHERE ts IS NOT NULL AND part < 4
)
SELECT l.model, l.env, l.interval_start, l.interval_end, l.last_finished, count(*) AS n_late_rows
FROM last l JOIN rows r
  ON r.model = l.model AND r.ts >= l.interval_start AND r.ts < l.interval_end AND r.landed_at > l.last_finished
GROUP BY ALL
"""
