"""Profiling jobs over the raw drop tables: what arrived, how late, how skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import profiling as prof
from featureloom.plans.feature_jobs import silver_1
from featureloom.plans.jobs_common import COST_DROPS, RETENTION_DROPS, drops_of

SLICE_ORDER = ("drop_id", "id", "ts", "part", "value", "landed_at")


def drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per retention drop."""
    return prof.drop_counts(drops_of(spark, source_dir, RETENTION_DROPS))


def touched_dates(spark: SparkSession, source_dir: str, landed_since=None) -> DataFrame:
    """Dates of ``ts`` rewritten by the drops landed at or after ``landed_since`` (default all drops)."""
    return prof.touched_dates(drops_of(spark, source_dir, RETENTION_DROPS), landed_since)


def late_rows_report(spark: SparkSession, source_dir: str, allowed_seconds: int = 86400) -> DataFrame:
    """Late rows per drop of both drop tables."""
    return prof.late_rows(drops_of(spark, source_dir, RETENTION_DROPS), "retention", allowed_seconds).unionByName(
        prof.late_rows(drops_of(spark, source_dir, COST_DROPS), "cost", allowed_seconds)
    )


def approx_keys_per_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct keys and entities per retention drop."""
    return prof.approx_keys_per_drop(drops_of(spark, source_dir, RETENTION_DROPS))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of silver 1 values per entity."""
    return prof.value_quantiles(silver_1(spark, source_dir))


def hot_key_report(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Entities and keys holding a large share of all retention drop rows."""
    drops = drops_of(spark, source_dir, RETENTION_DROPS)
    total = drops.agg(F.count(F.lit(1))).first()[0]
    return prof.hot_keys(drops, total, share)


def slice_rows(spark: SparkSession, source_dir: str, offset: int = 50_000, length: int = 50_000) -> DataFrame:
    """Rows ``offset + 1`` .. ``offset + length`` of the retention drops in a fixed total order."""
    return prof.slice_by_position(drops_of(spark, source_dir, RETENTION_DROPS), SLICE_ORDER, offset, length)


DROP_COUNTS_SQL = """
SELECT drop_id, max(landed_at) AS landed_at, count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE part IS NULL) AS null_part, count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(DISTINCT (ts, part)) FILTER (WHERE ts IS NOT NULL AND part IS NOT NULL) AS n_keys,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM retention_drops GROUP BY drop_id
"""

TOUCHED_DATES_SQL = """
SELECT CAST(ts AS DATE) AS ds, count(*) AS n_rows,
       count(DISTINCT (ts, part)) FILTER (WHERE ts IS NOT NULL AND part IS NOT NULL) AS n_keys,
       min(landed_at) AS first_landed
FROM retention_drops GROUP BY 1
"""

LATE_ROWS_REPORT_SQL = """
SELECT 'retention' AS source, drop_id, max(landed_at) AS landed_at, count(*) AS n_late, min(ts) AS oldest_ts
FROM retention_drops WHERE ts IS NOT NULL AND landed_at > ts + INTERVAL 1 DAY GROUP BY drop_id
UNION ALL
SELECT 'cost' AS source, drop_id, max(landed_at) AS landed_at, count(*) AS n_late, min(ts) AS oldest_ts
FROM cost_drops WHERE ts IS NOT NULL AND landed_at > ts + INTERVAL 1 DAY GROUP BY drop_id
"""

HOT_KEY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total FROM retention_drops)
SELECT 'part' AS level, part, CAST(NULL AS TIMESTAMP) AS ts, count(*) AS n_rows, count(*) / any_value(total) AS share
FROM retention_drops, t GROUP BY part HAVING count(*) >= 0.01 * any_value(total)
UNION ALL
SELECT 'key' AS level, part, ts, count(*) AS n_rows, count(*) / any_value(total) AS share
FROM retention_drops, t WHERE ts IS NOT NULL AND part IS NOT NULL
GROUP BY part, ts HAVING count(*) >= 0.0001 * any_value(total)
"""

SLICE_ROWS_SQL = """
SELECT id, ts, part, value, drop_id, landed_at FROM retention_drops
ORDER BY drop_id NULLS FIRST, id NULLS FIRST, ts NULLS FIRST, part NULLS FIRST, value NULLS FIRST, landed_at NULLS FIRST
LIMIT 50000 OFFSET 50000
"""
