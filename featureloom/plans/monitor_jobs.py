"""Jobs that watch what arrives and what the features become: repeated deliveries and drift.

Each job takes ``(spark, source_dir)`` plus keyword parameters and reads the drop tables in ``source_dir``. The SQL
beside a job (DuckDB dialect) states the rows it returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import features as feat
from featureloom.operators.drift import weekly_drift
from featureloom.operators.resends import resent
from featureloom.plans.jobs_common import COST_DROPS, PROJECT_START, RETENTION_DROPS, drops_of


def resent_drops(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Drops that hold mostly the rows of an earlier drop of the same table, and which one."""
    retention = resent(drops_of(spark, source_dir, RETENTION_DROPS), threshold)
    cost = resent(drops_of(spark, source_dir, COST_DROPS), threshold)
    return retention.select(F.lit("retention").alias("source"), "*").unionByName(
        cost.select(F.lit("cost").alias("source"), "*")
    )


def _resent_cte(table: str, source: str) -> str:
    return f"""
content_{source} AS (
    SELECT DISTINCT drop_id, landed_at, id, ts, part, value FROM {table}
    WHERE id IS NOT NULL AND ts IS NOT NULL AND part IS NOT NULL AND value IS NOT NULL
),
sizes_{source} AS (SELECT drop_id, COUNT(*) AS size FROM content_{source} GROUP BY drop_id),
pairs_{source} AS (
    SELECT b.drop_id, a.drop_id AS resent_of, a.landed_at, COUNT(*) AS n_common
    FROM content_{source} a JOIN content_{source} b USING (id, ts, part, value)
    WHERE (a.landed_at, a.drop_id) < (b.landed_at, b.drop_id) GROUP BY ALL
),
resent_{source} AS (
    SELECT '{source}' AS source, p.drop_id, p.resent_of, p.n_common,
           p.n_common / (s.size + o.size - p.n_common) AS similarity
    FROM pairs_{source} p JOIN sizes_{source} s ON s.drop_id = p.drop_id JOIN sizes_{source} o ON o.drop_id = p.resent_of
    QUALIFY row_number() OVER (PARTITION BY p.drop_id ORDER BY similarity DESC, p.landed_at, p.resent_of) = 1
)"""


RESENT_DROPS_SQL = f"""
WITH {_resent_cte("retention_drops", "retention")}, {_resent_cte("cost_drops", "cost")}
SELECT * FROM (SELECT * FROM resent_retention UNION ALL SELECT * FROM resent_cost) WHERE similarity >= 0.5
"""


def feature_drift(spark: SparkSession, source_dir: str, start: dt.date = dt.date.fromisoformat(PROJECT_START)) -> DataFrame:
    """How far each feature's values of each week from ``start`` on lie from those before it."""
    retention = feat.retention_of_drops(drops_of(spark, source_dir, RETENTION_DROPS))
    spread = feat.cost_spread_of_drops(drops_of(spark, source_dir, COST_DROPS))
    values = [
        rows.select(F.lit(rows.columns[-1]).alias("feature"), "ts", F.col(rows.columns[-1]).alias("value"))
        for rows in (retention, spread)
    ]
    return weekly_drift(values[0].unionByName(values[1]), start)
