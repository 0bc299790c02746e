"""Jobs running the pipeline end to end in a fresh store below the checkpoint root.

Each job builds whatever stored state its question starts from (silver
tables, feature tables, the interval record), runs the step in question and
returns the table that step leaves behind.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import ts_between, ts_literal
from featureloom.operators import features as feat
from featureloom.operators.quality import keyed_diff
from featureloom.operators.totals import key_features
from featureloom.plans import pipeline as pl
from featureloom.plans import silver
from featureloom.plans.feature_jobs import RUN_END, RUN_START, training_set
from featureloom.plans.feature_sql import BOTH_FEATURES, LABEL_EXPR, MEAN_EXPR, RETENTION_CTE, SILVER_CTE, SPREAD_CTE, WINDOW
from featureloom.plans.interval_jobs import run_bounds
from featureloom.plans.jobs_common import COST_DROPS, PROJECT_END, PROJECT_START, RETENTION_DROPS, drops_of, read_input
from featureloom.plans.store import FeatureStore, within
from featureloom.schemas import FINISHED_INTERVALS_SCHEMA, GOLD_SCHEMA, RETENTION_SCHEMA
from featureloom.session import work_dir
from featureloom.sources.tables import create_table, path_exists, read_table, with_date

DEFAULT_PUBLISH_WINDOWS = (
    ("2024-11-02 00:00:00", "2024-11-10 23:59:59.999999"),
    ("2024-11-08 00:00:00", "2024-11-16 23:59:59.999999"),
)
ADHOC_SQL = """
SELECT r.part, count(*) AS n_days, avg(r.mean_cust_retention) AS avg_retention,
       avg(s.cust_cost_spread) AS avg_spread, sum(CAST(t.prediction AS INT)) AS n_true
FROM mean_cust_retention r
JOIN cust_cost_spread s ON r.part = s.part AND r.ts = s.ts
JOIN train t ON t.part = r.part AND t.ts = r.ts
GROUP BY r.part
"""


def _new_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(work_dir(spark, "store"))


def _drops(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return drops_of(spark, source_dir, RETENTION_DROPS), drops_of(spark, source_dir, COST_DROPS)


def build_features(
    spark: SparkSession,
    source_dir: str,
    start_date="2024-11-02",
    end_date="2024-11-30",
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """The training table written by a full run over the date range."""
    d1, d2 = _drops(spark, source_dir)
    return pl.build_features(
        spark, _new_store(spark), d1, d2, start_date, end_date, "dev", multiplier, min_cost, max_retention
    )


def environment_build(spark: SparkSession, source_dir: str, env: str = "dev", as_of: str = "2024-12-01") -> DataFrame:
    """The training table built into ``env``'s namespace."""
    d1, d2 = _drops(spark, source_dir)
    return pl.environment_build(spark, _new_store(spark), d1, d2, env, as_of)


def incremental_rebuild(
    spark: SparkSession,
    source_dir: str,
    cutoff: str = "2024-11-20 00:00:00",
    start: str = "2024-11-10 06:00:00",
    end: str = "2024-11-12 18:00:00",
) -> DataFrame:
    """Feature 1 built from drops landed before ``cutoff``, then ``[start, end)`` rebuilt after all drops."""
    store, env = _new_store(spark), "dev"
    drops = drops_of(spark, source_dir, RETENTION_DROPS)
    applied = store.silver_path(env, pl.SILVER_1 + "_applied")
    silver.ingest_drops(spark, silver.drops_landed(drops, end=cutoff), store.silver_path(env, pl.SILVER_1), applied_log=applied)
    pl.build_feature_all_time(spark, store, env, pl.RETENTION)
    silver.ingest_drops(spark, drops, store.silver_path(env, pl.SILVER_1), applied_log=applied)
    pl.build_feature_window(spark, store, env, pl.RETENTION, start, end, audit=True)
    store.record_finished(spark, env, pl.RETENTION, [(start, end)])
    return store.read_model(spark, env, pl.RETENTION)


def restate_touched_days(spark: SparkSession, source_dir: str, cutoff: str = "2024-11-20 00:00:00") -> DataFrame:
    """Both features after ingesting the drops landed from ``cutoff`` and rebuilding only the dates they touched."""
    store, env = _new_store(spark), "dev"
    d1, d2 = _drops(spark, source_dir)
    pl.ingest(spark, store, env, silver.drops_landed(d1, end=cutoff), silver.drops_landed(d2, end=cutoff))
    pl.build_feature_all_time(spark, store, env, pl.RETENTION)
    pl.build_feature_all_time(spark, store, env, pl.SPREAD)
    touched_1, touched_2 = pl.ingest(spark, store, env, silver.drops_landed(d1, start=cutoff), silver.drops_landed(d2, start=cutoff))
    pl.restate_dates(spark, store, env, pl.RETENTION, touched_1)
    pl.restate_dates(spark, store, env, pl.SPREAD, touched_2)
    r = store.read_model(spark, env, pl.RETENTION).select(
        F.lit(pl.RETENTION).alias("feature"), "part", "ts", F.col(pl.RETENTION).alias("value")
    )
    s = store.read_model(spark, env, pl.SPREAD).select(
        F.lit(pl.SPREAD).alias("feature"), "part", "ts", F.col(pl.SPREAD).alias("value")
    )
    return r.unionByName(s)


def backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature 1 rows written by backfilling the missing hours of ``mean_cust_retention`` in ``dev``."""
    store, env = _new_store(spark), "dev"
    record = read_input(spark, source_dir, "finished_intervals", FINISHED_INTERVALS_SCHEMA)
    record.write.mode("errorifexists").parquet(store.intervals_path(env))
    silver.ingest_drops(spark, drops_of(spark, source_dir, RETENTION_DROPS), store.silver_path(env, pl.SILVER_1))
    pl.backfill(spark, store, env, pl.RETENTION)
    return store.read_model(spark, env, pl.RETENTION)


def run_models(
    spark: SparkSession, source_dir: str, env: str = "dev", start_date=None, end_date=None, restate: bool = False
) -> DataFrame:
    """The rows a run builds: every unfinished hour of both features and the training table between two dates."""
    store = _new_store(spark)
    read_input(spark, source_dir, "finished_intervals", FINISHED_INTERVALS_SCHEMA).write.parquet(store.intervals_path(env))
    pl.ingest(spark, store, env, *_drops(spark, source_dir))
    lo, hi = run_bounds(start_date, end_date)
    lo = max(lo, dt.datetime.fromisoformat(PROJECT_START))
    if not restate:
        hi = min(hi, dt.datetime.fromisoformat(PROJECT_END))
    built = pl.run_models(spark, store, env, lo, hi, restate)
    parts = []
    for model in (pl.RETENTION, pl.SPREAD, pl.TRAIN):
        value, label = (F.lit(None), F.col("prediction")) if model == pl.TRAIN else (F.col(model), F.lit(None))
        parts.append(
            within(store.read_model(spark, env, model), built[model]).select(
                F.lit(model).alias("model"),
                F.col("part").cast("bigint").alias("part"),
                "ts",
                value.cast("double").alias("value"),
                label.cast("boolean").alias("prediction"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_gold(
    spark: SparkSession, source_dir: str, env: str = "prod", start: str = RUN_START, end: str = RUN_END
) -> DataFrame:
    """The gold table after publishing fresh training rows (with both features) over the window."""
    gold = work_dir(spark, "gold") + "/train"
    create_table(with_date(read_input(spark, source_dir, "gold_training", GOLD_SCHEMA)), gold)
    rows = training_set(spark, source_dir, start, end, keep_features=True)
    pl.publish_gold(spark, rows, gold, env)
    return read_table(spark, gold, GOLD_SCHEMA)


def gold_reconciliation(
    spark: SparkSession,
    source_dir: str,
    cutoff: str = "2024-11-20 00:00:00",
    retention_tolerance: float = 0.01,
    spread_tolerance: float = 0.01,
) -> DataFrame:
    """Published gold, as of the drops landed before ``cutoff``, against a rebuild from all drops.

    One row for each key of the default window on which they disagree beyond the tolerances.
    """
    gold = work_dir(spark, "gold") + "/train"
    create_table(with_date(read_input(spark, source_dir, "gold_training", GOLD_SCHEMA)), gold)
    early = [silver.drops_landed(drops, end=cutoff) for drops in _drops(spark, source_dir)]
    features = feat.retention_of_drops(early[0]), feat.cost_spread_of_drops(early[1])
    pl.publish_gold(spark, feat.training_rows(*features, RUN_START, RUN_END, keep_features=True), gold, "prod")
    published = read_table(spark, gold, GOLD_SCHEMA).where(ts_between("ts", RUN_START, RUN_END))
    fresh = training_set(spark, source_dir, keep_features=True)
    tolerances = {"mean_cust_retention": retention_tolerance, "cust_cost_spread": spread_tolerance, "prediction": None}
    found = keyed_diff(published, fresh, ["part", "ts"], tolerances)
    names = {"mean_cust_retention": "retention", "cust_cost_spread": "spread", "prediction": "prediction"}
    columns = [F.col(f"{side}_{c}").alias(f"{to}_{n}") for c, n in names.items() for side, to in (("actual", "gold"), ("expected", "fresh"))]
    return found.select("part", "ts", "status", *columns)


def feature_totals(spark: SparkSession, source_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Both features kept from stored totals: built from the drops before ``cutoff``, then updated with the later ones.

    An update reads the new drops and the totals of the dates that they touch, and rewrites both features there.
    Returns the totals afterwards.
    """
    store, env = _new_store(spark), "dev"
    retention, cost = _drops(spark, source_dir)
    parts = []
    for model, drops in ((pl.RETENTION, retention), (pl.SPREAD, cost.where(F.col("part") < feat.COST_PART_LIMIT))):
        for batch in (silver.drops_landed(drops, end=cutoff), silver.drops_landed(drops, start=cutoff)):
            pl.update_feature_totals(spark, store, env, model, batch)
        rows = key_features(pl.read_totals(spark, store, env, model))
        parts.append(rows.select(F.lit(model).alias("feature"), "*"))
    return parts[0].unionByName(parts[1])


def publish_window(
    spark: SparkSession, source_dir: str, env: str = "prod", windows=DEFAULT_PUBLISH_WINDOWS
) -> DataFrame:
    """The gold feature-1 table after building and publishing each window in order."""
    store, build_env = _new_store(spark), "dev"
    silver.ingest_drops(spark, drops_of(spark, source_dir, RETENTION_DROPS), store.silver_path(build_env, pl.SILVER_1))
    gold = store.gold_path(pl.RETENTION)
    for start, end in windows:
        lo, hi = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end) + pl.ONE_MICRO
        pl.build_feature_window(spark, store, build_env, pl.RETENTION, lo, hi)
        rows = store.read_model(spark, build_env, pl.RETENTION, lo, hi)
        pl.publish_gold(spark, rows, gold, env)
    if not path_exists(spark, gold):
        return spark.createDataFrame([], RETENTION_SCHEMA)
    return read_table(spark, gold, RETENTION_SCHEMA)


def scan_model(
    spark: SparkSession, source_dir: str, model: str = "mean_cust_retention", start: str = RUN_START, end: str = RUN_END
) -> DataFrame:
    """A stored feature's rows for ``start <= ts <= end``, resolved by model name."""
    if model not in (pl.RETENTION, pl.SPREAD):
        raise KeyError(f"unknown model {model!r}")
    store, env = _new_store(spark), "dev"
    d1, d2 = _drops(spark, source_dir)
    pl.ingest(spark, store, env, d1, d2)
    pl.build_feature_all_time(spark, store, env, model)
    hi = dt.datetime.fromisoformat(end) + pl.ONE_MICRO
    rows = store.read_model(spark, env, model, start, hi)
    return rows.where(F.col("ts") <= ts_literal(end)).select("part", "ts", F.col(model).alias("value"))


def adhoc_sql(spark: SparkSession, source_dir: str, sql: str = ADHOC_SQL) -> DataFrame:
    """Analyst SQL over the stored feature and training tables of a full run, registered by model name."""
    store = _new_store(spark)
    d1, d2 = _drops(spark, source_dir)
    pl.build_features(spark, store, d1, d2)
    store.register_views(spark, "dev")
    return spark.sql(sql)


def _features_sql(where_1: str = "true", where_2: str = "true") -> str:
    from featureloom.plans.feature_sql import MEAN_EXPR

    def silver_of(t: str, where: str) -> str:
        return f"""
ranked_{t} AS (
    SELECT id, ts, part, value,
           rank() OVER (PARTITION BY ts, part ORDER BY landed_at DESC, drop_id DESC) AS rk
    FROM {t} WHERE ts IS NOT NULL AND part IS NOT NULL AND {where}
),
silver_{t} AS (
    SELECT id, ts, part, value FROM ranked_{t} WHERE rk = 1
    UNION ALL SELECT id, ts, part, value FROM {t} WHERE (ts IS NULL OR part IS NULL) AND {where}
)"""

    return (
        "WITH "
        + silver_of("retention_drops", where_1)
        + ","
        + silver_of("cost_drops", where_2)
        + f""",
retention AS (
    SELECT part, ts, ({MEAN_EXPR}) * ({MEAN_EXPR}) AS mean_cust_retention
    FROM silver_retention_drops WHERE ts IS NOT NULL GROUP BY part, ts
),
spread AS (
    SELECT part, ts, ({MEAN_EXPR}) * ({MEAN_EXPR}) AS cust_cost_spread
    FROM silver_cost_drops WHERE ts IS NOT NULL AND part < 4 GROUP BY part, ts
)"""
    )


def _training_sql(lo: str, hi: str) -> str:
    return (
        _features_sql()
        + f"""
SELECT CAST(r.part AS INTEGER) AS part, r.ts,
       COALESCE(s.cust_cost_spread * 5.0 > 1.0 AND r.mean_cust_retention < 5.0, false) AS prediction
FROM retention r JOIN spread s ON r.part = s.part AND r.ts = s.ts
WHERE r.ts >= TIMESTAMP '{lo}' AND r.ts < TIMESTAMP '{hi}'
"""
    )


BUILD_FEATURES_SQL = _training_sql("2024-11-02 00:00:00", "2024-12-01 00:00:00")
ENVIRONMENT_BUILD_SQL = _training_sql("2024-11-24 00:00:00", "2024-12-01 00:00:00")

INCREMENTAL_REBUILD_SQL = f"""
WITH after AS ({_features_sql()} SELECT * FROM retention
     WHERE ts >= TIMESTAMP '2024-11-10 06:00:00' AND ts < TIMESTAMP '2024-11-12 18:00:00'),
before AS ({_features_sql("landed_at < TIMESTAMP '2024-11-20 00:00:00'")} SELECT * FROM retention
     WHERE NOT (ts >= TIMESTAMP '2024-11-10 06:00:00' AND ts < TIMESTAMP '2024-11-12 18:00:00'))
SELECT * FROM after UNION ALL SELECT * FROM before
"""

RESTATE_TOUCHED_DAYS_SQL = (
    _features_sql()
    + """
SELECT 'mean_cust_retention' AS feature, part, ts, mean_cust_retention AS value FROM retention
UNION ALL
SELECT 'cust_cost_spread' AS feature, part, ts, cust_cost_spread AS value FROM spread
"""
)

BACKFILL_RUN_SQL = (
    _features_sql()
    + """,
hours AS (
    SELECT unnest(range(TIMESTAMP '2024-11-02 00:00:00', TIMESTAMP '2024-12-01 00:00:00', INTERVAL 1 HOUR)) AS h
),
missing AS (
    SELECT h FROM hours WHERE NOT EXISTS (
        SELECT 1 FROM finished_intervals f
        WHERE f.model = 'mean_cust_retention' AND f.env = 'dev' AND f.finished_at IS NOT NULL
          AND f.interval_start <= h AND f.interval_end >= h + INTERVAL 1 HOUR)
)
SELECT r.* FROM retention r
WHERE EXISTS (SELECT 1 FROM missing m WHERE r.ts >= m.h AND r.ts < m.h + INTERVAL 1 HOUR)
"""
)

PUBLISH_GOLD_SQL = (
    _features_sql()
    + """,
source AS (
    SELECT r.part, r.ts, r.mean_cust_retention, s.cust_cost_spread,
           COALESCE(s.cust_cost_spread * 5.0 > 1.0 AND r.mean_cust_retention < 5.0, false) AS prediction
    FROM retention r JOIN spread s ON r.part = s.part AND r.ts = s.ts
    WHERE r.ts BETWEEN TIMESTAMP '2024-11-02 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59.999999'
)
SELECT * FROM source
UNION ALL
SELECT g.part, g.ts, g.mean_cust_retention, g.cust_cost_spread, g.prediction FROM gold_training g
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.part = g.part AND s.ts = g.ts)
"""
)

PUBLISH_WINDOW_SQL = (
    _features_sql()
    + """,
w1 AS (SELECT * FROM retention WHERE ts BETWEEN TIMESTAMP '2024-11-02 00:00:00' AND TIMESTAMP '2024-11-10 23:59:59.999999'),
w2 AS (SELECT * FROM retention WHERE ts BETWEEN TIMESTAMP '2024-11-08 00:00:00' AND TIMESTAMP '2024-11-16 23:59:59.999999')
SELECT * FROM w1 WHERE part IS NULL
   OR NOT EXISTS (SELECT 1 FROM w2 WHERE w2.part = w1.part AND w2.ts = w1.ts)
UNION ALL
SELECT * FROM w2
"""
)

SCAN_MODEL_SQL = (
    _features_sql()
    + """
SELECT part, ts, mean_cust_retention AS value FROM retention
WHERE ts BETWEEN TIMESTAMP '2024-11-02 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59.999999'
"""
)

_EARLY_FEATURES = (
    SILVER_CTE.format(t="early_retention")
    + ","
    + SILVER_CTE.format(t="early_cost")
    + ","
    + RETENTION_CTE.replace("retention AS", "early_mean AS").replace("silver_retention_drops", "silver_early_retention")
    + ","
    + SPREAD_CTE.replace("spread AS", "early_spread AS").replace("silver_cost_drops", "silver_early_cost")
)

GOLD_RECONCILIATION_SQL = f"""
{BOTH_FEATURES},
early_retention AS (SELECT * FROM retention_drops WHERE landed_at < TIMESTAMP '2024-11-20 00:00:00'),
early_cost AS (SELECT * FROM cost_drops WHERE landed_at < TIMESTAMP '2024-11-20 00:00:00'),
{_EARLY_FEATURES},
fresh AS (
    SELECT part, ts, mean_cust_retention AS r, cust_cost_spread AS s, {LABEL_EXPR.format(m=5.0, lo=1.0, hi=5.0)} AS p
    FROM retention JOIN spread USING (part, ts) WHERE {WINDOW}
),
source AS (
    SELECT part, ts, mean_cust_retention AS r, cust_cost_spread AS s, {LABEL_EXPR.format(m=5.0, lo=1.0, hi=5.0)} AS p
    FROM early_mean JOIN early_spread USING (part, ts) WHERE {WINDOW}
),
gold AS (
    SELECT * FROM source UNION ALL
    SELECT part, ts, mean_cust_retention, cust_cost_spread, prediction FROM gold_training g
    WHERE {WINDOW} AND NOT EXISTS (SELECT 1 FROM source s WHERE s.part = g.part AND s.ts = g.ts)
),
one AS (SELECT part, ts, COUNT(*) AS n, any_value(r) AS r, any_value(s) AS s, any_value(p) AS p FROM gold GROUP BY part, ts),
compared AS (
    SELECT part, ts,
           CASE WHEN g.n > 1 THEN 'repeated' WHEN g.n IS NULL THEN 'missing' WHEN f.p IS NULL THEN 'extra'
                WHEN g.p <> f.p OR NOT (g.r IS NOT DISTINCT FROM f.r OR coalesce(abs(g.r - f.r) <= 0.01 * f.r, false))
                     OR NOT (g.s IS NOT DISTINCT FROM f.s OR coalesce(abs(g.s - f.s) <= 0.01 * f.s, false))
                THEN 'differs' END AS status,
           g.r AS gr, f.r AS fr, g.s AS gs, f.s AS fs, g.p AS gp, f.p AS fp
    FROM one g FULL JOIN fresh f USING (part, ts)
)
SELECT part, ts, status, CASE WHEN status <> 'repeated' THEN gr END AS gold_retention, fr AS fresh_retention,
       CASE WHEN status <> 'repeated' THEN gs END AS gold_spread, fs AS fresh_spread,
       CASE WHEN status <> 'repeated' THEN gp END AS gold_prediction, fp AS fresh_prediction
FROM compared WHERE status IS NOT NULL
"""

_TOTALS = f"""COUNT(*) AS n_rows, COUNT(value) AS n_values, CAST(SUM(value) AS DECIMAL(38, 1)) AS total,
       ({MEAN_EXPR}) * ({MEAN_EXPR}) AS value"""

FEATURE_TOTALS_SQL = f"""
{BOTH_FEATURES}
SELECT 'mean_cust_retention' AS feature, part, ts, {_TOTALS}
FROM silver_retention_drops WHERE ts IS NOT NULL GROUP BY part, ts
UNION ALL
SELECT 'cust_cost_spread', part, ts, {_TOTALS}
FROM silver_cost_drops WHERE ts IS NOT NULL AND part < 4 GROUP BY part, ts
"""
