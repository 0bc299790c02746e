"""Jobs over feature values as they were known at a time: leak-free training rows, value history and trends.

Each job takes ``(spark, source_dir)`` plus keyword parameters and reads the drop tables in ``source_dir``. The SQL
beside a job (DuckDB dialect) states the rows it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import ts_literal
from featureloom.operators import features as feat
from featureloom.operators.cohorts import weekly_cohorts
from featureloom.operators.forecast import fit_label
from featureloom.operators.history import drop_values, known_at, value_versions
from featureloom.operators.trends import trailing_means
from featureloom.plans.feature_jobs import RUN_END, RUN_START, training_set
from featureloom.plans.feature_sql import BOTH_FEATURES, LABEL_EXPR, MEAN_EXPR, SILVER_CTE, WINDOW
from featureloom.plans.jobs_common import COST_DROPS, RETENTION_DROPS, drops_of
from featureloom.session import work_dir
from featureloom.sources.tables import PARTITION_COL, create_table, stored_schema, with_date

VERSIONS_CTE = f"""
versions_{{t}} AS (
    SELECT part, ts, landed_at, drop_id, SUM(value) AS total, COUNT(value) AS n_values,
           ({MEAN_EXPR}) * ({MEAN_EXPR}) AS value
    FROM {{t}} WHERE part IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)"""


def point_in_time_training(
    spark: SparkSession,
    source_dir: str,
    start=RUN_START,
    end=RUN_END,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """The training rows of ``start <= ts <= end`` with the newest feature values that had landed at each row's time.

    The label rests on all drops; the features only on what a prediction made at ``ts`` could have used, so later
    corrections do not leak into training. Rows stay when nothing was known; their feature columns are NULL.
    """
    rows = training_set(spark, source_dir, start, end, multiplier, min_cost, max_retention)
    in_time = (F.col("ts") <= ts_literal(end)) & (F.col("landed_at") <= ts_literal(end))
    usable = in_time & (F.col("part") < feat.COST_PART_LIMIT)  # the training rows have no other entities
    retention = drop_values(drops_of(spark, source_dir, RETENTION_DROPS).where(usable))
    spread = drop_values(drops_of(spark, source_dir, COST_DROPS).where(usable))
    return known_at(
        rows, {("mean_cust_retention", "retention_ts"): retention, ("cust_cost_spread", "spread_ts"): spread}
    )


POINT_IN_TIME_TRAINING_SQL = f"""
{BOTH_FEATURES},
{VERSIONS_CTE.format(t="retention_drops")},
{VERSIONS_CTE.format(t="cost_drops")},
labels AS (
    SELECT part, ts, {LABEL_EXPR.format(m=5.0, lo=1.0, hi=5.0)} AS prediction
    FROM retention JOIN spread USING (part, ts) WHERE {WINDOW}
),
known_retention AS (
    SELECT l.part, l.ts, v.value, v.ts AS value_ts
    FROM labels l JOIN versions_retention_drops v ON v.part = l.part AND v.ts <= l.ts AND v.landed_at <= l.ts
    QUALIFY row_number() OVER (PARTITION BY l.part, l.ts ORDER BY v.ts DESC, v.landed_at DESC, v.drop_id DESC) = 1
),
known_spread AS (
    SELECT l.part, l.ts, v.value, v.ts AS value_ts
    FROM labels l JOIN versions_cost_drops v ON v.part = l.part AND v.ts <= l.ts AND v.landed_at <= l.ts
    QUALIFY row_number() OVER (PARTITION BY l.part, l.ts ORDER BY v.ts DESC, v.landed_at DESC, v.drop_id DESC) = 1
)
SELECT CAST(l.part AS INT) AS part, l.ts, l.prediction, r.value AS mean_cust_retention, r.value_ts AS retention_ts,
       s.value AS cust_cost_spread, s.value_ts AS spread_ts
FROM labels l LEFT JOIN known_retention r USING (part, ts) LEFT JOIN known_spread s USING (part, ts)
"""


FORECAST_FROM = "2024-11-24 00:00:00"
INPUTS = {"x1": "mean_cust_retention", "x2": "cust_cost_spread"}


def label_forecast(
    spark: SparkSession,
    source_dir: str,
    score_from: str = FORECAST_FROM,
    multiplier: float = 5.0,
    min_cost: float = 10000.0,
    max_retention: float = 2500.0,
) -> DataFrame:
    """Fits a model of the label to the rows before ``score_from`` and gives the later rows their probability.

    The inputs are the logarithms of the feature values known at each row's time; rows without both are left out. The
    training rows and the coefficients are stored in one folder below the checkpoint root.
    """
    rows = point_in_time_training(
        spark, source_dir, multiplier=multiplier, min_cost=min_cost, max_retention=max_retention
    ).select("part", "ts", F.col("prediction").alias("label"), *[F.log1p(name).alias(x) for x, name in INPUTS.items()])
    folder = work_dir(spark, "label_forecast")
    rows.where("x1 IS NOT NULL AND x2 IS NOT NULL").write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    model = fit_label(rows.where(F.col("ts") < ts_literal(score_from)), "label", list(INPUTS))
    if model is None:
        return rows.select("part", "ts", "label", F.lit(0.0).alias("probability")).limit(0)
    spark.createDataFrame(
        [(score_from, model.n_rows, model.intercept, *model.weights)],
        "fitted_before string, n_rows long, b0 double, b1 double, b2 double",
    ).coalesce(1).write.parquet(f"{folder}/coefficients")
    later = rows.where(F.col("ts") >= ts_literal(score_from))
    return later.select("part", "ts", "label", model.probability([F.col(x) for x in INPUTS]).alias("probability"))


def feature_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history table, as written: every value each feature ever had, and from when to when it was current."""
    retention = value_versions(drop_values(drops_of(spark, source_dir, RETENTION_DROPS)))
    cost = drops_of(spark, source_dir, COST_DROPS).where(F.col("part") < feat.COST_PART_LIMIT)
    rows = retention.select(F.lit("mean_cust_retention").alias("feature"), "*").unionByName(
        value_versions(drop_values(cost)).select(F.lit("cust_cost_spread").alias("feature"), "*")
    )
    target = work_dir(spark, "feature_history")
    create_table(with_date(rows), target, ("feature", PARTITION_COL))
    return spark.read.schema(stored_schema(rows.schema)).parquet(target).select(*rows.columns)


FEATURE_HISTORY_SQL = f"""
WITH {VERSIONS_CTE.format(t="retention_drops")},
{VERSIONS_CTE.format(t="cost_drops")},
drop_values AS (
    SELECT 'mean_cust_retention' AS feature, * FROM versions_retention_drops
    UNION ALL SELECT 'cust_cost_spread', * FROM versions_cost_drops WHERE part < 4
),
compared AS (
    SELECT *, lag(total) OVER w AS before_total, lag(n_values) OVER w AS before_count
    FROM drop_values WINDOW w AS (PARTITION BY feature, part, ts ORDER BY landed_at, drop_id)
),
starts AS (
    SELECT * FROM compared
    WHERE before_count IS NULL OR (before_count = 0) <> (n_values = 0)
       OR (n_values > 0 AND total * before_count <> before_total * n_values)
)
SELECT feature, part, ts, CAST(row_number() OVER w AS INT) AS version, value, landed_at AS known_from,
       lead(landed_at) OVER w AS known_to
FROM starts WINDOW w AS (PARTITION BY feature, part, ts ORDER BY landed_at, drop_id)
"""


def trailing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each entity's mean retention value over the last 7 and 28 days, for every day it was observed."""
    return trailing_means(drops_of(spark, source_dir, RETENTION_DROPS))


def _trailing_columns(days: int) -> str:
    """A window's sum, in tenths, and its count of values."""
    inside = f"FILTER (v.day > d.day - {days})"
    return f"CAST(SUM(v.value * 10) {inside} AS HUGEINT) AS sum_{days}, COUNT(v.value) {inside} AS n_{days}"


def _exact_mean(total: str, n: str) -> str:
    """A sum in tenths over a count; past 2^53 the quotient's digits are written out, so that it is rounded once."""
    return f"""CASE WHEN {n} = 0 THEN NULL WHEN abs({total}) <= 9007199254740992 THEN CAST({total} AS DOUBLE) / ({n} * 10)
        ELSE sign({total}) * CAST(abs({total}) // ({n} * 10) || '.' || lpad(CAST(
            abs({total}) % ({n} * 10) * 1000000000000000000 // ({n} * 10) AS VARCHAR), 18, '0') AS DOUBLE) END"""


TRAILING_FEATURES_SQL = f"""
WITH {SILVER_CTE.format(t="retention_drops")},
observed AS (
    SELECT part, CAST(ts AS DATE) AS day, value
    FROM silver_retention_drops WHERE ts IS NOT NULL AND part IS NOT NULL
),
days AS (SELECT DISTINCT part, day FROM observed),
totals AS (
    SELECT d.part, d.day, {_trailing_columns(7)}, {_trailing_columns(28)}
    FROM days d JOIN observed v ON v.part = d.part AND v.day BETWEEN d.day - 27 AND d.day
    GROUP BY d.part, d.day
)
SELECT part, day, n_7 AS n_7d, {_exact_mean("sum_7", "n_7")} AS mean_7d,
       n_28 AS n_28d, {_exact_mean("sum_28", "n_28")} AS mean_28d
FROM totals
"""


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the entities first observed in each week, the share still observed in every later week."""
    return weekly_cohorts(drops_of(spark, source_dir, RETENTION_DROPS))


RETENTION_COHORTS_SQL = f"""
WITH {SILVER_CTE.format(t="retention_drops")},
observed AS (
    SELECT part, CAST(date_trunc('week', ts) AS DATE) AS week, value
    FROM silver_retention_drops WHERE ts IS NOT NULL AND part IS NOT NULL
),
cohorts AS (SELECT part, min(week) AS cohort_week FROM observed GROUP BY part),
sizes AS (SELECT cohort_week, count(*) AS n_parts FROM cohorts GROUP BY cohort_week),
weeks AS (
    SELECT cohort_week, n_parts, CAST(unnest(range(
        CAST(0 AS BIGINT), (SELECT max(week) FROM observed) - cohort_week + 1, CAST(7 AS BIGINT))) // 7 AS INT) AS week_no
    FROM sizes
),
active AS (
    SELECT cohort_week, (week - cohort_week) // 7 AS week_no, count(DISTINCT part) AS n_active,
           CAST(SUM(value * 10) AS HUGEINT) AS total, COUNT(value) AS n_values
    FROM observed JOIN cohorts USING (part) GROUP BY ALL
)
SELECT cohort_week, week_no, n_parts, coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / n_parts AS share,
       {_exact_mean("total", "n_values")} AS mean_value
FROM weeks LEFT JOIN active USING (cohort_week, week_no)
"""
