"""SQL (DuckDB dialect) stating what the feature jobs return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs. Each query
states the semantics directly: per-key last drop by ``rank()`` over the
landing order, exact decimal sums, and the mean as a double.
"""

SILVER_CTE = """
ranked_{t} AS (
    SELECT id, ts, part, value,
           rank() OVER (PARTITION BY ts, part ORDER BY landed_at DESC, drop_id DESC) AS rk
    FROM {t} WHERE ts IS NOT NULL AND part IS NOT NULL
),
silver_{t} AS (
    SELECT id, ts, part, value FROM ranked_{t} WHERE rk = 1
    UNION ALL
    SELECT id, ts, part, value FROM {t} WHERE ts IS NULL OR part IS NULL
)"""

MEAN_EXPR = (
    "CASE WHEN COUNT(value) = 0 THEN NULL "
    "ELSE CAST(SUM(value) * 10 AS DOUBLE) / CAST(COUNT(value) * 10 AS DOUBLE) END"
)

RETENTION_CTE = f"""
retention AS (
    SELECT part, ts, ({MEAN_EXPR}) * ({MEAN_EXPR}) AS mean_cust_retention
    FROM silver_retention_drops WHERE ts IS NOT NULL GROUP BY part, ts
)"""

SPREAD_CTE = f"""
spread AS (
    SELECT part, ts, ({MEAN_EXPR}) * ({MEAN_EXPR}) AS cust_cost_spread
    FROM silver_cost_drops WHERE ts IS NOT NULL AND part < 4 GROUP BY part, ts
)"""

BOTH_FEATURES = (
    "WITH "
    + SILVER_CTE.format(t="retention_drops")
    + ","
    + SILVER_CTE.format(t="cost_drops")
    + ","
    + RETENTION_CTE
    + ","
    + SPREAD_CTE
)

WINDOW = "ts BETWEEN TIMESTAMP '2024-11-02 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59.999999'"

FEATURE_RETENTION_SQL = "WITH " + SILVER_CTE.format(t="retention_drops") + "," + RETENTION_CTE + " SELECT * FROM retention"

FEATURE_COST_SPREAD_SQL = "WITH " + SILVER_CTE.format(t="cost_drops") + "," + SPREAD_CTE + " SELECT * FROM spread"

LABEL_EXPR = (
    "COALESCE(cust_cost_spread * {m} > {lo} AND mean_cust_retention < {hi}, false)"
)

TRAINING_WITH_FEATURES = (
    BOTH_FEATURES
    + f""",
training AS (
    SELECT r.part, r.ts, r.mean_cust_retention, s.cust_cost_spread
    FROM retention r JOIN spread s ON r.part = s.part AND r.ts = s.ts
    WHERE r.{WINDOW}
)"""
)

TRAINING_SET_SQL = (
    TRAINING_WITH_FEATURES
    + " SELECT CAST(part AS INTEGER) AS part, ts, "
    + LABEL_EXPR.format(m=5.0, lo=1.0, hi=5.0)
    + " AS prediction FROM training"
)

GROUPED_MEAN_SQL = f"""
SELECT part, ts, COUNT(value) AS n_values, {MEAN_EXPR} AS mean_value
FROM retention_drops GROUP BY part, ts
"""

THRESHOLD_LABEL_SQL = (
    "SELECT part, ts, mean_cust_retention, cust_cost_spread, "
    + LABEL_EXPR.format(m=5.0, lo=1.0, hi=5.0)
    + " AS prediction FROM gold_training"
)

CONFORM_SCHEMA_SQL = "SELECT CAST(part AS INTEGER) AS part, ts, prediction FROM gold_training"

JOIN_COVERAGE_SQL = (
    BOTH_FEATURES
    + f"""
SELECT COALESCE(r.part, s.part) AS part, COALESCE(r.ts, s.ts) AS ts,
       CASE WHEN s.part IS NULL THEN 'retention_only' ELSE 'spread_only' END AS present_in
FROM (SELECT * FROM retention WHERE part IS NOT NULL AND {WINDOW}) r
FULL OUTER JOIN (SELECT * FROM spread WHERE part IS NOT NULL AND {WINDOW}) s
  ON r.part = s.part AND r.ts = s.ts
WHERE r.part IS NULL OR s.part IS NULL
"""
)

THRESHOLD_SWEEP_SQL = (
    TRAINING_WITH_FEATURES
    + """
SELECT CAST(m AS DOUBLE) AS multiplier, CAST(lo AS DOUBLE) AS min_cost, CAST(hi AS DOUBLE) AS max_retention,
       COUNT(t.part) AS n_rows,
       COUNT(t.part) FILTER (WHERE COALESCE(cust_cost_spread * m > lo AND mean_cust_retention < hi, false)) AS n_true,
       COUNT(t.part) FILTER (WHERE mean_cust_retention IS NULL OR cust_cost_spread IS NULL) AS n_null_feature
FROM (VALUES (5.0, 1.0, 5.0), (5.0, 10000.0, 2500.0)) v(m, lo, hi) LEFT JOIN training t ON true
GROUP BY m, lo, hi
"""
)

AUDIT_VIOLATIONS_SQL = (
    BOTH_FEATURES
    + """
SELECT 'mean_cust_retention' AS model, part, ts, mean_cust_retention AS value FROM retention WHERE part < 0
UNION ALL
SELECT 'cust_cost_spread' AS model, part, ts, cust_cost_spread AS value FROM spread WHERE part < 0
"""
)

GRAIN_CHECK_SQL = """
SELECT part, ts, SUM(c) AS n_rows, COUNT(*) AS n_distinct
FROM (SELECT part, ts, mean_cust_retention, cust_cost_spread, prediction, COUNT(*) AS c
      FROM gold_training GROUP BY ALL)
GROUP BY part, ts HAVING SUM(c) > 1
"""

OBSERVATION_DUPLICATES_SQL = (
    "WITH "
    + SILVER_CTE.format(t="retention_drops")
    + """
SELECT id, ts, COUNT(*) AS n_rows,
       COUNT(DISTINCT COALESCE(CAST(value AS VARCHAR), '<null>')) AS n_values,
       COUNT(DISTINCT COALESCE(CAST(part AS VARCHAR), '<null>')) AS n_parts
FROM silver_retention_drops GROUP BY id, ts HAVING COUNT(*) > 1
"""
)

EXPECTED_ROWS_DIFF_SQL = (
    TRAINING_WITH_FEATURES
    + """,
actual AS (
    SELECT part, ts, mean_cust_retention, cust_cost_spread,
           COALESCE(cust_cost_spread * 5.0 > 1.0 AND mean_cust_retention < 5.0, false) AS prediction
    FROM training
),
d AS (
    SELECT part, ts, mean_cust_retention, cust_cost_spread, prediction, SUM(s) AS d FROM (
        SELECT *, 1 AS s FROM actual
        UNION ALL
        SELECT part, ts, mean_cust_retention, cust_cost_spread, prediction, -1 AS s
        FROM gold_training WHERE """
    + WINDOW
    + """
    ) GROUP BY ALL
)
SELECT CASE WHEN d > 0 THEN 'actual_only' ELSE 'expected_only' END AS side,
       part, ts, mean_cust_retention, cust_cost_spread, prediction, CAST(abs(d) AS BIGINT) AS n
FROM d WHERE d <> 0
"""
)

LATEST_FEATURES_SQL = f"""
WITH r AS ({FEATURE_RETENTION_SQL}), s AS ({FEATURE_COST_SPREAD_SQL}),
newest_r AS (
    SELECT part, arg_max(mean_cust_retention, ts) AS mean_cust_retention, max(ts) AS retention_ts
    FROM r WHERE part IS NOT NULL AND mean_cust_retention IS NOT NULL GROUP BY part
),
newest_s AS (
    SELECT part, arg_max(cust_cost_spread, ts) AS cust_cost_spread, max(ts) AS spread_ts
    FROM s WHERE part IS NOT NULL AND cust_cost_spread IS NOT NULL GROUP BY part
)
SELECT part, mean_cust_retention, retention_ts, cust_cost_spread, spread_ts
FROM newest_r FULL JOIN newest_s USING (part)
"""
