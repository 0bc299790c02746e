"""The project's own models written as user-defined models, and jobs that run them.

``cust_cost_spread`` is defined as SQL with the entity bound as a project
variable; ``train`` is defined as a Python function of its window. Running
them through the model runners must give the same rows as the built-in
operators, which the tests check.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featureloom.operators import features as feat
from featureloom.plans import pipeline as pl
from featureloom.plans import silver
from featureloom.plans.feature_jobs import retention_rows
from featureloom.plans.jobs_common import COST_DROPS, RETENTION_DROPS, drops_of
from featureloom.plans.models import ModelContext, PythonModel, SqlModel, map_batches, run_python_model, run_sql_model
from featureloom.plans.store import FeatureStore, audit_negative_parts, dates_overlapping
from featureloom.schemas import COST_SPREAD_SCHEMA, TRAINING_SCHEMA
from featureloom.session import work_dir
from featureloom.sources.tables import create_table, read_table

COST_SPREAD_QUERY = """
SELECT part, ts, m * m AS cust_cost_spread
FROM (
    SELECT part, ts,
           CASE
               WHEN d = 0 THEN NULL
               WHEN abs(u) <= 9007199254740992 THEN CAST(u AS DOUBLE) / CAST(d AS DOUBLE)
               ELSE CAST(CAST((u - u % d) / d AS DECIMAL(20, 0))
                         + CAST(CAST(u % d AS DECIMAL(20, 0)) / d AS DECIMAL(19, 18)) AS DOUBLE)
           END AS m
    FROM (
        SELECT part, ts,
               CAST(sum(value) * CAST(10 AS DECIMAL(2, 0)) AS DECIMAL(38, 0)) AS u,
               CAST(count(value) * 10 AS DECIMAL(20, 0)) AS d
        FROM silver_2
        WHERE ts >= CAST(:start AS TIMESTAMP_NTZ) AND ts < CAST(:end AS TIMESTAMP_NTZ)
        GROUP BY part, ts
        HAVING part < :part_limit
    )
)
"""

COST_SPREAD_MODEL = SqlModel(
    name="cust_cost_spread",
    query=COST_SPREAD_QUERY,
    inputs=("silver_2",),
    audits=(audit_negative_parts("cust_cost_spread", "cust_cost_spread"),),
)


def train(
    context: ModelContext,
    start,
    end,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Training rows of ``[start, end)`` from the stored features; returns five columns, three are declared."""
    end_inclusive = dt.datetime.fromisoformat(str(end)) - dt.timedelta(microseconds=1)
    return feat.training_rows(
        context.table("mean_cust_retention", start, end),
        context.table("cust_cost_spread", start, end),
        start,
        end_inclusive,
        multiplier,
        min_cost,
        max_retention,
        keep_features=True,
    )


TRAIN_MODEL = PythonModel(name="train", fn=train, columns=TRAINING_SCHEMA)
PROJECT_VARIABLES = {"multiplier": 5.0, "min_cost": 1.0, "max_retention": 5.0}


def sql_model_run(
    spark: SparkSession, source_dir: str, start: str = "2024-11-02 00:00:00", end: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """Feature 2 evaluated from its SQL definition over ``[start, end)`` and stored."""
    store, env = FeatureStore(work_dir(spark, "store")), "dev"
    silver.ingest_drops(spark, drops_of(spark, source_dir, COST_DROPS), store.silver_path(env, pl.SILVER_2))
    # The model's window filter is on ts; the window's dates also prune the input to its partitions.
    inputs = {"silver_2": pl.read_silver(spark, store, env, pl.SILVER_2, dates_overlapping(start, end))}
    return run_sql_model(spark, store, env, COST_SPREAD_MODEL, inputs, start, end, {"part_limit": 4})


def python_model_run(
    spark: SparkSession, source_dir: str, start: str = "2024-11-02 00:00:00", end: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """The training model evaluated from its Python definition over ``[start, end)`` and stored."""
    store, env = FeatureStore(work_dir(spark, "store")), "dev"
    pl.ingest(spark, store, env, drops_of(spark, source_dir, RETENTION_DROPS), drops_of(spark, source_dir, COST_DROPS))
    pl.build_feature_window(spark, store, env, pl.RETENTION, start, end)
    pl.build_feature_window(spark, store, env, pl.SPREAD, start, end)
    context = ModelContext(spark, store, env)
    return run_python_model(context, TRAIN_MODEL, start, end, PROJECT_VARIABLES)



def post_write_hook(
    spark: SparkSession, source_dir: str, start: str = "2024-11-02 00:00:00", end: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """Feature 2 evaluated from its SQL definition in production, with the publishing hook after the write.

    The hook receives the stored window and upserts it into the model's gold
    table; the job returns the gold table, which must hold the window's rows.
    """
    store, env = FeatureStore(work_dir(spark, "store")), "prod"
    silver.ingest_drops(spark, drops_of(spark, source_dir, COST_DROPS), store.silver_path(env, pl.SILVER_2))
    inputs = {"silver_2": pl.read_silver(spark, store, env, pl.SILVER_2, dates_overlapping(start, end))}
    hooks = [pl.publish_hook(store, env)]
    run_sql_model(spark, store, env, COST_SPREAD_MODEL, inputs, start, end, {"part_limit": 4}, hooks=hooks)
    return read_table(spark, store.gold_path(COST_SPREAD_MODEL.name), COST_SPREAD_SCHEMA)

BATCH_OUTPUT = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("mean_cust_retention", T.DoubleType()),
        T.StructField("mean_retention", T.DoubleType()),
    ]
)


def add_mean_retention(batch: pa.RecordBatch) -> pa.RecordBatch:
    """User code on one Arrow batch: recovers the (non-negative) mean from the squared mean."""
    squared = batch.column("mean_cust_retention").to_numpy(zero_copy_only=False)
    mean = np.sqrt(squared.astype("float64"))
    return pa.RecordBatch.from_arrays(
        [batch.column("part"), batch.column("ts"), batch.column("mean_cust_retention"), pa.array(mean, mask=np.isnan(mean))],
        schema=pa.schema(
            [
                ("part", pa.int64()),
                ("ts", pa.timestamp("us")),
                ("mean_cust_retention", pa.float64()),
                ("mean_retention", pa.float64()),
            ]
        ),
    )


def frame_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature 1 rows transformed batch by batch by user code on the executors, stored and read back."""
    target = work_dir(spark, "batches")
    out = map_batches(retention_rows(spark, source_dir), add_mean_retention, BATCH_OUTPUT)
    create_table(out, target, partition_by=())
    return spark.read.schema(BATCH_OUTPUT).parquet(target)


SQL_MODEL_RUN_SQL = """
WITH ranked AS (
    SELECT id, ts, part, value, rank() OVER (PARTITION BY ts, part ORDER BY landed_at DESC, drop_id DESC) AS rk
    FROM cost_drops WHERE ts IS NOT NULL AND part IS NOT NULL
),
silver AS (
    SELECT id, ts, part, value FROM ranked WHERE rk = 1
    UNION ALL SELECT id, ts, part, value FROM cost_drops WHERE ts IS NULL OR part IS NULL
),
g AS (
    SELECT part, ts, CASE WHEN count(value) = 0 THEN NULL
                     ELSE CAST(sum(value) * 10 AS DOUBLE) / CAST(count(value) * 10 AS DOUBLE) END AS m
    FROM silver
    WHERE ts >= TIMESTAMP '2024-11-02 00:00:00' AND ts < TIMESTAMP '2024-12-01 00:00:00' AND part < 4
    GROUP BY part, ts
)
SELECT part, ts, m * m AS cust_cost_spread FROM g
"""
