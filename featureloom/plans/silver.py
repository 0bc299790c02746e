"""Ingest of raw drops into date-partitioned silver tables.

``ingest_drops`` merges a batch of drops into a silver table in one pass:
the batch is collapsed to the rows it leaves per key (see
:mod:`featureloom.operators.upsert`), the stored rows of the touched dates
are read with partition pruning, and only those dates are rewritten. Applying
a batch this way gives the same table as applying its drops one at a time in
landing order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import ts_literal
from featureloom.operators.upsert import (
    LANDING_ORDER,
    SILVER_KEY,
    fanout_rows,
    latest_rows,
    upsert_rows,
)
from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.sources.tables import (
    PARTITION_COL,
    check_schema,
    child_folders,
    create_table,
    distinct_dates,
    move_own_folder,
    path_exists,
    read_table,
    remove_own_folder,
    replace_dates,
    stage_dates,
    staged_dates,
    swap_dates,
    with_date,
)

OBS_COLS = OBSERVATION_SCHEMA.fieldNames()
APPLIED_SCHEMA = "drop_id bigint, landed_at timestamp_ntz, ingest string"


def _validated(drops: DataFrame) -> DataFrame:
    check_schema(drops.select(*[c for c in drops.columns if c in OBS_COLS]), OBSERVATION_SCHEMA, "drop rows")
    return drops


def _apply_pending(spark: SparkSession, table_path: str, applied_log: str, folder: str) -> None:
    """Puts a staged ingest into the table, then records its drops; may be repeated after a stop at any point."""
    rows = f"{folder}/rows"
    if path_exists(spark, table_path) and path_exists(spark, rows):
        swap_dates(spark, table_path, OBSERVATION_SCHEMA, rows, staged_dates(spark, rows))
    elif path_exists(spark, rows):
        move_own_folder(spark, rows, table_path)
    spark.read.schema(APPLIED_SCHEMA).parquet(f"{folder}/drops").coalesce(1).write.mode("append").parquet(applied_log)


def _finish_interrupted(spark: SparkSession, table_path: str, applied_log: str) -> None:
    """Completes an ingest that was fully staged but stopped before its drops were recorded."""
    folders = [f for f in child_folders(spark, f"{applied_log}_pending") if path_exists(spark, f"{f}/drops/_SUCCESS")]
    if not folders:
        return
    recorded = set()
    if path_exists(spark, applied_log):
        names = [f.rsplit("/", 1)[-1] for f in folders]
        log = spark.read.schema(APPLIED_SCHEMA).parquet(applied_log)
        recorded = {r.ingest for r in log.where(F.col("ingest").isin(names)).select("ingest").distinct().collect()}
    for folder in folders:
        if folder.rsplit("/", 1)[-1] not in recorded:
            _apply_pending(spark, table_path, applied_log, folder)


def ingest_drops(
    spark: SparkSession,
    drops: DataFrame,
    table_path: str,
    keys: Sequence[str] = SILVER_KEY,
    order: Sequence[str] = LANDING_ORDER,
    applied_log: str | None = None,
) -> list[dt.date | None]:
    """Upserts a batch of drops into the silver table at ``table_path``; returns the touched dates.

    For every non-NULL key in the batch, the stored rows of that key are
    replaced by the rows of the batch's last drop holding it; NULL-key rows
    are added. A missing table is created. An empty batch changes nothing.

    With ``applied_log``, drops already recorded there are skipped, so
    ingesting the same drops again changes nothing (NULL-key rows would
    otherwise be added twice). The new rows and the drops they come from are
    staged together first: a run that stops between the write and the record
    is completed by the next one before it looks for new drops.
    """
    _validated(drops)
    if applied_log is not None:
        _finish_interrupted(spark, table_path, applied_log)
    if applied_log is not None and path_exists(spark, applied_log):
        done = spark.read.schema(APPLIED_SCHEMA).parquet(applied_log)
        drops = drops.join(done.select("drop_id"), "drop_id", "left_anti")
    batch = with_date(drops)
    dates = distinct_dates(batch)
    if not dates:
        return []
    if not path_exists(spark, table_path):
        new_rows = latest_rows(batch, keys, order)
    else:
        stored = read_table(spark, table_path, OBSERVATION_SCHEMA, dates, keep_date=True)
        new_rows = upsert_rows(stored, batch, keys, order, [*OBS_COLS, PARTITION_COL])
    if applied_log is None:
        replace_dates(spark, table_path, OBSERVATION_SCHEMA, new_rows.select(*OBS_COLS, PARTITION_COL), dates)
        return dates
    name = uuid.uuid4().hex
    folder = f"{applied_log}_pending/{name}"
    stage_dates(spark, OBSERVATION_SCHEMA, new_rows, dates, f"{folder}/rows")
    applied = drops.select("drop_id", "landed_at").distinct().withColumn("ingest", F.lit(name))
    applied.write.parquet(f"{folder}/drops")
    _apply_pending(spark, table_path, applied_log, folder)
    remove_own_folder(spark, folder)
    return dates


def first_load(
    spark: SparkSession, drops: DataFrame, table_path: str, keys: Sequence[str] = SILVER_KEY
) -> None:
    """Creates the silver table from a batch of drops; fails without writing if it exists."""
    _validated(drops)
    if path_exists(spark, table_path):
        raise FileExistsError(f"table already exists: {table_path}")
    rows = with_date(latest_rows(drops, keys, LANDING_ORDER)).select(*OBS_COLS, PARTITION_COL)
    create_table(rows, table_path)


def read_silver(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored rows; none when no drop has created the table yet."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], OBSERVATION_SCHEMA)
    return read_table(spark, table_path, OBSERVATION_SCHEMA)


def silver_view(drops: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """The silver rows a full ingest of ``drops`` would store, as a lazy plan (nothing written)."""
    return latest_rows(drops, keys, LANDING_ORDER).select(*OBS_COLS)


def fanout_view(drops: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """The rows the multiplying merge leaves after all drops, as a lazy plan."""
    return fanout_rows(drops, keys, LANDING_ORDER).select(*OBS_COLS)


def drops_landed(drops: DataFrame, start=None, end=None) -> DataFrame:
    """Drops with ``start <= landed_at < end`` (either bound optional)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("landed_at") >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col("landed_at") < ts_literal(end))
    return drops.where(cond)
