"""The incremental feature pipeline: ingest, feature windows, training table, publishing, backfills.

Functions here take DataFrames of drops and a :class:`FeatureStore`, and
compose the operators; each step writes only the dates it changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.operators import features as feat
from featureloom.operators import intervals as iv
from featureloom.operators.features import FEATURE_KEY
from featureloom.operators.totals import TOTALS_SCHEMA, add_drops, key_features
from featureloom.plans import silver
from featureloom.plans.store import (
    MODEL_SCHEMAS,
    PRODUCTION,
    FeatureStore,
    ModelWrite,
    audit_negative_parts,
    dates_overlapping,
    replace_rows_by_key,
)
from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.sources.tables import (
    PARTITION_COL,
    beside,
    distinct_dates,
    file_dates,
    path_exists,
    read_table,
    remove_own_folder,
    replace_dates,
    stored_schema,
    with_date,
)

SILVER_1 = "silver_1"
SILVER_2 = "silver_2"
RETENTION = "mean_cust_retention"
SPREAD = "cust_cost_spread"
TRAIN = "train"
ONE_MICRO = dt.timedelta(microseconds=1)


def _dt(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def day_bounds(start_date, end_date) -> tuple[dt.datetime, dt.datetime]:
    """``[start_date 00:00, end_date + 1 day 00:00)``: a date-only end covers its whole day."""
    lo = _dt(start_date)
    end = dt.date.fromisoformat(str(end_date)[:10])
    return lo, dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)


def daily_intervals(lo: dt.datetime, hi: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    out, cur = [], lo
    while cur < hi:
        nxt = min(hi, dt.datetime(cur.year, cur.month, cur.day) + dt.timedelta(days=1))
        out.append((cur, nxt))
        cur = nxt
    return out


def ingest(spark: SparkSession, store: FeatureStore, env: str, drops_1: DataFrame, drops_2: DataFrame) -> tuple[list, list]:
    """Upserts both drop sets into their silver tables; returns the dates each rewrote."""
    t1 = silver.ingest_drops(
        spark, drops_1, store.silver_path(env, SILVER_1), applied_log=store.silver_path(env, SILVER_1 + "_applied")
    )
    t2 = silver.ingest_drops(
        spark, drops_2, store.silver_path(env, SILVER_2), applied_log=store.silver_path(env, SILVER_2 + "_applied")
    )
    return t1, t2


def read_silver(
    spark: SparkSession, store: FeatureStore, env: str, table: str, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """A stored silver table; with ``dates``, only those date partitions are listed and read."""
    if not path_exists(spark, store.silver_path(env, table)):
        return spark.createDataFrame([], OBSERVATION_SCHEMA)
    return read_table(spark, store.silver_path(env, table), OBSERVATION_SCHEMA, dates)


def feature_rows(
    spark: SparkSession, store: FeatureStore, env: str, model: str, lo, hi, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """One feature over ``[lo, hi)`` from its stored silver, limited to ``dates`` if given."""
    # The window's dates prune the silver scan to their partitions; the time
    # filter then trims the first and last date.
    dates = dates_overlapping(lo, hi) if dates is None else dates
    if model == RETENTION:
        return feat.retention_feature(read_silver(spark, store, env, SILVER_1, dates), lo, hi)
    if model == SPREAD:
        return feat.cost_spread_feature(read_silver(spark, store, env, SILVER_2, dates), lo, hi)
    raise KeyError(model)


def build_feature_window(
    spark: SparkSession, store: FeatureStore, env: str, model: str, lo, hi, audit: bool = True
) -> list:
    """Computes one feature over ``[lo, hi)`` from its stored silver and replaces that window."""
    check = audit_negative_parts(model, model) if audit else None
    return store.write_window(spark, env, model, feature_rows(spark, store, env, model, lo, hi), lo, hi, check)


def build_both_features(spark: SparkSession, store: FeatureStore, env: str, lo, hi) -> None:
    """Replaces the window of both features once the new rows of both have passed their audits."""
    store.write_together(
        spark,
        env,
        [
            ModelWrite(m, feature_rows(spark, store, env, m, lo, hi), [(lo, hi)], audit_negative_parts(m, m))
            for m in (RETENTION, SPREAD)
        ],
    )


def build_training_window(
    spark: SparkSession,
    store: FeatureStore,
    env: str,
    lo,
    hi,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Joins the stored features of ``[lo, hi)``, labels them and replaces that training window."""
    rows = feat.training_rows(
        store.read_model(spark, env, RETENTION, lo, hi),
        store.read_model(spark, env, SPREAD, lo, hi),
        _dt(lo),
        _dt(hi) - ONE_MICRO,
        multiplier,
        min_cost,
        max_retention,
    )
    store.write_window(spark, env, TRAIN, rows, lo, hi)
    return store.read_model(spark, env, TRAIN, lo, hi)


def build_features(
    spark: SparkSession,
    store: FeatureStore,
    drops_1: DataFrame,
    drops_2: DataFrame,
    start_date="2024-11-02",
    end_date="2024-11-30",
    env: str = "dev",
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """End-to-end run: ingest, both features (audited), the training table, then the interval record.

    Any failing step raises before later steps write; an audit failure leaves
    the feature and training tables unchanged.
    """
    lo, hi = day_bounds(start_date, end_date)
    ingest(spark, store, env, drops_1, drops_2)
    build_both_features(spark, store, env, lo, hi)
    result = build_training_window(spark, store, env, lo, hi, multiplier, min_cost, max_retention)
    store.record_finished(spark, env, [RETENTION, SPREAD, TRAIN], daily_intervals(lo, hi))
    return result


def environment_window(env: str, as_of="2024-12-01", project_start="2024-11-02") -> tuple[dt.datetime, dt.datetime]:
    """Production builds from the project start; any other environment previews the last week."""
    hi = _dt(as_of)
    lo = _dt(project_start) if env == PRODUCTION else hi - dt.timedelta(days=7)
    return lo, hi


def environment_build(
    spark: SparkSession,
    store: FeatureStore,
    drops_1: DataFrame,
    drops_2: DataFrame,
    env: str = "dev",
    as_of="2024-12-01",
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Builds the training table into ``env``'s own namespace for that environment's window."""
    lo, hi = environment_window(env, as_of)
    ingest(spark, store, env, drops_1, drops_2)
    build_both_features(spark, store, env, lo, hi)
    result = build_training_window(spark, store, env, lo, hi, multiplier, min_cost, max_retention)
    store.record_finished(spark, env, [RETENTION, SPREAD, TRAIN], [(lo, hi)])
    return result


def build_feature_all_time(spark: SparkSession, store: FeatureStore, env: str, model: str, audit: bool = False) -> None:
    """Writes a feature over every date its silver holds, taken from the silver table's file listing."""
    table = SILVER_1 if model == RETENTION else SILVER_2
    restate_dates(spark, store, env, model, file_dates(read_silver(spark, store, env, table)), audit)


def restate_dates(spark: SparkSession, store: FeatureStore, env: str, model: str, dates: Iterable, audit: bool = False) -> None:
    """Rebuilds whole dates of a feature from its silver (e.g. the dates an ingest touched)."""
    days = sorted(d for d in dates if d is not None)
    if not days:
        return
    table = SILVER_1 if model == RETENTION else SILVER_2
    rows = read_silver(spark, store, env, table, days)
    feature = (feat.retention_feature if model == RETENTION else feat.cost_spread_feature)(rows)
    schema = MODEL_SCHEMAS[model]
    check = audit_negative_parts(model, model) if audit else None
    replace_dates(spark, store.model_path(env, model), schema, with_date(feature), days, check)


def read_totals(spark: SparkSession, store: FeatureStore, env: str, model: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """A feature's stored totals (see :mod:`featureloom.operators.totals`); none before the first drop."""
    path = store.totals_path(env, model)
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return read_table(spark, path, TOTALS_SCHEMA, dates)


def update_feature_totals(spark: SparkSession, store: FeatureStore, env: str, model: str, drops: DataFrame) -> list:
    """Adds drops to a feature's totals, then rewrites the feature on the dates that they touch; returns these dates.

    May be repeated with the same drops, also after a stop between the two writes.
    """
    dates = add_drops(spark, store.totals_path(env, model), drops)
    if dates:
        rows = key_features(read_totals(spark, store, env, model, dates)).select(*FEATURE_KEY, F.col("value").alias(model))
        replace_dates(spark, store.model_path(env, model), MODEL_SCHEMAS[model], with_date(rows), dates)
    return dates


def backfill(
    spark: SparkSession,
    store: FeatureStore,
    env: str = "dev",
    model: str = RETENTION,
    start="2024-11-02",
    end="2024-12-01",
    batch_hours: int = iv.BATCH_HOURS,
) -> int:
    """Builds a feature or the training table over its missing hours, one batch of adjacent hours at a time, in order.

    Each batch is written, then recorded as finished. The missing hours are
    recomputed from the record when the function starts, so a restart after
    any interruption continues with the first unrecorded batch. Returns the
    number of batches built. Only the batch bounds reach the driver.
    """
    missing = iv.missing_hours(spark, store.finished(spark, env), start, end, [model], [env])
    plan = iv.batches(missing, batch_hours).orderBy("batch_no").select("batch_start", "batch_end").collect()
    for b in plan:
        if model == TRAIN:
            build_training_window(spark, store, env, b.batch_start, b.batch_end)
        else:
            build_feature_window(spark, store, env, model, b.batch_start, b.batch_end)
        store.record_finished(spark, env, model, [(b.batch_start, b.batch_end)])
    return len(plan)


def run_models(
    spark: SparkSession, store: FeatureStore, env: str, start, end, restate: bool = False
) -> dict[str, list[tuple[dt.datetime, dt.datetime]]]:
    """Builds the unfinished hours of ``[start, end)`` of both features and the training table from stored silver.

    Both features are audited before either is replaced, in the runs of
    adjacent hours that each lacks. The training table follows in batches of
    at most a day, each recorded once it is written, so a run that stops goes
    on with the first batch not recorded. ``restate`` builds finished hours
    too. Returns the windows built for each model.
    """
    models = [RETENTION, SPREAD, TRAIN]
    if restate:
        hours = iv.candidate_hours(spark, start, end, models, [env])
    else:
        hours = iv.missing_hours(spark, store.finished(spark, env), start, end, models, [env])
    # A few small rows: the batches that the hours between two dates make.
    plan = iv.batches(hours).orderBy("model", "batch_no").select("model", "batch_start", "batch_end").collect()
    built = {m: [(b.batch_start, b.batch_end) for b in plan if b.model == m] for m in models}
    writes = []
    for m in (RETENTION, SPREAD):
        if built[m]:
            dates = sorted({day for window in built[m] for day in dates_overlapping(*window)})
            rows = feature_rows(spark, store, env, m, built[m][0][0], built[m][-1][1], dates)
            writes.append(ModelWrite(m, rows, built[m], audit_negative_parts(m, m)))
    store.write_together(spark, env, writes)
    for m in (RETENTION, SPREAD):
        if built[m]:
            store.record_finished(spark, env, m, built[m])
    for lo, hi in built[TRAIN]:
        # A feature's hour may have been finished elsewhere, so the features come from silver, not from their tables.
        rows = feat.training_rows(
            feature_rows(spark, store, env, RETENTION, lo, hi), feature_rows(spark, store, env, SPREAD, lo, hi), lo, hi - ONE_MICRO
        )
        store.write_window(spark, env, TRAIN, rows, lo, hi)
        store.record_finished(spark, env, TRAIN, [(lo, hi)])
    return built


def publish_gold(
    spark: SparkSession,
    rows: DataFrame,
    gold_path: str,
    env: str,
    keys: Sequence[str] = ("part", "ts"),
    schema: T.StructType | None = None,
) -> bool:
    """Upserts ``rows`` into a gold table on ``keys``, only in production and only when there are rows.

    All gold rows of a published key (repeated ones too) are replaced by the
    source rows; other keys stay as they are; new keys are inserted. The
    gold table is created when absent. Columns are those of ``schema``, by
    default the stored gold table's or, for a new one, all columns of
    ``rows``. The source is computed once. Returns whether anything was
    written.
    """
    if env != PRODUCTION:
        return False
    exists = path_exists(spark, gold_path)
    if schema is None:
        known = spark.read.parquet(gold_path).schema if exists else rows.schema
        schema = T.StructType([f for f in known.fields if f.name != PARTITION_COL])
    source = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    folder = beside(gold_path, "incoming")
    with_date(source).write.parquet(folder)
    try:
        incoming = spark.read.schema(stored_schema(schema)).parquet(folder)
        dates = distinct_dates(incoming)
        if not dates:
            return False
        merged = incoming
        if exists:
            merged = replace_rows_by_key(read_table(spark, gold_path, schema, dates, keep_date=True), incoming, list(keys))
        replace_dates(spark, gold_path, schema, merged, dates)
        return True
    finally:
        remove_own_folder(spark, folder)


def publish_hook(store: FeatureStore, env: str):
    """A post-write hook for the model runners: upserts each stored window into the model's gold table.

    Called as ``hook(spark, window_rows, model, start, end)`` after a window
    is written; like :func:`publish_gold`, it writes only in production and
    only when the window has rows.
    """

    def hook(spark: SparkSession, rows: DataFrame, model: str, start, end) -> None:
        publish_gold(spark, rows, store.gold_path(model), env)

    return hook
