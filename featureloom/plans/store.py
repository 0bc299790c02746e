"""The feature store's layout and its audited, window-exact writes.

A store is one root folder::

    <root>/<env>/silver/<table>        date-partitioned observations
    <root>/<env>/models/<model>        date-partitioned model outputs
    <root>/<env>/totals/<model>        date-partitioned totals that a feature is kept from
    <root>/<env>/finished_intervals    append-only record of finished intervals
    <root>/gold/<model>                published copies (production only)

Model tables are replaced window by window: the new rows of ``[start, end)``
plus the stored rows of the same dates outside the window are staged,
audited, and swapped in for exactly those dates (see
:mod:`featureloom.sources.tables`). The finished interval is recorded last,
so an interrupted run is simply redone.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.functions import ts_in_range
from featureloom.operators.quality import AuditFailed, negative_part_rows
from featureloom.schemas import COST_SPREAD_SCHEMA, FINISHED_INTERVALS_SCHEMA, RETENTION_SCHEMA, TRAINING_SCHEMA
from featureloom.sources.tables import (
    PARTITION_COL,
    distinct_dates,
    file_dates,
    path_exists,
    prepare_dates,
    read_table,
    replace_dates,
    with_date,
)

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "staging", "prod")
PRODUCTION = "prod"

MODEL_SCHEMAS: dict[str, T.StructType] = {
    "mean_cust_retention": RETENTION_SCHEMA,
    "cust_cost_spread": COST_SPREAD_SCHEMA,
    "train": TRAINING_SCHEMA,
}


def _as_datetime(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def dates_overlapping(start, end) -> list[dt.date]:
    """Calendar dates that the half-open window ``[start, end)`` overlaps."""
    lo, hi = _as_datetime(start), _as_datetime(end)
    if hi <= lo:
        return []
    last = (hi - dt.timedelta(microseconds=1)).date()
    days = (last - lo.date()).days
    return [lo.date() + dt.timedelta(days=i) for i in range(days + 1)]


def audit_negative_parts(model: str, value_col: str) -> Callable[[DataFrame], None]:
    """An audit that fails when any staged row has ``part < 0``."""

    def check(rows: DataFrame) -> None:
        bad = negative_part_rows(rows, model, value_col)
        if not bad.isEmpty():
            raise AuditFailed(f"{model}: rows with part < 0, e.g. {bad.limit(3).collect()}")

    return check


def report_negative_parts(model: str, value_col: str) -> Callable[[DataFrame], None]:
    """An audit that logs how many staged rows have ``part < 0``, with examples, and lets them pass."""

    def check(rows: DataFrame) -> None:
        bad = negative_part_rows(rows, model, value_col)
        found = bad.count()
        if found:
            log.warning("%s: %d rows with part < 0, e.g. %s", model, found, bad.limit(3).collect())

    return check


FEW_WINDOWS = 50
"""Up to so many windows are tested by a condition, more by a join with their dates."""


def within(rows: DataFrame, windows: list[tuple], keep: bool = True) -> DataFrame:
    """The rows with ``ts`` in one of the half-open windows, or, with ``keep=False``, all others.

    Windows that touch or overlap count as one. Ten years of scattered hours are some 90,000 windows.
    """
    spans: list[list[dt.datetime]] = []
    for start, end in sorted((_as_datetime(a), _as_datetime(b)) for a, b in windows):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        elif start < end:
            spans.append([start, end])
    if len(spans) <= FEW_WINDOWS:
        inside = reduce(or_, (ts_in_range("ts", *span) for span in spans), F.lit(False))
        return rows.where(inside if keep else ~inside)
    days = [(day, *span) for span in spans for day in dates_overlapping(*span)]
    known = rows.sparkSession.createDataFrame(days, "_day date, _from timestamp_ntz, _to timestamp_ntz")
    inside = (F.to_date("ts") == F.col("_day")) & (F.col("ts") >= F.col("_from")) & (F.col("ts") < F.col("_to"))
    return rows.join(known, inside, "left_semi" if keep else "left_anti")


@dataclass(frozen=True)
class ModelWrite:
    """New rows of a model for some half-open windows, and the audit they must pass."""

    model: str
    rows: DataFrame
    windows: list[tuple]
    audit: Callable[[DataFrame], None] | None = None
    schema: T.StructType | None = None


@dataclass(frozen=True)
class FeatureStore:
    """Paths of one store; every method takes the Spark session explicitly."""

    root: str

    def env_root(self, env: str) -> str:
        if env not in ENVIRONMENTS:
            raise ValueError(f"unknown environment {env!r}; expected one of {ENVIRONMENTS}")
        return f"{self.root.rstrip('/')}/{env}"

    def silver_path(self, env: str, table: str) -> str:
        return f"{self.env_root(env)}/silver/{table}"

    def model_path(self, env: str, model: str) -> str:
        if not model.replace("_", "").isalnum():
            raise KeyError(f"invalid model name {model!r}")
        return f"{self.env_root(env)}/models/{model}"

    def totals_path(self, env: str, model: str) -> str:
        return f"{self.env_root(env)}/totals/{model}"

    def intervals_path(self, env: str) -> str:
        return f"{self.env_root(env)}/finished_intervals"

    def gold_path(self, model: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{model}"

    def read_model(
        self, spark: SparkSession, env: str, model: str, start=None, end=None, schema: T.StructType | None = None
    ) -> DataFrame:
        """A model's stored rows, optionally limited to ``[start, end)``; dates are pruned at the scan."""
        schema = schema or MODEL_SCHEMAS[model]
        path = self.model_path(env, model)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        dates = dates_overlapping(start, end) if start is not None and end is not None else None
        rows = read_table(spark, path, schema, dates)
        if start is not None or end is not None:
            rows = rows.where(ts_in_range("ts", start, end))
        return rows

    def write_window(
        self,
        spark: SparkSession,
        env: str,
        model: str,
        rows: DataFrame,
        start,
        end,
        audit: Callable[[DataFrame], None] | None = None,
        schema: T.StructType | None = None,
    ) -> list[dt.date]:
        """Replaces exactly the window ``[start, end)`` of a model table by ``rows``.

        ``rows`` outside the window are ignored. Stored rows of the affected
        dates outside the window are kept; dates left with no rows are
        removed. ``audit`` runs on the staged window rows; when it raises,
        the table is unchanged.
        """
        self.write_together(spark, env, [ModelWrite(model, rows, [(start, end)], audit, schema)])
        return dates_overlapping(start, end)

    def write_range(self, spark: SparkSession, env: str, model: str, rows: DataFrame, start=None, end=None) -> DataFrame:
        """Replaces the range ``[start, end)`` of a feature table, either bound optional; returns the range as stored.

        Rows with a negative part are reported before the table changes, but do not stop the write.
        """
        path = self.model_path(env, model)
        if start is None or end is None:
            dates = distinct_dates(with_date(rows))
            dates += file_dates(read_table(spark, path, MODEL_SCHEMAS[model])) if path_exists(spark, path) else []
            dates = [day for day in dates if day is not None] or [dt.date(1970, 1, 1)]
            last = _as_datetime(max(dates)) + dt.timedelta(days=1)
            window = (min(dates) if start is None else start, last if end is None else end)
        else:
            window = (start, end)
        self.write_window(spark, env, model, rows, *window, report_negative_parts(model, model))
        return self.read_model(spark, env, model, *window)

    def write_together(self, spark: SparkSession, env: str, writes: list[ModelWrite]) -> None:
        """Replaces the windows of several models, but only after the new rows of all of them passed their audits."""
        staged = []
        try:
            for write in writes:
                dates = sorted({d for window in write.windows for d in dates_overlapping(*window)})
                if not dates:
                    continue
                schema = write.schema or MODEL_SCHEMAS[write.model]
                path = self.model_path(env, write.model)
                fresh = within(write.rows, write.windows).select(*schema.fieldNames())
                if path_exists(spark, path):
                    fresh = fresh.unionByName(within(read_table(spark, path, schema, dates), write.windows, keep=False))
                staged.append((prepare_dates(spark, path, schema, with_date(fresh), dates), write.audit, write.windows))
            for new, audit, windows in staged:
                if audit is not None:
                    audit(within(new.rows(spark), windows))
            for new, _, _ in staged:
                new.apply(spark)
        finally:
            for new, _, _ in staged:
                new.discard(spark)

    def write_keys(
        self,
        spark: SparkSession,
        env: str,
        model: str,
        rows: DataFrame,
        keys: DataFrame,
        dates: list,
    ) -> None:
        """Replaces the stored rows of the given ``(part, ts)`` keys (NULL ``part`` matching NULL) by ``rows``."""
        schema = MODEL_SCHEMAS[model]
        path = self.model_path(env, model)
        fresh = rows.select(*schema.fieldNames())
        if path_exists(spark, path):
            stored = read_table(spark, path, schema, dates)
            cond = stored["ts"].eqNullSafe(keys["ts"]) & stored["part"].eqNullSafe(keys["part"])
            fresh = fresh.unionByName(stored.join(keys, cond, "left_anti"))
        replace_dates(spark, path, schema, with_date(fresh), dates)

    def record_finished(
        self, spark: SparkSession, env: str, model: str | list[str], intervals: list[tuple], finished_at=None
    ) -> None:
        """Appends finished ``(start, end)`` intervals of one or more models in one write; done last in every build."""
        now = finished_at or dt.datetime.now().replace(microsecond=0)
        models = [model] if isinstance(model, str) else list(model)
        rows = [(m, env, _as_datetime(s), _as_datetime(e), now) for m in models for s, e in intervals]
        spark.createDataFrame(rows, FINISHED_INTERVALS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.intervals_path(env)
        )

    def finished(self, spark: SparkSession, env: str) -> DataFrame:
        path = self.intervals_path(env)
        if not path_exists(spark, path):
            return spark.createDataFrame([], FINISHED_INTERVALS_SCHEMA)
        return spark.read.schema(FINISHED_INTERVALS_SCHEMA).parquet(path)

    def register_views(self, spark: SparkSession, env: str) -> list[str]:
        """Registers every stored model of ``env`` as a temporary view named after the model."""
        names = []
        for model in MODEL_SCHEMAS:
            if path_exists(spark, self.model_path(env, model)):
                self.read_model(spark, env, model).createOrReplaceTempView(model)
                names.append(model)
        return names


def replace_rows_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of keys absent from ``incoming`` plus all incoming rows (plain equality: NULL never matches)."""
    incoming_keys = incoming.select(*keys).where(
        F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    ).distinct()
    return stored.join(incoming_keys, keys, "left_anti").unionByName(incoming.select(*stored.columns))


__all__ = [
    "FeatureStore",
    "MODEL_SCHEMAS",
    "ModelWrite",
    "PARTITION_COL",
    "PRODUCTION",
    "audit_negative_parts",
    "dates_overlapping",
    "replace_rows_by_key",
    "report_negative_parts",
    "within",
]
