"""User-defined models: SQL text or Python functions of a time window, stored window by window.

* :class:`SqlModel` holds Spark SQL text that reads named input views and
  may use named parameters: ``:start`` and ``:end`` (zone-less timestamp
  text) and any project variable.
* :class:`PythonModel` holds a function ``fn(context, start, end, **vars)``
  returning one DataFrame or an iterable of them; the result is conformed to
  the declared columns (a missing column is an error, extras are dropped).

Both are evaluated lazily as Spark plans and written through the store's
window-exact, audited write. Hooks run after the write with the stored
window (publishing is one such hook).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featureloom.operators.features import conform
from featureloom.plans.store import FeatureStore

PostWriteHook = Callable[[SparkSession, DataFrame, str, object, object], None]
"""Called as ``hook(spark, stored_window_rows, model_name, start, end)`` after a window is written."""


def _text(v) -> str:
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00"
    return str(v)


@dataclass(frozen=True)
class SqlModel:
    name: str
    query: str
    inputs: tuple[str, ...]
    grain: tuple[str, ...] = ("part", "ts")
    audits: tuple[Callable[[DataFrame], None], ...] = ()


@dataclass(frozen=True)
class PythonModel:
    name: str
    fn: Callable[..., DataFrame | Iterable[DataFrame]]
    columns: T.StructType
    grain: tuple[str, ...] = ("part", "ts")
    audits: tuple[Callable[[DataFrame], None], ...] = ()


@dataclass
class ModelContext:
    """What a Python model sees: the session and stored models resolved by logical name."""

    spark: SparkSession
    store: FeatureStore
    env: str
    schemas: Mapping[str, T.StructType] = field(default_factory=dict)

    def table(self, name: str, start=None, end=None) -> DataFrame:
        return self.store.read_model(self.spark, self.env, name, start, end, self.schemas.get(name))


def _check_grain(df: DataFrame, grain: tuple[str, ...]) -> None:
    unknown = [c for c in grain if c not in df.columns]
    if unknown:
        raise ValueError(f"grain columns not in the model's output: {unknown}")


def _audit_all(audits):
    def check(rows: DataFrame) -> None:
        for audit in audits:
            audit(rows)

    return check if audits else None


def evaluate_sql_model(
    spark: SparkSession, model: SqlModel, inputs: Mapping[str, DataFrame], start, end, variables: Mapping | None = None
) -> DataFrame:
    """The model's rows for ``[start, end)`` as a lazy plan; inputs are bound as views named by the model."""
    missing = [name for name in model.inputs if name not in inputs]
    if missing:
        raise KeyError(f"inputs missing for model {model.name}: {missing}")
    for name in model.inputs:
        inputs[name].createOrReplaceTempView(name)
    args = {"start": _text(start), "end": _text(end), **dict(variables or {})}
    rows = spark.sql(model.query, args=args)
    _check_grain(rows, model.grain)
    return rows


def run_sql_model(
    spark: SparkSession,
    store: FeatureStore,
    env: str,
    model: SqlModel,
    inputs: Mapping[str, DataFrame],
    start,
    end,
    variables: Mapping | None = None,
    hooks: Iterable[PostWriteHook] = (),
) -> DataFrame:
    """Evaluates a SQL model for ``[start, end)``, audits and stores that window, runs hooks; returns the window."""
    rows = evaluate_sql_model(spark, model, inputs, start, end, variables)
    schema = rows.schema
    store.write_window(spark, env, model.name, rows, start, end, _audit_all(model.audits), schema)
    stored = store.read_model(spark, env, model.name, start, end, schema)
    for hook in hooks:
        hook(spark, stored, model.name, start, end)
    return stored


def evaluate_python_model(
    context: ModelContext, model: PythonModel, start, end, variables: Mapping | None = None
) -> DataFrame:
    """Calls the model function and conforms what it returns; no frames means an empty window."""
    out = model.fn(context, start, end, **dict(variables or {}))
    frames = [out] if isinstance(out, DataFrame) else list(out)
    if not frames:
        return context.spark.createDataFrame([], model.columns)
    conformed = [conform(f, model.columns) for f in frames]
    result = conformed[0]
    for f in conformed[1:]:
        result = result.unionByName(f)
    _check_grain(result, model.grain)
    return result


def run_python_model(
    context: ModelContext,
    model: PythonModel,
    start,
    end,
    variables: Mapping | None = None,
    hooks: Iterable[PostWriteHook] = (),
) -> DataFrame:
    """Evaluates a Python model for ``[start, end)``, stores the window and runs hooks; returns the window."""
    rows = evaluate_python_model(context, model, start, end, variables)
    spark, store = context.spark, context.store
    store.write_window(spark, context.env, model.name, rows, start, end, _audit_all(model.audits), model.columns)
    stored = store.read_model(spark, context.env, model.name, start, end, model.columns)
    for hook in hooks:
        hook(spark, stored, model.name, start, end)
    return stored


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str
) -> DataFrame:
    """Applies user code to each Arrow record batch on the executors (``mapInArrow``).

    Rows never pass through the driver; each task streams its partition's
    batches through ``fn``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV seed with a header and a declared schema; malformed rows fail the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
