"""Feature and training-table operators.

* ``grouped_mean``: exact mean of a decimal per key, as a double.
* ``retention_feature`` / ``cost_spread_feature``: the squared mean of the
  silver value per ``(part, ts)`` (the cost feature only for ``part < 4``).
* ``training_rows``: inner join of both features on ``(part, ts)`` inside an
  inclusive window, plus the threshold label.

All are lazy plans: one partial + final hash aggregate per feature and one
join, with the time predicates pushed into the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.functions import decimal_mean_double, narrow_to_int, threshold_label, ts_between, ts_in_range
from featureloom.operators.upsert import latest_key_totals

FEATURE_KEY = ("part", "ts")
DEFAULT_MULTIPLIER = 5.0
DEFAULT_MIN_COST = 1.0
DEFAULT_MAX_RETENTION = 5.0
COST_PART_LIMIT = 4


def value_scale(df: DataFrame, value_col: str) -> int:
    dtype = df.schema[value_col].dataType
    if not isinstance(dtype, T.DecimalType):
        raise TypeError(f"{value_col} must be a decimal, got {dtype.simpleString()}")
    return dtype.scale


def grouped_mean(
    df: DataFrame, keys: Sequence[str] = FEATURE_KEY, value_col: str = "value"
) -> DataFrame:
    """``keys``, ``n_values`` and ``mean_value``: the exact mean of non-NULL values, as a double.

    NULL keys form their own groups; a group without values has a NULL mean.
    """
    scale = value_scale(df, value_col)
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"), F.sum(value_col).alias("_total")
    ).select(
        *keys,
        "n_values",
        decimal_mean_double(F.col("_total"), F.col("n_values"), scale).alias("mean_value"),
    )


def squared_mean(
    silver: DataFrame, name: str, start=None, end=None, value_col: str = "value"
) -> DataFrame:
    """``(part, ts, name)``: the squared exact mean of ``value_col`` per ``(part, ts)``.

    Only rows with non-NULL ``ts`` in ``[start, end)`` count; a NULL ``part``
    forms its own group.
    """
    rows = silver.where(ts_in_range("ts", start, end))
    means = grouped_mean(rows, FEATURE_KEY, value_col)
    return means.select("part", "ts", (F.col("mean_value") * F.col("mean_value")).alias(name))


def squared_mean_of_drops(drops: DataFrame, name: str, start=None, end=None, value_col: str = "value") -> DataFrame:
    """:func:`squared_mean` of the silver rows a full ingest of ``drops`` leaves, without building them.

    The time window and any filter on ``part`` are on the key, so they apply
    to the raw rows before the last drop per key is chosen.
    """
    scale = value_scale(drops, value_col)
    totals = latest_key_totals(drops.where(ts_in_range("ts", start, end)), value_col)
    mean = decimal_mean_double(F.col("_total"), F.col("_count"), scale)
    return totals.select("part", "ts", (mean * mean).alias(name))


def retention_of_drops(drops: DataFrame, start=None, end=None) -> DataFrame:
    """Feature 1 straight from the retention drops (equal to :func:`retention_feature` of their silver)."""
    return squared_mean_of_drops(drops, "mean_cust_retention", start, end)


def cost_spread_of_drops(drops: DataFrame, start=None, end=None) -> DataFrame:
    """Feature 2 straight from the cost drops (equal to :func:`cost_spread_feature` of their silver)."""
    return squared_mean_of_drops(drops.where(F.col("part") < COST_PART_LIMIT), "cust_cost_spread", start, end)


def retention_feature(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Feature 1, ``mean_cust_retention``: squared mean of silver 1 per ``(part, ts)``."""
    return squared_mean(silver, "mean_cust_retention", start, end)


def cost_spread_feature(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Feature 2, ``cust_cost_spread``: squared mean of silver 2 per ``(part, ts)`` for ``part < 4``.

    The part filter is on a grouping key, so Spark applies it before the
    aggregate and pushes it to the scan. Despite its name it is not a variance.
    """
    return squared_mean(silver.where(F.col("part") < COST_PART_LIMIT), "cust_cost_spread", start, end)


def labelled(
    df: DataFrame,
    multiplier: float = DEFAULT_MULTIPLIER,
    min_cost: float = DEFAULT_MIN_COST,
    max_retention: float = DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Adds (or recomputes) ``prediction`` from both feature columns."""
    return df.withColumn(
        "prediction",
        threshold_label("cust_cost_spread", "mean_cust_retention", multiplier, min_cost, max_retention),
    )


def training_rows(
    retention: DataFrame,
    spread: DataFrame,
    start,
    end,
    multiplier: float = DEFAULT_MULTIPLIER,
    min_cost: float = DEFAULT_MIN_COST,
    max_retention: float = DEFAULT_MAX_RETENTION,
    keep_features: bool = False,
) -> DataFrame:
    """Training rows for ``start <= ts <= end``: both features joined on ``(part, ts)`` and labelled.

    The window is applied to both inputs before the join. NULL keys never
    join. With ``keep_features`` the result keeps both features and a 64-bit
    ``part``; otherwise it is conformed to ``(part INT, ts, prediction)`` and
    a ``part`` outside INT range fails the job.
    """
    window = ts_between("ts", start, end)
    joined = retention.where(window).join(spread.where(window), list(FEATURE_KEY), "inner")
    rows = labelled(joined, multiplier, min_cost, max_retention).select(
        "part", "ts", "mean_cust_retention", "cust_cost_spread", "prediction"
    )
    if keep_features:
        return rows
    return rows.select(narrow_to_int("part").alias("part"), "ts", "prediction")


def join_coverage(retention: DataFrame, spread: DataFrame, start, end) -> DataFrame:
    """Feature keys inside the window that only one feature has (the join drops them)."""
    window = ts_between("ts", start, end) & F.col("part").isNotNull()
    r = retention.where(window).select(*FEATURE_KEY, F.lit(True).alias("_r"))
    s = spread.where(window).select(*FEATURE_KEY, F.lit(True).alias("_s"))
    both = r.join(s, list(FEATURE_KEY), "full_outer")
    return both.where(F.col("_r").isNull() | F.col("_s").isNull()).select(
        "part",
        "ts",
        F.when(F.col("_s").isNull(), "retention_only").otherwise("spread_only").alias("present_in"),
    )


def threshold_sweep(
    training_with_features: DataFrame, settings: Sequence[tuple[float, float, float]]
) -> DataFrame:
    """Row count, true labels and NULL-feature rows for each (multiplier, min_cost, max_retention).

    One pass over the training rows computes every setting's counts.
    """
    null_feature = F.col("mean_cust_retention").isNull() | F.col("cust_cost_spread").isNull()
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count(F.when(null_feature, 1)).alias("n_null_feature")]
    for i, (m, lo, hi) in enumerate(settings):
        aggs.append(F.count(F.when(threshold_label("cust_cost_spread", "mean_cust_retention", m, lo, hi), 1)).alias(f"t{i}"))
    counts = training_with_features.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(m)).alias("multiplier"),
            F.lit(float(lo)).alias("min_cost"),
            F.lit(float(hi)).alias("max_retention"),
            F.col("n_rows"),
            F.col(f"t{i}").alias("n_true"),
            F.col("n_null_feature"),
        )
        for i, (m, lo, hi) in enumerate(settings)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shapes ``df`` to a declared schema: declared columns in order, others dropped.

    A declared column missing from ``df`` is an error (never filled with
    NULL). An INT column narrowed from a 64-bit one raises on overflow.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared columns missing from the frame: {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        if isinstance(f.dataType, T.IntegerType) and isinstance(src, T.LongType):
            cols.append(narrow_to_int(f.name).alias(f.name))
        elif src == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)
