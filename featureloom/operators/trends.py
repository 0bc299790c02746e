"""Means over sliding calendar windows, from one row of totals per entity and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import decimal_mean_double, key_not_null
from featureloom.operators.features import FEATURE_KEY, value_scale
from featureloom.operators.upsert import latest_key_totals


def trailing_means(drops: DataFrame, days: Sequence[int] = (7, 28), value_col: str = "value") -> DataFrame:
    """For each entity and day it was observed, the mean of its values over the last ``days`` calendar days.

    Counts the rows that an ingest of ``drops`` leaves for non-NULL keys. Every value weighs the same: the windows add
    up daily sums and counts and divide once. Days without rows add nothing. Returns ``part``, ``day`` and, for each
    length ``n``, ``n_<n>d`` and ``mean_<n>d`` (NULL without values).

    The rows of an entity that meet in one task are its observed days, whatever its share of the observations.
    """
    scale = value_scale(drops, value_col)
    keys = latest_key_totals(drops.where(key_not_null(*FEATURE_KEY)), value_col)
    daily = keys.groupBy("part", F.to_date("ts").alias("day")).agg(
        F.sum("_total").alias("total"), F.sum("_count").alias("n_values")
    )
    by_day = Window.partitionBy("part").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
    columns = []
    for n in days:
        window = by_day.rangeBetween(1 - n, 0)
        count = F.sum("n_values").over(window)
        mean = decimal_mean_double(F.sum("total").over(window), count, scale)
        columns += [count.alias(f"n_{n}d"), mean.alias(f"mean_{n}d")]
    return daily.select("part", "day", *columns)
