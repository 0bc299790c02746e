"""Drift of a feature: how far its distribution in later weeks lies from a baseline."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions import ts_literal
from featureloom.operators.profiling import with_positions
from featureloom.session import checkpoint_root

BINS = 10
LEAST_SHARE = 0.0001


def bin_edges(values: DataFrame, bins: int = BINS) -> dict[str, list[float]]:
    """The exact inner quantiles of each feature: edge ``k`` is the least value with ``k / bins`` of all at or below it.

    ``values`` has ``feature`` and a non-NULL ``value``. All features are sorted together over the cluster; only the
    edges reach the driver.
    """
    counts = {row.feature: row["count"] for row in values.groupBy("feature").count().collect()}
    places, before = {}, 0
    for feature in sorted(counts):
        places[feature] = [before + -(-k * counts[feature] // bins) - 1 for k in range(1, bins)]
        before += counts[feature]
    if not places:
        return {}
    wanted = sorted({place for of_feature in places.values() for place in of_feature})
    at = {row["_pos"]: row.value for row in with_positions(values, ["feature", "value"]).where(F.col("_pos").isin(wanted)).collect()}
    return {feature: [at[place] for place in of_feature] for feature, of_feature in places.items()}


def weekly_drift(values: DataFrame, start: dt.date) -> DataFrame:
    """The population stability index of each feature and week from ``start`` on, against all values before ``start``.

    ``values`` has ``feature``, ``ts`` and ``value``; NULL values do not count. The baseline's deciles cut the values
    into ten bins, and the index adds up ``(week - baseline) * ln(week / baseline)`` over the shares of the bins, each
    at least :data:`LEAST_SHARE`. A value equal to an edge lies in the bin below it. Returns ``feature``,
    ``week_start``, ``n_values`` and ``psi``; a feature without a baseline gives no rows.
    """
    checkpoint_root(values.sparkSession)
    values = values.where("value IS NOT NULL AND ts IS NOT NULL").select("feature", "ts", "value").checkpoint()
    edges = bin_edges(values.where(F.col("ts") < ts_literal(start)).select("feature", "value"))
    if not edges:
        return values.select("feature", F.col("ts").alias("week_start"), F.lit(0).cast("long").alias("n_values"), F.lit(0.0).alias("psi")).limit(0)
    of_feature = F.create_map(*[F.lit(x) for item in edges.items() for x in (item[0], item[1])])[F.col("feature")]
    place = F.size(F.filter(of_feature, lambda edge: edge < F.col("value")))
    first_day = F.lit(start.isoformat()).cast("date")
    week = F.floor(F.datediff(F.to_date("ts"), first_day) / 7)
    counts = (
        values.where(of_feature.isNotNull())
        .groupBy("feature", F.when(week >= 0, week).alias("week"))
        .agg(F.count("*").alias("n_values"), *[F.count_if(place == i).alias(f"bin_{i}") for i in range(BINS)])
    )
    shares = counts.select(
        "feature", "week", "n_values", *[F.greatest(F.col(f"bin_{i}") / F.col("n_values"), F.lit(LEAST_SHARE)).alias(f"share_{i}") for i in range(BINS)]
    )
    before = shares.where("week IS NULL").select("feature", *[F.col(f"share_{i}").alias(f"base_{i}") for i in range(BINS)])
    terms = [(F.col(f"share_{i}") - F.col(f"base_{i}")) * F.ln(F.col(f"share_{i}") / F.col(f"base_{i}")) for i in range(BINS)]
    return shares.where("week IS NOT NULL").join(before, "feature").select(
        "feature",
        F.date_add(first_day, (F.col("week") * 7).cast("int")).cast("timestamp_ntz").alias("week_start"),
        "n_values",
        reduce(add, terms).alias("psi"),
    )
