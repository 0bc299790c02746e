"""How long entities stay: weekly cohorts, by the week an entity was first observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import decimal_mean_double, key_not_null
from featureloom.operators.features import FEATURE_KEY, value_scale
from featureloom.operators.upsert import latest_key_totals


def weekly_cohorts(drops: DataFrame, value_col: str = "value") -> DataFrame:
    """For each cohort and every week since, how many of its entities were observed, and their mean value.

    Counts the rows that an ingest of ``drops`` leaves for non-NULL keys; weeks start on Monday. Returns
    ``cohort_week``, ``week_no`` (0 is the cohort's own week), ``n_parts``, ``n_active``, ``share`` and ``mean_value``
    (NULL without values), up to the last week with any row. Weeks in which nobody returned are there too.

    Observations shrink to one row of totals for each entity and week before entities meet their first week.
    """
    scale = value_scale(drops, value_col)
    week = F.date_trunc("week", "ts").cast("date").alias("week")
    weekly = latest_key_totals(drops.where(key_not_null(*FEATURE_KEY)), value_col).groupBy("part", week)
    weekly = weekly.agg(F.sum("_total").alias("total"), F.sum("_count").alias("n_values"))
    seen = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("part")))
    active = seen.groupBy("cohort_week", "week").agg(
        F.count("*").alias("n_active"), F.sum("total").alias("total"), F.sum("n_values").alias("n_values")
    )
    # One row for each cohort, so no more than there are weeks: they fit in one window.
    cohorts = active.groupBy("cohort_week").agg(
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_active"))).alias("n_parts"), F.max("week").alias("last")
    )
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    weeks = cohorts.withColumn("last", last).select(
        "cohort_week", "n_parts", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week")
    )
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        "n_parts",
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("n_parts")).alias("share"),
        decimal_mean_double(F.col("total"), F.col("n_values"), scale).alias("mean_value"),
    )
