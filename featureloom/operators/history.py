"""What was known when: the values that keys had over time, and the newest one known at a moment.

A key is a non-NULL ``(part, ts)``. Every drop holding it gives it a new value, made from the drop's own rows
(see :mod:`featureloom.operators.upsert`). :func:`drop_values` lists those values; the other operators read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import decimal_mean_double, key_not_null
from featureloom.operators.features import FEATURE_KEY, value_scale
from featureloom.operators.upsert import LANDING_ORDER
from featureloom.session import checkpoint_root


def drop_values(drops: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per non-NULL key and drop holding it: the squared exact mean of the drop's values for the key.

    Returns ``part``, ``ts``, ``landed_at``, ``drop_id``, ``total``, ``n_values`` and ``value``; a drop without a
    non-NULL value for the key gives a NULL ``value``.
    """
    totals = (
        drops.where(key_not_null(*FEATURE_KEY))
        .groupBy(*FEATURE_KEY, *LANDING_ORDER)
        .agg(F.sum(value_col).alias("total"), F.count(value_col).alias("n_values"))
    )
    mean = decimal_mean_double(F.col("total"), F.col("n_values"), value_scale(drops, value_col))
    return totals.withColumn("value", mean * mean)


def _same_mean(total: Column, count: Column, other_total: Column, other_count: Column) -> Column:
    """Whether two exact means are equal, two missing ones included.

    Compares the crosswise products of sums and counts. They fit 38 digits up to 10^8 rows of a key in a drop.
    """
    products = total * other_count.cast("decimal(20,0)") == other_total * count.cast("decimal(20,0)")
    return F.when((count == 0) | (other_count == 0), count == other_count).otherwise(products)


def value_versions(values: DataFrame) -> DataFrame:
    """Every value a key ever had and when it was current: one version per run of drops with equal exact means.

    ``values`` comes from :func:`drop_values`. Returns the key, ``version`` (from 1), ``value``, ``known_from`` and
    ``known_to`` (NULL for the current version). A key's rows meet in one task: one for each drop holding it.
    """
    in_order = Window.partitionBy(*FEATURE_KEY).orderBy(*LANDING_ORDER)
    before_total, before_count = F.lag("total").over(in_order), F.lag("n_values").over(in_order)
    same = _same_mean(F.col("total"), F.col("n_values"), F.col("before_total"), F.col("before_count"))
    starts = (
        values.select("*", before_total.alias("before_total"), before_count.alias("before_count"))
        .where(F.col("before_count").isNull() | ~same)
        .drop("before_total", "before_count")
    )
    return starts.select(
        *FEATURE_KEY,
        F.row_number().over(in_order).alias("version"),
        "value",
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(in_order).alias("known_to"),
    )


def _hour(moment: str) -> Column:
    """The number of whole hours from 1970 to a zone-less timestamp."""
    return F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")) * 24 + F.hour(moment)


def known_at(moments: DataFrame, features: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Adds to each moment ``(part, ts, ...)`` the newest value of each feature that had landed by then, and its time.

    ``features`` maps the names of the two new columns, value and time, to what :func:`drop_values` gives. Of the keys
    of ``part`` with a time up to ``ts`` in drops landed up to ``ts``, the latest counts, with the value of its last
    such drop. A value can thus be used from the later of its own time and its landing, and what is wanted is the
    greatest ``(time, landing)`` among the usable ones: a running maximum. It is taken in two steps, first over the
    hours of an entity, then inside each hour, so that an entity with a large share of all rows is spread over many
    tasks. The new columns are NULL where nothing was known. ``part`` and ``ts`` must not be NULL.
    """
    value_columns = [f"known_{i}" for i in range(len(features))]
    known = F.struct("ts", *LANDING_ORDER, "value")
    marks = moments.select("part", F.col("ts").alias("at"), F.struct(*moments.columns).alias("moment"))
    for column, values in zip(value_columns, features.values(), strict=True):
        news = values.groupBy("part", F.greatest("ts", "landed_at").alias("at")).agg(F.max(known).alias(column))
        marks = marks.unionByName(news, allowMissingColumns=True)
    # Read twice below: written once, one row for each entity and instant at which something became known.
    checkpoint_root(moments.sparkSession)
    marks = marks.withColumn("hour", _hour("at")).checkpoint()

    earlier_hours = Window.partitionBy("part").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("part", "hour").agg(*[F.max(c).alias(c) for c in value_columns])
    hours = hours.select("part", "hour", *[F.max(c).over(earlier_hours).alias(f"before_{c}") for c in value_columns])

    same_hour = Window.partitionBy("part", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    inside = marks.select("part", "hour", "moment", *[F.max(c).over(same_hour).alias(c) for c in value_columns])
    found = inside.where("moment IS NOT NULL").join(hours, ["part", "hour"])
    newest = [F.greatest(c, f"before_{c}") for c in value_columns]
    return found.select(
        "moment.*",
        *[n[field].alias(name) for n, names in zip(newest, features) for field, name in zip(("value", "ts"), names)],
    )
