"""Stored totals of keys, from which features follow, so that new drops need no look at earlier observations.

A totals table has one row for each ``(part, ts)``: the drop that counts for it, with its number of rows and values and
their exact sum. As rows without a part are never replaced, they keep one row for each drop instead. New totals are
added by the same rule that chose the stored ones, so drops may come in any order, in any batches, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.functions import decimal_mean_double, landing_rank
from featureloom.operators.features import FEATURE_KEY, value_scale
from featureloom.operators.upsert import LANDING_ORDER
from featureloom.schemas import DROP_SCHEMA, VALUE_TYPE
from featureloom.sources.tables import distinct_dates, path_exists, read_table, replace_dates, with_date

MEASURES = ("n_rows", "n_values", "total")
TOTALS_SCHEMA = T.StructType(
    [DROP_SCHEMA[name] for name in (*FEATURE_KEY, *LANDING_ORDER)]
    + [
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("total", T.DecimalType(38, VALUE_TYPE.scale)),
    ]
)


def drop_totals(drops: DataFrame) -> DataFrame:
    """The totals of each drop for each of its keys; rows without ``ts`` are left out."""
    counted = drops.where("ts IS NOT NULL").groupBy(*FEATURE_KEY, *LANDING_ORDER)
    totals = counted.agg(F.count("*").alias("n_rows"), F.count("value").alias("n_values"), F.sum("value").alias("total"))
    return totals.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOTALS_SCHEMA.fields])


def current_totals(totals: DataFrame) -> DataFrame:
    """Of all totals given, those that count: the last drop's for a key, every drop's once for a NULL part."""
    rank = landing_rank(*LANDING_ORDER)
    ranked = totals.withColumn("rank", rank).withColumn("own", F.when(F.col("part").isNull(), F.col("rank")))
    kept = [name for name in totals.columns if name not in FEATURE_KEY]
    last = ranked.groupBy(*FEATURE_KEY, "own").agg(*[F.max_by(name, "rank").alias(name) for name in kept])
    return last.select(*totals.columns)


def add_drops(spark: SparkSession, path: str, drops: DataFrame) -> list:
    """Adds drops to the totals table at ``path``, created if absent; returns the dates that they touch.

    Reads and rewrites the totals of these dates only. After a stop, adding the same drops again completes the work.
    """
    new = with_date(drop_totals(drops))
    dates = distinct_dates(new)
    if dates:
        totals = new.drop("ds")
        if path_exists(spark, path):
            totals = totals.unionByName(read_table(spark, path, TOTALS_SCHEMA, dates))
        replace_dates(spark, path, TOTALS_SCHEMA, with_date(current_totals(totals)), dates)
    return dates


def key_features(totals: DataFrame) -> DataFrame:
    """One row per key: its measures over the rows that count, and ``value``, the squared exact mean."""
    whole = totals.groupBy(*FEATURE_KEY).agg(*[F.sum(name).alias(name) for name in MEASURES])
    mean = decimal_mean_double(F.col("total"), F.col("n_values"), value_scale(totals, "total"))
    return whole.select(*FEATURE_KEY, "n_rows", "n_values", F.col("total").cast(TOTALS_SCHEMA["total"].dataType), (mean * mean).alias("value"))
