"""Declared schemas of every table the pipeline reads or writes.

Tables are always read with these schemas, never with inferred ones: an
inferred schema can silently change a column's type (a partition value read
back as INT, a zoned timestamp instead of a zone-less one) and an empty
partitioned folder cannot be inferred at all.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(21, 1)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("part", T.LongType()),
        T.StructField("value", VALUE_TYPE),
    ]
)
"""Rows of a silver table: one observation of entity ``part`` at ``ts``."""

DROP_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields
    + [
        T.StructField("drop_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
"""Rows of a raw drop: observations plus the file they arrived in and when."""

RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("mean_cust_retention", T.DoubleType()),
    ]
)

COST_SPREAD_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("cust_cost_spread", T.DoubleType()),
    ]
)

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("prediction", T.BooleanType()),
    ]
)
"""Declared output of the training model."""

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("mean_cust_retention", T.DoubleType()),
        T.StructField("cust_cost_spread", T.DoubleType()),
        T.StructField("prediction", T.BooleanType()),
    ]
)
"""Published training rows with both features, ``part`` kept 64-bit."""

FINISHED_INTERVALS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("interval_end", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("interval_end", T.TimestampNTZType()),
    ]
)
