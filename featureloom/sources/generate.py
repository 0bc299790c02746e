"""Deterministic observation drops generated from half-open integer id ranges.

A generated drop holds one observation per id of each range ``[lo, hi)``,
all at midnight of one day: the entity is ``id % modulus`` (the sign follows
the id, as SQL's ``%`` does, unlike ``pmod``) and the value is ``id * factor``
computed exactly in decimal and stored as ``DECIMAL(21,1)``. ``spark.range``
spreads the ids over partitions, so a drop of any size is generated in
parallel with no data on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import ts_literal
from featureloom.schemas import DROP_SCHEMA, VALUE_TYPE

# Value factors of the two id ranges of a generated day: the first range is scaled by 2.5, the second by 3.2.
DEFAULT_FACTORS = (Decimal("2.5"), Decimal("3.2"))
DEFAULT_MODULUS = 2


def scaled_value(ids: Column, factor: Decimal | str) -> Column:
    """``ids * factor`` as exact decimal arithmetic, narrowed to the value type (overflow raises)."""
    return (ids.cast("decimal(20,0)") * F.lit(Decimal(str(factor)))).cast(VALUE_TYPE)


def observation_ranges(
    spark: SparkSession,
    ranges: Sequence[tuple[int, int, Decimal | str]],
    day: Column | str,
    modulus: int = DEFAULT_MODULUS,
    num_partitions: int | None = None,
) -> DataFrame:
    """``(id, ts, part, value)`` for every id of every ``(lo, hi, factor)`` range, at midnight of ``day``."""
    midnight = day.cast("date").cast("timestamp_ntz") if isinstance(day, Column) else ts_literal(str(day)[:10])
    frames = [
        spark.range(lo, hi, numPartitions=num_partitions).select(
            F.col("id"),
            midnight.alias("ts"),
            (F.col("id") % F.lit(modulus)).alias("part"),
            scaled_value(F.col("id"), factor).alias("value"),
        )
        for lo, hi, factor in ranges
    ]
    if not frames:
        return spark.createDataFrame([], DROP_SCHEMA).select("id", "ts", "part", "value")
    return reduce(DataFrame.unionByName, frames)


def as_drop(observations: DataFrame, drop_id: int, landed_at: Column | str) -> DataFrame:
    """Observations stamped as one drop, with the declared drop columns."""
    landed = landed_at if isinstance(landed_at, Column) else ts_literal(landed_at)
    return observations.select(
        "id", "ts", "part", "value", F.lit(drop_id).cast("long").alias("drop_id"), landed.alias("landed_at")
    )


def split_range(lo: int, hi: int, factors: Sequence[Decimal | str] = DEFAULT_FACTORS) -> list[tuple[int, int, Decimal | str]]:
    """``[lo, hi)`` cut into ``len(factors)`` adjacent ranges of near-equal size, one factor each."""
    n = len(factors)
    cuts = [lo + (hi - lo) * i // n for i in range(n + 1)]
    return [(cuts[i], cuts[i + 1], factors[i]) for i in range(n)]
