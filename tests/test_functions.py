import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from featureloom.functions import (
    decimal_mean_double,
    landing_rank,
    narrow_to_int,
    threshold_label,
    ts_between,
    ts_in_range,
)

EDGE_LANDINGS = [
    (dt.datetime(1, 1, 1, 0, 0, 0), 9223372036854775807),
    (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -9223372036854775808),
    (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 0),
    (dt.datetime(1970, 1, 1, 0, 0, 0), -1),
    (dt.datetime(1970, 1, 1, 0, 0, 0, 1), -5),
    (dt.datetime(2024, 3, 10, 2, 30, 0), 7),
    (dt.datetime(2024, 11, 1, 12, 34, 56, 1), 5),
    (dt.datetime(2024, 11, 1, 12, 34, 56, 1), 6),
    (dt.datetime(9999, 12, 31, 23, 59, 59, 999999), 0),
]


def test_landing_rank_orders_like_landing_time_then_drop(spark):
    df = spark.createDataFrame(EDGE_LANDINGS, "landed_at timestamp_ntz, drop_id long")
    ranked = df.select("landed_at", "drop_id", landing_rank().alias("r")).collect()
    by_rank = [(r.landed_at, r.drop_id) for r in sorted(ranked, key=lambda r: r.r)]
    assert by_rank == sorted(EDGE_LANDINGS)
    assert len({r.r for r in ranked}) == len(EDGE_LANDINGS)


def test_landing_rank_ignores_session_time_zone(spark):
    df = spark.createDataFrame(EDGE_LANDINGS, "landed_at timestamp_ntz, drop_id long")
    before = [r[0] for r in df.select(landing_rank()).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [r[0] for r in df.select(landing_rank()).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


@pytest.mark.parametrize(
    "values",
    [
        ["0.1", "0.2", "0.4"],
        ["-12345678901234567890.1", "12345678901234567890.3", "0.5"],
        ["99999999999999999999.9", "99999999999999999999.9"],
        ["1.1"],
        ["-0.3", "0.1"],
    ],
)
def test_decimal_mean_is_the_exact_mean_rounded_once(spark, values):
    df = spark.createDataFrame([(Decimal(v),) for v in values], "value decimal(21,1)")
    got = df.agg(decimal_mean_double(F.sum("value"), F.count("value"), 1).alias("m")).first().m
    exact = sum(Fraction(v) for v in values) / len(values)
    assert got == float(exact)


def test_decimal_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "value decimal(21,1)")
    assert df.agg(decimal_mean_double(F.sum("value"), F.count("value"), 1).alias("m")).first().m is None


def test_threshold_label_is_false_for_null_features(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (None, 1.0), (1.0, None), (None, None), (0.2, 1.0), (1.0, 5.0), (float("nan"), 1.0)],
        "spread double, retention double",
    )
    got = [r[0] for r in df.select(threshold_label("spread", "retention", 5, 1, 5)).collect()]
    want = []
    for s, r in [(1.0, 1.0), (None, 1.0), (1.0, None), (None, None), (0.2, 1.0), (1.0, 5.0)]:
        want.append(s is not None and r is not None and s * 5 > 1 and r < 5)
    # Spark orders NaN above every number, so a NaN spread passes the threshold.
    want.append(True)
    assert got == want


def test_narrow_to_int_keeps_range_and_raises_outside(spark):
    ok = spark.createDataFrame([(-2147483648,), (2147483647,), (None,), (0,)], "part long")
    assert [r[0] for r in ok.select(narrow_to_int("part")).collect()] == [-2147483648, 2147483647, None, 0]
    bad = spark.createDataFrame([(2147483648,)], "part long")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        bad.select(narrow_to_int("part")).collect()


def test_time_ranges_are_half_open_or_inclusive_as_named(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 11, 1),), (dt.datetime(2024, 11, 2),), (dt.datetime(2024, 11, 1, 23, 59, 59, 999999),), (None,)],
        "ts timestamp_ntz",
    )
    half_open = [r[0] for r in df.where(ts_in_range("ts", "2024-11-01", "2024-11-02")).collect()]
    closed = [r[0] for r in df.where(ts_between("ts", "2024-11-01", "2024-11-02")).collect()]
    assert sorted(half_open) == [dt.datetime(2024, 11, 1), dt.datetime(2024, 11, 1, 23, 59, 59, 999999)]
    assert sorted(closed) == sorted(half_open + [dt.datetime(2024, 11, 2)])


def test_generated_ranges_equal_a_python_loop(spark):
    from featureloom.sources.generate import as_drop, observation_ranges, split_range

    ranges = split_range(-5, 8)
    got = as_drop(observation_ranges(spark, ranges, "2024-11-14", num_partitions=3), 7, "2024-11-15 06:00:00")
    want = []
    for lo, hi, factor in ranges:
        for i in range(lo, hi):
            # SQL's % keeps the sign of the id: -5 % 2 is -1.
            part = i - 2 * int(i / 2)
            want.append((i, dt.datetime(2024, 11, 14), part, Decimal(i) * Decimal(factor), 7, dt.datetime(2024, 11, 15, 6)))
    assert [r[:2] for r in ranges] == [(-5, 1), (1, 8)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert [f.dataType.simpleString() for f in got.schema.fields] == [
        "bigint", "timestamp_ntz", "bigint", "decimal(21,1)", "bigint", "timestamp_ntz"
    ]
