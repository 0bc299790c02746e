"""Means of large sums, whole-hour planning, key estimates and the stream guard."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from featureloom.functions.columns import decimal_mean_double
from featureloom.operators import upsert
from featureloom.operators.intervals import missing_hours
from featureloom.operators.profiling import approx_keys_per_drop
from featureloom.operators.upsert import fanout_rows
from featureloom.plans.feature_jobs import observation_duplicates


def test_mean_is_exact_for_sums_and_counts_of_any_size(spark):
    draw = random.Random(3)
    rows = [(Decimal("1234567890123456.7"), 999_999_937), (Decimal("-1234567890123456.7"), 3), (Decimal("0.3"), 3)]
    rows += [(Decimal(draw.randint(10**16, 10**20)) / 10, draw.randint(1, 10**12)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "total decimal(31,1), n long")
    for row in df.withColumn("mean", decimal_mean_double(F.col("total"), F.col("n"), 1)).collect():
        assert row.mean == float(Fraction(row.total) / row.n)


def test_finished_hours_are_not_missing_when_the_start_is_off_the_hour(spark):
    finished = spark.sql(
        "SELECT 'm' AS model, 'dev' AS env, TIMESTAMP_NTZ'2024-11-02 00:00' AS interval_start, "
        "TIMESTAMP_NTZ'2024-11-02 05:00' AS interval_end, TIMESTAMP_NTZ'2024-11-03 00:00' AS finished_at"
    )
    hours = missing_hours(spark, finished, "2024-11-02 00:30", "2024-11-02 07:00", ["m"], ["dev"])
    assert sorted(row.interval_start.hour for row in hours.collect()) == [5, 6]


def test_multiplying_merge_refuses_a_stream(spark):
    with pytest.raises(ValueError):
        fanout_rows(spark.readStream.format("rate").load())


def test_rows_of_a_key_that_multiplies_to_billions_can_be_read_one_by_one(spark):
    # Three drops of 1500 rows and a last one of a single row: 3,375,000,000 copies of that row.
    rows = spark.range(4501).selectExpr(
        "id", "TIMESTAMP_NTZ'2024-11-01 00:00' AS ts", "1L AS part", "CAST(id AS DECIMAL(21, 1)) AS value",
        "id div 1500 AS drop_id", "TIMESTAMP_NTZ'2024-11-02 00:00' AS landed_at",
    )
    assert [row.id for row in fanout_rows(rows).limit(3).collect()] == [4500] * 3


def test_repeated_rows_are_complete_across_pieces(spark, monkeypatch):
    monkeypatch.setattr(upsert, "COPIES_AT_ONCE", 4)
    rows = spark.createDataFrame([(n, n) for n in (1, 3, 4, 5, 16, 17, 67)], "id long, n long")
    assert dict(upsert.repeated(rows, "n").groupBy("id").count().collect()) == {n: n for n in (1, 3, 4, 5, 16, 17, 67)}


def test_duplicate_check_counts_nulls_as_values_and_never_multiplies_rows(spark, tmp_dir):
    rows = [(1, 1, 5), (1, 2, 5), (1, 3, None), (1, None, None), (2, 1, 5), (None, 1, 7), (None, 1, 7), (3, 1, 7), (3, 2, 7)]
    spark.createDataFrame(rows, "id long, part long, v long").selectExpr(
        "id", "TIMESTAMP_NTZ'2024-11-01 00:00' AS ts", "part", "CAST(v AS DECIMAL(21, 1)) AS value",
        "1L AS drop_id", "TIMESTAMP_NTZ'2024-11-02 00:00' AS landed_at",
    ).write.parquet(f"{tmp_dir}/retention_drops.parquet")
    found = observation_duplicates(spark, tmp_dir)
    assert {row.id: (row.n_rows, row.n_values, row.n_parts) for row in found.collect()} == {1: (4, 2, 4), None: (2, 1, 1), 3: (2, 1, 2)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_estimated_keys_are_close_for_every_drop(spark, sf0001):
    drops = spark.read.parquet(f"{sf0001}/retention_drops.parquet")
    key = F.when(F.col("ts").isNotNull() & F.col("part").isNotNull(), F.struct("ts", "part"))
    exact = drops.groupBy("drop_id").agg(F.count_distinct(key).alias("n_keys"), F.count_distinct("part").alias("n_parts"))
    for row in approx_keys_per_drop(drops).join(exact, "drop_id").collect():
        assert abs(row.approx_keys - row.n_keys) <= 0.05 * row.n_keys
        assert abs(row.approx_parts - row.n_parts) <= 0.05 * row.n_parts
