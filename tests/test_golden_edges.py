"""Known answers and edge cases of the features, merges, audits, window writes and publishing, on small built rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from featureloom.operators import features as feat
from featureloom.operators.quality import negative_part_rows
from featureloom.operators.upsert import ROW_KEY, duplicate_key_drops, fanout_rows, latest_rows
from featureloom.plans import pipeline, silver
from featureloom.plans.store import FeatureStore
from featureloom.schemas import DROP_SCHEMA, OBSERVATION_SCHEMA, RETENTION_SCHEMA
from featureloom.sources.generate import as_drop, observation_ranges, split_range
from featureloom.sources.tables import append_table, path_exists, with_date

GOLDEN_DAYS = ["2024-11-07", "2024-11-10", "2024-11-14", "2024-11-15", "2024-11-17"]
# Squared mean of one generated day (ids 0-4 scaled by 2.5, ids 5-9 by 3.2), per part = id % 2.
GOLDEN = {0: 143.04160000000002, 1: 238.3936}


def _day(spark, day, drop_id, ids=(0, 10)):
    landed = dt.datetime.fromisoformat(day) + dt.timedelta(days=1, minutes=drop_id)
    return as_drop(observation_ranges(spark, split_range(*ids), day), drop_id, landed.isoformat(sep=" "))


def test_generated_days_give_the_golden_squared_means(spark):
    days = [_day(spark, d, i) for i, d in enumerate(GOLDEN_DAYS)]
    drops = days[0]
    for d in days[1:]:
        drops = drops.unionByName(d)
    rows = silver.silver_view(drops)
    for feature in (feat.retention_feature(rows), feat.cost_spread_feature(rows)):
        got = sorted((r[0], r[1], r[2]) for r in feature.collect())
        want = sorted((p, dt.datetime.fromisoformat(d), GOLDEN[p]) for d in GOLDEN_DAYS for p in (0, 1))
        assert got == want
    training = feat.training_rows(
        feat.retention_feature(rows), feat.cost_spread_feature(rows), "2024-11-01", "2024-11-30", keep_features=True
    )
    # Retention is never below 5, so no label is true.
    assert training.count() == 10 and training.where("prediction").count() == 0


def test_write_history_row_counts_in_replace_and_fanout_modes(spark, tmp_dir):
    appended = [
        _day(spark, "2024-11-07", 0, (0, 5)),
        _day(spark, "2024-11-07", 1, (5, 10)),
        _day(spark, "2024-11-10", 2, (0, 5)),
        _day(spark, "2024-11-10", 3, (5, 10)),
    ]
    merges = [("2024-11-14", 4), ("2024-11-14", 5), ("2024-11-14", 6), ("2024-11-14", 7), ("2024-11-15", 8), ("2024-11-17", 9), ("2024-11-15", 10)]
    target = f"{tmp_dir}/silver"
    base = appended[0]
    for a in appended[1:]:
        base = base.unionByName(a)
    base_rows = base.select(*OBSERVATION_SCHEMA.fieldNames())
    # The first four writes are plain appends: nothing is matched.
    for a in appended:
        append_table(with_date(a.select(*OBSERVATION_SCHEMA.fieldNames())), target)
    assert silver.read_silver(spark, target).count() == 20

    replace_counts, fanout_counts, applied = [], [], []
    for day, version in merges:
        drop = _day(spark, day, version)
        applied.append(drop)
        silver.ingest_drops(spark, drop, target)
        replace_counts.append(silver.read_silver(spark, target).count())
        merged = applied[0]
        for d in applied[1:]:
            merged = merged.unionByName(d)
        fanout_counts.append(base_rows.count() + fanout_rows(merged).count())
    assert replace_counts == [30, 30, 30, 30, 40, 50, 50]
    assert fanout_counts == [30, 70, 270, 1270, 1280, 1290, 1330]


T = dt.datetime(2024, 11, 20, 5)


def _drops(spark, rows):
    return spark.createDataFrame(
        [(i, ts, part, None if v is None else Decimal(v), d, dt.datetime(2024, 11, 21) + dt.timedelta(hours=d)) for i, ts, part, v, d in rows],
        DROP_SCHEMA,
    )


def test_null_values_are_left_out_of_the_mean(spark):
    rows = _drops(spark, [(1, T, 1, "2.0", 1), (2, T, 1, None, 1), (3, T, 2, None, 1)]).select(*OBSERVATION_SCHEMA.fieldNames())
    got = {r.part: r.mean_cust_retention for r in feat.retention_feature(rows).collect()}
    assert got == {1: 4.0, 2: None}
    spread = feat.cost_spread_feature(rows)
    labels = {r.part: r.prediction for r in feat.training_rows(feat.retention_feature(rows), spread, T, T, keep_features=True).collect()}
    # Part 1: 4.0 * 5 > 1 and 4.0 < 5. Part 2 has NULL features, which never pass.
    assert labels == {1: True, 2: False}


def test_part_filter_audit_and_one_sided_keys(spark):
    rows = _drops(
        spark, [(1, T, 3, "0.1", 1), (2, T, 4, "0.1", 1), (3, T, -1, "0.1", 1), (4, T, 0, "0.1", 1), (5, T, None, "0.1", 1)]
    ).select(*OBSERVATION_SCHEMA.fieldNames())
    retention = feat.retention_feature(rows)
    spread = feat.cost_spread_feature(rows)
    assert sorted(r.part for r in retention.where("part is not null").collect()) == [-1, 0, 3, 4]
    assert sorted(r.part for r in spread.where("part is not null").collect()) == [-1, 0, 3]
    assert [r.part for r in negative_part_rows(retention, "mean_cust_retention", "mean_cust_retention").collect()] == [-1]
    training = feat.training_rows(retention.where("part <> 0"), spread, T, T, keep_features=True)
    # Part 4 is only in retention, part 0 only in spread, NULL parts never join.
    assert sorted(r.part for r in training.collect()) == [-1, 3]


def test_window_keeps_both_ends_and_nothing_after(spark):
    end = T + dt.timedelta(hours=3)
    rows = _drops(spark, [(1, T, 1, "1.0", 1), (2, end, 1, "1.0", 1), (3, end + dt.timedelta(microseconds=1), 1, "1.0", 1)])
    f = feat.retention_feature(rows.select(*OBSERVATION_SCHEMA.fieldNames()))
    training = feat.training_rows(f, f.withColumnRenamed("mean_cust_retention", "cust_cost_spread"), T, end)
    assert sorted(r.ts for r in training.collect()) == [T, end]


def test_repeated_keys_replace_fan_out_or_reject(spark):
    stored = [(1, T, 1, "1.0", 1), (2, T, 1, "2.0", 1)]
    incoming = [(3, T, 1, "3.0", 2), (4, T, 1, "4.0", 2), (5, T, 1, "5.0", 2)]
    drops = _drops(spark, stored + incoming)
    assert latest_rows(drops).count() == 3
    assert fanout_rows(drops).count() == 6
    dup = _drops(spark, [(7, T, 1, "1.0", 3), (7, T, 1, "2.0", 3), (8, T, 1, "1.0", 4)])
    assert [r.drop_id for r in duplicate_key_drops(dup, ROW_KEY).collect()] == [3]


def test_null_update_and_null_keys(spark, tmp_dir):
    target = f"{tmp_dir}/silver"
    silver.ingest_drops(spark, _drops(spark, [(1, T, 1, "1.0", 1), (2, None, 1, "2.0", 1), (3, T, None, "3.0", 1)]), target)
    silver.ingest_drops(spark, _drops(spark, [(1, T, 1, None, 2), (2, None, 1, "2.0", 2), (3, T, None, "3.0", 2)]), target)
    got = Counter(tuple(r) for r in silver.read_silver(spark, target).collect())
    # The matched row takes the NULL value; rows with a NULL key part never match, so both copies stay.
    assert got == Counter({(1, T, 1, None): 1, (2, None, 1, Decimal("2.0")): 2, (3, T, None, Decimal("3.0")): 2})


def _hourly(spark, day, value):
    start = dt.datetime.fromisoformat(day)
    return spark.createDataFrame(
        [(1, start + dt.timedelta(hours=h), 1, float(value)) for h in range(24)], "id long, ts timestamp_ntz, part long, v double"
    ).select("part", "ts", F.col("v").alias("mean_cust_retention"))


def test_part_day_rebuild_keeps_other_hours_and_emptied_windows_clear(spark, tmp_dir):
    store = FeatureStore(f"{tmp_dir}/store")
    day = dt.datetime(2024, 11, 20)
    store.write_window(spark, "dev", "mean_cust_retention", _hourly(spark, "2024-11-20", 1.0), day, day + dt.timedelta(days=1))
    hour = (day + dt.timedelta(hours=5), day + dt.timedelta(hours=6))
    store.write_window(spark, "dev", "mean_cust_retention", _hourly(spark, "2024-11-20", 2.0), *hour)
    got = {r.ts.hour: r.mean_cust_retention for r in store.read_model(spark, "dev", "mean_cust_retention").collect()}
    assert got == {h: (2.0 if h == 5 else 1.0) for h in range(24)}

    empty = spark.createDataFrame([], RETENTION_SCHEMA)
    store.write_window(spark, "dev", "mean_cust_retention", empty, day, day + dt.timedelta(days=1))
    assert store.read_model(spark, "dev", "mean_cust_retention").count() == 0
    assert not _data_files(store.model_path("dev", "mean_cust_retention"))


def _data_files(path):
    import glob

    return glob.glob(f"{path}/ds=*/*.parquet")


@pytest.mark.parametrize("env,empty", [("dev", False), ("staging", False), ("prod", True)])
def test_publish_gate_creates_no_gold_table(spark, tmp_dir, env, empty):
    rows = _hourly(spark, "2024-11-20", 1.0)
    if empty:
        rows = rows.where("false")
    gold = f"{tmp_dir}/gold"
    assert pipeline.publish_gold(spark, rows, gold, env) is False
    assert not path_exists(spark, gold)


def test_publish_in_prod_upserts_keys(spark, tmp_dir):
    gold = f"{tmp_dir}/gold"
    assert pipeline.publish_gold(spark, _hourly(spark, "2024-11-20", 1.0), gold, "prod")
    later = _hourly(spark, "2024-11-20", 3.0).where(F.hour("ts") < 2).unionByName(_hourly(spark, "2024-11-21", 4.0))
    assert pipeline.publish_gold(spark, later, gold, "prod")
    from featureloom.sources.tables import read_table

    got = Counter(r.mean_cust_retention for r in read_table(spark, gold, RETENTION_SCHEMA).collect())
    assert got == Counter({1.0: 22, 3.0: 2, 4.0: 24})


def test_publish_keeps_all_columns_of_a_model(spark, tmp_dir):
    gold = f"{tmp_dir}/gold_extra"
    rows = _hourly(spark, "2024-11-20", 2.0).withColumn("part", F.lit(2**40)).withColumn("extra", F.lit("x"))
    for _ in range(2):
        assert pipeline.publish_gold(spark, rows, gold, "prod")
    stored = spark.read.parquet(gold).drop("ds")
    assert Counter(stored.select(*rows.columns).collect()) == Counter(rows.collect())
