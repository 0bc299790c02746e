"""Feature tables kept up to date: stored totals, written ranges, comparison with tolerances, runs over many windows."""

import datetime as dt
import logging
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from featureloom.operators.quality import keyed_diff
from featureloom.plans import feature_jobs, pipeline, pipeline_jobs
from featureloom.plans.store import FEW_WINDOWS, FeatureStore, within
from featureloom.schemas import DROP_SCHEMA
from tests.helpers import assert_same, rows_of

JOBS = [
    (pipeline_jobs.gold_reconciliation, pipeline_jobs.GOLD_RECONCILIATION_SQL),
    (pipeline_jobs.feature_totals, pipeline_jobs.FEATURE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


def at(day, hour=0):
    return dt.datetime(2024, 11, day, hour)


def made_drops(spark, rows):
    """Drop rows from ``(ts, part, value, drop_id, landed_at)``."""
    return spark.createDataFrame(
        [(i, ts, part, None if v is None else Decimal(v), d, landed) for i, (ts, part, v, d, landed) in enumerate(rows)],
        DROP_SCHEMA,
    )


def test_totals_do_not_depend_on_order_batches_or_repeats(spark, tmp_dir):
    drops = [
        [(at(1), 7, "2.0", 1, at(1)), (at(1), 7, None, 1, at(1)), (at(1), None, "3.0", 1, at(1)), (None, 7, "9.0", 1, at(1))],
        [(at(1), 7, "4.0", 2, at(2)), (at(1), None, "5.0", 2, at(2)), (at(2), 8, None, 2, at(2))],
        [(at(1), 7, "8.0", 3, at(1, 5))],  # lands between the others
    ]
    want = {(7, at(1)): (1, 1, Decimal("4.0"), 16.0), (None, at(1)): (2, 2, Decimal("8.0"), 16.0), (8, at(2)): (1, 0, None, None)}
    for name, batches in {"ordered": [[0], [1], [2]], "late": [[1], [2], [0]], "again": [[0, 1], [1, 2], [0]]}.items():
        store = FeatureStore(f"{tmp_dir}/{name}")
        for batch in batches:
            rows = made_drops(spark, [row for i in batch for row in drops[i]])
            pipeline.update_feature_totals(spark, store, "dev", pipeline.RETENTION, rows)
        totals = pipeline_jobs.key_features(pipeline.read_totals(spark, store, "dev", pipeline.RETENTION)).collect()
        assert {(r.part, r.ts): (r.n_rows, r.n_values, r.total, r.value) for r in totals} == want
        feature = store.read_model(spark, "dev", pipeline.RETENTION).collect()
        assert {(r.part, r.ts): r.mean_cust_retention for r in feature} == {k: v[3] for k, v in want.items()}


def test_keyed_diff_finds_every_kind_of_disagreement(spark):
    schema = "k string, x double, flag boolean"
    nan = float("nan")
    gold = [("same", 1.0, True), ("close", 101.0, True), ("far", 102.0, True), ("nulls", None, None), ("null", None, True)]
    gold += [("nan", nan, True), ("number", nan, True), ("twice", 1.0, True), ("twice", 1.0, True), ("extra", 5.0, None), (None, 1.0, True)]
    fresh = [("same", 1.0, True), ("close", 100.0, True), ("far", 100.0, True), ("nulls", None, None), ("null", 1.0, True)]
    fresh += [("nan", nan, True), ("number", 1.0, True), ("twice", 1.0, True), ("missing", 2.0, None), (None, 1.0, False)]
    found = keyed_diff(spark.createDataFrame(gold, schema), spark.createDataFrame(fresh, schema), ["k"], {"x": 0.01, "flag": None})
    rows = {r.k: r for r in found.collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "far": "differs", "null": "differs", "number": "differs", None: "differs", "twice": "repeated", "extra": "extra", "missing": "missing",
    }
    assert (rows["twice"].actual_x, rows["twice"].expected_x) == (None, 1.0)
    assert (rows["missing"].actual_x, rows["extra"].expected_x) == (None, None) and math.isnan(rows["number"].actual_x)


def test_feature_ranges_are_written_and_violations_reported(spark, sf001, tmp_dir, caplog):
    store = FeatureStore(tmp_dir)
    with caplog.at_level(logging.WARNING):
        whole = rows_of(feature_jobs.feature_retention(spark, sf001, store=store))
    assert "part < 0" in caplog.text
    assert whole == rows_of(feature_jobs.retention_rows(spark, sf001)) == rows_of(store.read_model(spark, "dev", pipeline.RETENTION))
    part = feature_jobs.feature_retention(spark, sf001, at(5, 6), at(7), store)
    assert rows_of(part) == rows_of(feature_jobs.retention_rows(spark, sf001, at(5, 6), at(7)))
    assert rows_of(store.read_model(spark, "dev", pipeline.RETENTION)) == whole
    store.write_range(spark, "dev", pipeline.RETENTION, feature_jobs.retention_rows(spark, sf001).limit(0), at(5))
    assert rows_of(store.read_model(spark, "dev", pipeline.RETENTION)) == rows_of(feature_jobs.retention_rows(spark, sf001, None, at(5)))


def test_analyst_sql_reads_the_stored_tables(spark, sf001):
    totals = {}
    for r in feature_jobs.training_set(spark, sf001, keep_features=True).collect():
        totals.setdefault(r.part, []).append(r)

    def mean(values):
        known = [v for v in values if v is not None]
        return pytest.approx(sum(known) / len(known)) if known else None

    want = {
        part: (len(rows), mean([r.mean_cust_retention for r in rows]), mean([r.cust_cost_spread for r in rows]), sum(r.prediction for r in rows))
        for part, rows in totals.items()
    }
    assert want and {r[0]: tuple(r)[1:] for r in pipeline_jobs.adhoc_sql(spark, sf001).collect()} == want


def test_rows_within_thousands_of_windows(spark):
    rows = spark.range(24 * 3700).selectExpr("id", "TIMESTAMP_NTZ'2014-01-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id AS INT)) AS ts")
    rows = rows.unionByName(spark.createDataFrame([(-1, None)], "id long, ts timestamp_ntz"))
    start = dt.datetime(2014, 1, 1)
    days = [(start + dt.timedelta(days=i), start + dt.timedelta(days=i + 1)) for i in range(3650)]
    assert within(rows, days).count() == 24 * 3650
    scattered = [(low + dt.timedelta(hours=2), low + dt.timedelta(hours=5)) for low, _ in days]
    assert len(scattered) > FEW_WINDOWS
    inside = within(rows, scattered)
    assert inside.count() == 3 * 3650 and inside.where(~F.hour("ts").isin(2, 3, 4)).isEmpty()
    assert within(rows, scattered, keep=False).count() == 24 * 3700 + 1 - 3 * 3650
    assert within(rows, []).count() == 0
