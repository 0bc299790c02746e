"""Repeated deliveries, drift and label forecasts, each against a plain version."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.operators.drift import bin_edges, weekly_drift
from featureloom.operators.forecast import PENALTY, fit_label
from featureloom.operators.resends import resent
from featureloom.plans import feature_jobs, history_jobs, monitor_jobs
from featureloom.schemas import DROP_SCHEMA
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resent_drops_match_sql(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    assert_same(monitor_jobs.resent_drops(spark, table_dir), monitor_jobs.RESENT_DROPS_SQL, table_dir)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_resent_drops_equal_all_pairs(spark, threshold):
    made = random.Random(7)
    day = dt.datetime(2024, 11, 1)
    contents = [{made.randrange(40) for _ in range(made.randrange(12))} for _ in range(60)]
    contents += [set(range(100, 130))] * 5 + [set(range(100, 128)) | {i} for i in range(5)] + [set()]
    order = list(range(len(contents)))
    made.shuffle(order)  # drop ids do not follow the landing order
    landed = {drop: day + dt.timedelta(hours=i // 2) for i, drop in enumerate(order)}
    rows = [(i, day, 1, Decimal(i), drop, landed[drop]) for drop, ids in enumerate(contents) for i in ids for _ in range(2)]
    rows += [(None, day, 1, Decimal(1), drop, landed[drop]) for drop in landed]  # rows with a NULL do not count
    found = resent(spark.createDataFrame(rows, DROP_SCHEMA), threshold).collect()

    best = {}
    for a, b in combinations(sorted(landed, key=lambda drop: (landed[drop], drop)), 2):
        common = len(contents[a] & contents[b])
        similarity = common / max(1, len(contents[a] | contents[b]))
        if similarity >= threshold and similarity > best.get(b, (0, 0, 0))[2]:
            best[b] = (a, common, similarity)
    assert {r.drop_id: (r.resent_of, r.n_common, r.similarity) for r in found} == best


def plain_drift(values, start):
    """Edges, shares and index as their definitions state them."""
    found = {}
    for feature in {f for f, _, _ in values}:
        rows = [(ts, v) for f, ts, v in values if f == feature and v is not None]
        base = sorted(v for ts, v in rows if ts < start)
        if not base:
            continue
        edges = [min(v for v in base if 10 * sum(w <= v for w in base) >= k * len(base)) for k in range(1, 10)]
        weeks = defaultdict(list)
        for ts, v in rows:
            if ts >= start:
                weeks[start + (ts - start) // dt.timedelta(7) * dt.timedelta(7)].append(v)

        def shares(of):
            places = [sum(edge < v for edge in edges) for v in of]
            return [max(places.count(i) / len(of), 0.0001) for i in range(10)]

        for week, of in weeks.items():
            terms = [(a - b) * math.log(a / b) for a, b in zip(shares(of), shares(base), strict=True)]
            found[feature, week] = (len(of), pytest.approx(sum(terms), rel=1e-9, abs=1e-12))
    return found


def test_drift_equals_its_definition(spark):
    made, start = random.Random(3), dt.datetime(2024, 11, 2)
    values = [
        (feature, start + dt.timedelta(hours=made.randrange(-600, 500)), made.choice([None, 1.0, 1.0, made.randrange(wide) / 4]))
        for feature, wide in (("narrow", 6), ("wide", 4000))
        for _ in range(700)
    ]
    values += [("unseen before", start, 1.0)]
    frame = spark.createDataFrame(values, "feature string, ts timestamp_ntz, value double").repartition(9)
    found = {(r.feature, r.week_start): (r.n_values, r.psi) for r in weekly_drift(frame, start.date()).collect()}
    assert found == plain_drift(values, start)
    assert bin_edges(frame.limit(0).select("feature", "value")) == {}
    assert weekly_drift(frame.limit(0), start.date()).count() == 0


def test_drift_of_the_features(spark, sf001):
    values = []
    for job in (feature_jobs.feature_retention, feature_jobs.feature_cost_spread):
        rows = job(spark, sf001).where("ts IS NOT NULL")
        values += [(rows.columns[-1], r.ts, r[2]) for r in rows.collect()]
    found = monitor_jobs.feature_drift(spark, sf001).collect()
    assert {(r.feature, r.week_start): (r.n_values, r.psi) for r in found} == plain_drift(values, dt.datetime(2024, 11, 2))


def slope_at(model, x, y):
    """The gradient of the objective at a model's coefficients."""
    p = 1 / (1 + np.exp(-(model.intercept + x @ model.weights)))
    inner = x.T @ (p - y) / len(y) + 2 * PENALTY * np.array(model.weights)
    return np.append(inner, (p - y).mean())


def test_fitted_labels_are_at_the_minimum(spark):
    made = np.random.default_rng(5)
    x = made.normal(size=(500, 2)) * [3, 20] + [1, 40]
    for y in (made.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 2))), x[:, 1] > 40):  # noisy, then parted by a line
        rows = spark.createDataFrame([(*map(float, r), bool(label)) for r, label in zip(x, y, strict=True)], "a double, b double, label boolean")
        model = fit_label(rows, "label", ["a", "b"])
        assert np.abs(slope_at(model, x, y)).max() < 1e-7 and model.n_rows == 500


@pytest.mark.parametrize("label", [True, False])
def test_a_single_label_is_certain(spark, label):
    rows = spark.createDataFrame([(1.0, label), (9.0, label)], "x double, label boolean")
    model = fit_label(rows, "label", ["x"])
    assert {r[0] for r in rows.select(model.probability([F.col("x")])).collect()} == {float(label)}
    assert fit_label(rows.limit(0), "label", ["x"]) is None


def test_label_forecast_scores_only_the_last_week(spark, sf001):
    rows = history_jobs.point_in_time_training(spark, sf001, min_cost=10000.0, max_retention=2500.0)
    known = [r for r in rows.collect() if r.mean_cust_retention is not None and r.cust_cost_spread is not None]
    cut = dt.datetime(2024, 11, 24)
    fitted = [r for r in known if r.ts < cut]
    x = np.log1p([[r.mean_cust_retention, r.cust_cost_spread] for r in fitted])
    y = np.array([r.prediction for r in fitted])
    at = np.zeros(3)
    inputs = np.column_stack([np.ones(len(x)), x])
    ridge = np.array([0, PENALTY, PENALTY]) * 2
    for _ in range(100):  # damped Newton steps on all rows at once
        p = 1 / (1 + np.exp(-(inputs @ at)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(y) + np.diag(ridge)
        at -= 0.5 * np.linalg.solve(curvature, inputs.T @ (p - y) / len(y) + ridge * at)
    want = {
        (r.part, r.ts): (r.prediction, 1 / (1 + math.exp(-(at @ [1, math.log1p(r.mean_cust_retention), math.log1p(r.cust_cost_spread)]))))
        for r in known
        if r.ts >= cut
    }
    found = {(r.part, r.ts): (r.label, r.probability) for r in history_jobs.label_forecast(spark, sf001).collect()}
    assert want and {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    assert all(found[k][1] == pytest.approx(want[k][1], rel=1e-4) for k in want)
