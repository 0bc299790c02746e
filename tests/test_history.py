"""Values as known at a time: point-in-time lookups, version chains and trailing means."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from featureloom.operators.history import drop_values, known_at, value_versions
from featureloom.operators.trends import trailing_means
from featureloom.plans import feature_jobs, history_jobs
from featureloom.schemas import DROP_SCHEMA
from tests.helpers import assert_same, rows_of

JOBS = [
    (history_jobs.point_in_time_training, history_jobs.POINT_IN_TIME_TRAINING_SQL),
    (history_jobs.feature_history, history_jobs.FEATURE_HISTORY_SQL),
    (history_jobs.trailing_features, history_jobs.TRAILING_FEATURES_SQL),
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


ROWS = [
    (at(1), 7, "2.0", 1, at(1, 5)),
    (at(2), 7, "3.0", 2, at(2, 5)),
    (at(1), 7, "9.0", 3, at(4)),  # a late correction of an old key
    (at(2), 7, "4.0", 4, at(5)),  # a correction of the newest key
    (at(3), 7, None, 5, at(6)),  # a newer key without a value
    (at(3), 8, "1.0", 6, at(3)),
    (None, 7, "5.0", 6, at(3)),
    (at(3), None, "5.0", 6, at(3)),
]


def test_newest_known_value_ignores_what_landed_later(spark):
    values = drop_values(made_drops(spark, ROWS))
    moments = [(7, at(1)), (7, at(2, 4)), (7, at(2, 5)), (7, at(4)), (7, at(5)), (7, at(6)), (8, at(3)), (9, at(9))]
    found = known_at(spark.createDataFrame(moments, "part int, ts timestamp_ntz"), {("value", "value_ts"): values})
    assert {(r.part, r.ts): (r.value, r.value_ts) for r in found.collect()} == {
        (7, at(1)): (None, None),
        (7, at(2, 4)): (4.0, at(1)),
        (7, at(2, 5)): (9.0, at(2)),
        (7, at(4)): (9.0, at(2)),
        (7, at(5)): (16.0, at(2)),
        (7, at(6)): (None, at(3)),
        (8, at(3)): (1.0, at(3)),
        (9, at(9)): (None, None),
    }


def test_removing_later_drops_does_not_change_the_features_of_a_moment(spark, sf001):
    rows = history_jobs.point_in_time_training(spark, sf001)
    moment = dt.datetime(2024, 11, 12)
    labels = rows.where(F.col("ts") == F.lit(moment)).select("part", "ts")
    drops = feature_jobs.drops_of(spark, sf001, "retention_drops").where(F.col("landed_at") <= F.lit(moment))
    alone = known_at(labels, {("mean_cust_retention", "retention_ts"): drop_values(drops)})
    assert alone.count() > 0
    assert rows_of(alone) == rows_of(rows.where(F.col("ts") == F.lit(moment)).select(alone.columns))


def test_versions_start_only_where_the_exact_mean_changes(spark):
    rows = [
        (at(1), 7, "1.0", 1, at(2)),
        (at(1), 7, "0.5", 2, at(3)),
        (at(1), 7, "1.5", 2, at(3)),  # mean 1 again
        (at(1), 7, None, 3, at(4)),
        (at(1), 7, None, 4, at(5)),  # still without a value
        (at(1), 7, "-1.0", 5, at(5)),  # the square is as before, the mean is not
        (at(1), 7, "1.0", 6, at(6)),
    ]
    versions = value_versions(drop_values(made_drops(spark, rows))).orderBy("version").collect()
    assert [(r.version, r.value, r.known_from, r.known_to) for r in versions] == [
        (1, 1.0, at(2), at(4)),
        (2, None, at(4), at(5)),
        (3, 1.0, at(5), at(6)),
        (4, 1.0, at(6), None),
    ]


def test_current_versions_equal_both_features(spark, sf001):
    current = history_jobs.feature_history(spark, sf001).where("known_to IS NULL")
    for job in (feature_jobs.feature_retention, feature_jobs.feature_cost_spread):
        feature = job(spark, sf001).where("part IS NOT NULL")
        name = feature.columns[-1]
        assert rows_of(current.where(F.col("feature") == name).select("part", "ts", "value")) == rows_of(feature)


def test_trailing_means_weigh_values_and_skip_gaps(spark):
    rows = [(at(1), 7, "1.0", 1, at(1)), (at(1, 3), 7, "2.0", 1, at(1)), (at(3), 7, "6.0", 1, at(3))]
    rows += [(at(9), 7, None, 2, at(9)), (at(9), 8, "5.0", 2, at(9))]
    found = trailing_means(made_drops(spark, rows), days=(3, 7))
    assert rows_of(found) == Counter(
        {
            (7, dt.date(2024, 11, 1), 2, 1.5, 2, 1.5): 1,
            (7, dt.date(2024, 11, 3), 3, 3.0, 3, 3.0): 1,
            (7, dt.date(2024, 11, 9), 0, None, 1, 6.0): 1,
            (8, dt.date(2024, 11, 9), 1, 5.0, 1, 5.0): 1,
        }
    )


def test_no_drops_give_no_rows(spark):
    empty = made_drops(spark, [])
    assert value_versions(drop_values(empty)).count() == 0
    assert trailing_means(empty).count() == 0
