"""Weekly cohorts against SQL, on the test tables and on a few rows with gaps."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from featureloom.operators.cohorts import weekly_cohorts
from featureloom.plans import history_jobs
from featureloom.schemas import DROP_SCHEMA
from tests.helpers import assert_same


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_cohorts_equal_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(history_jobs.retention_cohorts(spark, folder), history_jobs.RETENTION_COHORTS_SQL, folder)


def observed(part, day, value, drop_id=1):
    known = {"id": 1, "ts": datetime(2024, 11, day), "part": part, "value": value and Decimal(value), "drop_id": drop_id}
    return {"landed_at": datetime(2024, 12, drop_id), **known}


def test_weeks_without_anyone_and_corrected_rows(spark):
    # 4, 11, 18 and 25 November 2024 are Mondays.
    rows = [observed(1, 10, "2.0"), observed(1, 25, None), observed(2, 4, "9.0"), observed(2, 4, "4.0", 2), observed(3, 11, "1.0"), observed(None, 4, "8.0")]
    drops = spark.createDataFrame([tuple(row[field.name] for field in DROP_SCHEMA) for row in rows], DROP_SCHEMA)
    found = sorted(tuple(row) for row in weekly_cohorts(drops).collect())
    first, second = date(2024, 11, 4), date(2024, 11, 11)
    assert found == [
        (first, 0, 2, 2, 1.0, 3.0),
        (first, 1, 2, 0, 0.0, None),
        (first, 2, 2, 0, 0.0, None),
        (first, 3, 2, 1, 0.5, None),
        (second, 0, 1, 1, 1.0, 1.0),
        (second, 1, 1, 0, 0.0, None),
        (second, 2, 1, 0, 0.0, None),
    ]
    assert weekly_cohorts(drops.limit(0)).count() == 0
