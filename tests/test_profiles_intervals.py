import pytest

from featureloom.operators.profiling import slice_by_position
from featureloom.plans import interval_jobs as ij
from featureloom.plans import profile_jobs as pj
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("drop_counts", pj.drop_counts, pj.DROP_COUNTS_SQL),
    ("touched_dates", pj.touched_dates, pj.TOUCHED_DATES_SQL),
    ("late_rows_report", pj.late_rows_report, pj.LATE_ROWS_REPORT_SQL),
    ("hot_key_report", pj.hot_key_report, pj.HOT_KEY_REPORT_SQL),
    ("slice_rows", pj.slice_rows, pj.SLICE_ROWS_SQL),
    ("missing_intervals", ij.missing_intervals, ij.MISSING_INTERVALS_SQL),
    ("bounded_run", ij.bounded_run, ij.BOUNDED_RUN_SQL),
    ("backfill_batches", ij.backfill_batches, ij.BACKFILL_BATCHES_SQL),
    ("stale_intervals", ij.stale_intervals, ij.STALE_INTERVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


@pytest.mark.parametrize("offset,length", [(0, 2), (1, 4), (3, 1), (4, 9), (20, 5), (2, 0)])
def test_slice_sorts_by_all_columns_with_nulls_first(spark, offset, length):
    rows = [(2, 1), (None, 5), (1, 4), (2, None), (None, None), (1, 4), (7, 0), (2, 1)]
    expected = sorted(rows, key=lambda row: [(value is not None, value or 0) for value in row])[offset : offset + length]
    got = slice_by_position(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], offset, length)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_keys_within_five_percent(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    exact = duck_rows(
        """SELECT drop_id, count(*),
                  count(DISTINCT (ts, part)) FILTER (WHERE ts IS NOT NULL AND part IS NOT NULL),
                  count(DISTINCT part)
           FROM retention_drops GROUP BY drop_id""",
        table_dir,
    )
    exact = {r[0]: r[1:] for r in exact}
    got = {r[0]: r[1:] for r in rows_of(pj.approx_keys_per_drop(spark, table_dir))}
    assert set(got) == set(exact)
    for drop, (n, keys, parts) in exact.items():
        gn, gkeys, gparts = got[drop]
        assert gn == n
        assert abs(gkeys - keys) <= 0.05 * keys
        assert abs(gparts - parts) <= 0.05 * parts


def test_value_quantiles_are_close_stored_values(spark, sf001):
    import duckdb

    res = {r[0]: r[1:] for r in pj.approx_value_quantiles(spark, sf001).collect()}
    from featureloom.plans.feature_jobs import silver_1

    silver = silver_1(spark, sf001).where("value IS NOT NULL").toPandas()
    for part, group in silver.groupby("part", dropna=False):
        key = None if part != part else part
        n, *qs = res[key]
        values = sorted(float(v) for v in group["value"])
        assert n == len(values)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            smallest = next(x for x in values if sum(1 for y in values if y <= x) / len(values) >= q)
            assert abs(share - q) <= 0.01 or v == smallest
    assert duckdb is not None
