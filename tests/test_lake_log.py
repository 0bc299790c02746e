import pytest

from featureloom.plans import lake_jobs as lj
from tests.helpers import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("table_live_files", lj.table_live_files, lj.TABLE_LIVE_FILES_SQL),
        ("scan_delta", lj.scan_delta, lj.SCAN_DELTA_SQL),
        ("scan_delta_as_of", lj.scan_delta_as_of, lj.SCAN_DELTA_AS_OF_SQL),
    ],
)
def test_matches_sql(spark, data_root, folder, name, job, sql):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_history_without_maps(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    got = lj.table_history(spark, table_dir).drop("operation_parameters", "operation_metrics")
    assert_same(got, lj.TABLE_HISTORY_SQL, table_dir)


def test_removed_files_are_not_read(spark, sf001):
    plain = duck_rows("SELECT count(*) FROM delta_files", sf001)
    live = lj.scan_delta(spark, sf001).count()
    assert live < list(plain)[0][0]


def test_latest_snapshot_equals_as_of_latest(spark, sf001):
    latest = {r.table_path: r.latest_version for r in lj.log_integrity(spark, sf001).collect()}
    v = max(latest.values())
    assert rows_of(lj.scan_delta_as_of(spark, sf001, v)) == rows_of(
        lj.scan_delta(spark, sf001).where(__import__("pyspark.sql.functions", fromlist=["col"]).col("table_path").isin(
            [t for t, lv in latest.items() if lv >= v]))
    )


def test_version_diff_matches_snapshots(spark, sf001):
    from collections import Counter

    a = rows_of(lj.scan_delta_as_of(spark, sf001, 2))
    b = rows_of(lj.scan_delta_as_of(spark, sf001, 6))
    want = Counter()
    for row, n in (b - a).items():
        want[("added",) + row + (n,)] += 1
    for row, n in (a - b).items():
        want[("removed",) + row + (n,)] += 1
    got = Counter(
        (r.change, r.table_path, r.id, r.ts, r.part, r.value, r.n) for r in lj.table_version_diff(spark, sf001, 2, 6).collect()
    )
    assert got == want


def test_file_stats_check_agrees_with_stats(spark, sf001):
    checks = lj.file_stats_check(spark, sf001).collect()
    stats = lj.table_file_stats(spark, sf001).count()
    assert len(checks) == stats
    assert any(r.ok for r in checks)


def test_file_stats_are_those_of_the_log(spark, sf001):
    import json
    from collections import Counter

    want = Counter()
    for table, file, action in duck_rows("SELECT table_path, file_name, action FROM delta_log", sf001).elements():
        add = json.loads(action).get("add")
        if add:
            s = json.loads(add["stats"])
            low, high, nulls = s["minValues"], s["maxValues"], s["nullCount"]
            numbers = (low.get("id"), high.get("id"), low.get("value"), high.get("value"), nulls["id"], nulls["ts"], nulls["value"])
            times = tuple(bounds["ts"].replace("T", " ").rstrip("Z") if "ts" in bounds else None for bounds in (low, high))
            want[(table, int(file[:20]), add["path"], s["numRecords"], *numbers, *times)] += 1
    got = Counter(
        (r.table_path, r.version, r.path, r.num_records, r.min_id, r.max_id, r.min_value, r.max_value, r.null_id, r.null_ts, r.null_value,
         *(None if t is None else str(t) for t in (r.min_ts, r.max_ts)))
        for r in lj.table_file_stats(spark, sf001).collect()
    )
    assert got == want
