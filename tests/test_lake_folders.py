"""Reading several lake tables by their folders: skipped files, tables that cannot be read, times at the edge."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from featureloom.plans.lake_jobs import lake_features
from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.sources.lake_log import scan_lake_tables

FILE = pa.schema({"id": pa.int64(), "ts": pa.timestamp("us"), "value": pa.decimal128(21, 1)}.items())
DAYS = [dt.datetime(2024, 11, day) for day in (1, 2, 3)]


def made_table(root, configuration=None, skip_version=False):
    """A made-up lake table with one file per day, the first day's file removed again in the last version."""
    (root / "_delta_log").mkdir(parents=True)
    (root / "part=5").mkdir()
    commits = [
        [
            {"protocol": {"minReaderVersion": 3, "minWriterVersion": 7, "readerFeatures": ["timestampNtz"]}},
            {"metaData": {"schemaString": OBSERVATION_SCHEMA.json(), "partitionColumns": ["part"], "configuration": configuration or {}}},
        ]
    ]
    for day in DAYS:
        name = f"part=5/day {day.day}.parquet"
        row = {"id": [day.day], "ts": [day + dt.timedelta(hours=22, microseconds=999)], "value": [Decimal(2 * day.day)]}
        pq.write_table(pa.table(row, FILE), root / name)
        stats = {"numRecords": 1, "minValues": {"ts": f"{day:%Y-%m-%d}T22:00:00.000Z"}, "maxValues": {"ts": f"{day:%Y-%m-%d}T22:00:00.000Z"}}
        commits.append([{"add": {"path": name.replace(" ", "%20"), "partitionValues": {"part": "5"}, "stats": json.dumps(stats)}}])
    commits.append([{"remove": {"path": "part=5/day%201.parquet"}}])
    if skip_version:
        commits.insert(2, None)
    for version, actions in enumerate(commits):
        if actions:
            (root / "_delta_log" / f"{version:020}.json").write_text("\n".join(map(json.dumps, actions)))
    return str(root)


def test_many_tables_in_one_read(spark, tmp_path):
    good, other = made_table(tmp_path / "good"), made_table(tmp_path / "other one")
    mapped = made_table(tmp_path / "mapped", {"delta.columnMapping.mode": "name"})
    gap, absent = made_table(tmp_path / "gap", skip_version=True), str(tmp_path / "absent")
    folders = [good, other, mapped, gap, absent]

    scan = scan_lake_tables(spark, folders)
    assert {r.table_path for r in scan.unreadable.collect()} == {mapped, gap, absent}
    assert sorted((r.table_path, r.id, r.part) for r in scan.rows.collect()) == [(t, i, 5) for t in (good, other) for i in (2, 3)]
    assert len(scan.rows.inputFiles()) == 4
    assert {r.id for r in scan_lake_tables(spark, folders, version=1).rows.collect()} == {1}

    late = DAYS[1] + dt.timedelta(hours=22)  # within the last millisecond of the logged maximum
    window = scan_lake_tables(spark, folders, columns=["ts"], start=late, end=DAYS[2])
    assert len(window.rows.inputFiles()) == 2 and window.rows.count() == 2

    features = lake_features(spark, folders, end=DAYS[2]).collect()
    assert sorted((r.table_path, r.part, r.mean_cust_retention) for r in features) == [(good, 5, 16.0), (other, 5, 16.0)]
    assert lake_features(spark, [mapped, absent]).count() == 0
