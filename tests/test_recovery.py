"""Runs that stop, fail an audit or meet bad files leave the tables right; small rows invented for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureloom.operators.quality import AuditFailed
from featureloom.plans import pipeline, silver
from featureloom.plans.store import FeatureStore
from featureloom.schemas import DROP_SCHEMA, OBSERVATION_SCHEMA
from featureloom.sources.drops import export_drops, scan_validated
from featureloom.sources.lake_log import UnreadableTable, read_lake_table
from featureloom.sources.tables import read_table
from featureloom.streaming.ingest import DropBatchWriter, run_until_drained
from tests.test_upsert_stream import DROPS, _obs, _row, _sequential

DAY = dt.datetime(2024, 11, 5)
LANDED = dt.datetime(2024, 11, 7)


def test_new_checkpoint_takes_new_files_and_repeats_no_old_ones(spark, tmp_dir):
    writer = DropBatchWriter(f"{tmp_dir}/silver", f"{tmp_dir}/work")
    for run, ids in enumerate([(30, -1), (10, 20)]):
        export_drops(spark.createDataFrame([r for r in DROPS if r[4] in ids], DROP_SCHEMA), f"{tmp_dir}/landing")
        run_until_drained(spark, f"{tmp_dir}/landing", writer, f"{tmp_dir}/checkpoint_{run}", 2)
    assert _obs(read_table(spark, f"{tmp_dir}/silver", OBSERVATION_SCHEMA)) == _sequential(DROPS)


@pytest.mark.parametrize("stop_before", ["swap_dates", "record"])
def test_stopped_ingest_is_completed_once(spark, tmp_dir, monkeypatch, stop_before):
    table, log = f"{tmp_dir}/silver", f"{tmp_dir}/applied"
    early = spark.createDataFrame([r for r in DROPS if r[4] in (30, -1)], DROP_SCHEMA)
    everything = spark.createDataFrame(DROPS, DROP_SCHEMA)
    silver.ingest_drops(spark, early, table, applied_log=log)
    swap = silver.swap_dates

    def stop(*args):
        if stop_before == "record":
            swap(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(silver, "swap_dates", stop)
        with pytest.raises(KeyboardInterrupt):
            silver.ingest_drops(spark, everything, table, applied_log=log)
    for _ in range(2):
        silver.ingest_drops(spark, everything, table, applied_log=log)
        assert _obs(silver.read_silver(spark, table)) == _sequential(DROPS)


def test_failed_audit_of_one_feature_leaves_both(spark, tmp_dir):
    store = FeatureStore(f"{tmp_dir}/store")

    def build(drop_id, value, part):
        rows = spark.createDataFrame([_row(drop_id, DAY, 1, value, drop_id, LANDED)], DROP_SCHEMA)
        spread = spark.createDataFrame([_row(drop_id, DAY, part, value, drop_id, LANDED)], DROP_SCHEMA)
        pipeline.build_features(spark, store, rows, spread)

    def stored():
        models = [store.read_model(spark, "dev", m).collect() for m in ("mean_cust_retention", "cust_cost_spread", "train")]
        return [*models, store.finished(spark, "dev").count()]

    build(1, "1.0", 1)
    before = stored()
    assert [len(m) for m in before[:3]] == [1, 1, 1]
    with pytest.raises(AuditFailed):
        build(2, "9.0", -1)
    assert stored() == before


def test_files_of_another_schema_are_rejected_whole(spark, tmp_dir):
    good = spark.createDataFrame(DROPS, DROP_SCHEMA)
    good.write.parquet(f"{tmp_dir}/in/good")
    bad = {
        "missing": good.drop("value"),
        "double": good.withColumn("value", F.col("value").cast("double")),
        "zoned": good.withColumn("ts", F.col("ts").cast("timestamp")),
    }
    for name, rows in bad.items():
        rows.coalesce(1).write.parquet(f"{tmp_dir}/in/{name}")
    scan = scan_validated(spark, f"{tmp_dir}/in")
    assert scan.row_count == scan.rows.count() == len(DROPS)
    assert {r.path.split("/")[-2] for r in scan.rejected.collect()} == set(bad)

    # The same files through a file system that only Spark can open.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.drops.link./landed", f"file://{tmp_dir}/in")
    assert scan_validated(spark, "viewfs://drops/landed").rows.count() == len(DROPS)
    with open(f"{tmp_dir}/in/good/torn.parquet", "wb") as file:
        file.write(b"PAR1 not a whole file")
    with pytest.raises(Exception, match="(?i)parquet"):
        scan_validated(spark, f"{tmp_dir}/in")


def test_run_builds_all_missing_hours_once(spark, tmp_dir):
    store = FeatureStore(f"{tmp_dir}/store")
    drops = [_row(i, DAY + dt.timedelta(hours=30 * i), 1, "0.5", i, LANDED) for i in range(3)]
    rows = spark.createDataFrame(drops, DROP_SCHEMA)
    pipeline.ingest(spark, store, "dev", rows, rows)
    store.record_finished(spark, "dev", pipeline.RETENTION, [(DAY, DAY + dt.timedelta(hours=3))])
    pipeline.backfill(spark, store, "dev", pipeline.SPREAD, DAY, DAY + dt.timedelta(days=1))
    built = pipeline.run_models(spark, store, "dev", DAY, DAY + dt.timedelta(days=4))
    assert len(built[pipeline.TRAIN]) == 4
    assert store.read_model(spark, "dev", pipeline.RETENTION).count() == 2
    assert store.read_model(spark, "dev", pipeline.SPREAD).count() == 3
    assert store.read_model(spark, "dev", pipeline.TRAIN).count() == 3
    again = pipeline.run_models(spark, store, "dev", DAY, DAY + dt.timedelta(days=4))
    assert not any(again.values())
    assert pipeline.backfill(spark, store, "dev", pipeline.TRAIN, DAY, DAY + dt.timedelta(days=5)) == 1


def test_lake_table_is_read_from_its_folder(spark, tmp_dir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    root = f"{tmp_dir}/table"
    os.makedirs(f"{root}/_delta_log")
    schema = spark.range(0).selectExpr("id", "'' AS name", "1L AS region").schema
    actions = [[{"protocol": {"minReaderVersion": 1}}, {"metaData": {"schemaString": schema.json(), "partitionColumns": ["region"]}}]]
    # The folder of the second file names another region: the log's value counts.
    for i, (name, region) in enumerate([("region=1/a b.parquet", "1"), ("region=7/b.parquet", "2"), ("c.parquet", None)]):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        pq.write_table(pa.table({"id": [i, i + 10], "name": ["x", None]}), f"{root}/{name}")
        actions[0].append({"add": {"path": name.replace(" ", "%20"), "partitionValues": {"region": region}}})
    actions.append([{"remove": {"path": "region=1/a%20b.parquet"}}])
    for version, lines in enumerate(actions):
        with open(f"{root}/_delta_log/{version:020d}.json", "w") as f:
            f.write("\n".join(json.dumps(line) for line in lines))
    now = Counter([(1, "x", 2), (11, None, 2), (2, "x", None), (12, None, None)])
    assert Counter(map(tuple, read_lake_table(spark, root).collect())) == now
    assert Counter(map(tuple, read_lake_table(spark, root, 0).collect())) == now + Counter([(0, "x", 1), (10, None, 1)])
    with pytest.raises(UnreadableTable):
        read_lake_table(spark, root, 5)
