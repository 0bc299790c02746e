"""A stream of drops that arrive out of landing order leaves the table that an ingest in order leaves."""

import os

from pyspark.sql import functions as F
from featureloom.schemas import DROP_SCHEMA, OBSERVATION_SCHEMA
from featureloom.sources.drops import export_drops
from featureloom.sources.tables import count_files, create_table, read_table
from featureloom.streaming.ingest import DropBatchWriter, run_until_drained
from featureloom.streaming.jobs import stream_late_order


def _drops(spark, n_drops, n_rows):
    return spark.range(0, n_drops * n_rows, 1, 8).selectExpr(
        "id", "TIMESTAMP_NTZ'2024-11-01 00:00' AS ts", f"id div {n_drops} AS part", "CAST(id AS DECIMAL(21, 1)) AS value",
        f"id % {n_drops} AS drop_id", "TIMESTAMP_NTZ'2024-11-02 00:00' AS landed_at",
    ).select(*DROP_SCHEMA.fieldNames())


def test_small_drops_stay_in_one_file_when_many_are_exported(spark, tmp_dir):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        export_drops(_drops(spark, 60, 2000), f"{tmp_dir}/landing")
    finally:
        spark.conf.set(setting, before)
    assert count_files(spark, f"{tmp_dir}/landing") == 60


def test_partitioned_table_has_one_file_for_each_small_part(spark, tmp_dir):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        create_table(_drops(spark, 60, 2000).withColumn("part", F.col("drop_id")), f"{tmp_dir}/by_part", ("part",))
    finally:
        spark.conf.set(setting, before)
    assert len(spark.read.parquet(f"{tmp_dir}/by_part").inputFiles()) == 60


def test_long_backlog_is_drained_in_two_batches(spark, tmp_dir):
    export_drops(_drops(spark, 200, 3), f"{tmp_dir}/landing")
    writer = DropBatchWriter(f"{tmp_dir}/silver", f"{tmp_dir}/work")
    run_until_drained(spark, f"{tmp_dir}/landing", writer, f"{tmp_dir}/checkpoint")
    assert sorted(name for name in os.listdir(f"{tmp_dir}/checkpoint/commits") if name.isdigit()) == ["0", "1"]
    # Every drop holds all three keys once.
    assert read_table(spark, f"{tmp_dir}/silver", OBSERVATION_SCHEMA).count() == 3
