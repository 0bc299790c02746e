"""Tables with one folder per value of a column that has very many values."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.sources import value_folders
from featureloom.sources.tables import create_table
from featureloom.sources.value_folders import read_value_folders


def _rows(spark, n):
    """Made-up observations: each part twice, one negative, some without a part."""
    part = F.when(F.col("id") % 10 != 0, F.floor(F.col("id") / 2) - 1)
    ts = F.lit("2024-10-01 00:00:00").cast("timestamp_ntz")
    return spark.range(n).select("id", ts.alias("ts"), part.alias("part"), (F.col("id") / 2).cast("decimal(21,1)").alias("value"))


def test_rows_come_back_from_one_plain_file_per_value(spark, tmp_dir):
    rows = _rows(spark, 400).unionByName(_rows(spark, 400))
    create_table(rows, f"{tmp_dir}/t", ("part",))
    back = read_value_folders(spark, f"{tmp_dir}/t", OBSERVATION_SCHEMA, "part")
    assert back.dtypes == [(f.name, f.dataType.simpleString()) for f in OBSERVATION_SCHEMA]
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    found = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{tmp_dir}/t").select(*OBSERVATION_SCHEMA.fieldNames())
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.collect()))
    folders = {f"part={r.part if r.part is not None else value_folders.NULL_FOLDER}" for r in rows.collect()}
    assert set(os.listdir(f"{tmp_dir}/t")) == folders
    # Checksum side files would show that Hadoop's local file system wrote the folders.
    assert all(len(os.listdir(f"{tmp_dir}/t/{f}")) == 1 for f in folders)


def test_existing_table_is_kept_and_empty_one_is_read(spark, tmp_dir):
    create_table(_rows(spark, 0), f"{tmp_dir}/t", ("part",))
    assert read_value_folders(spark, f"{tmp_dir}/t", OBSERVATION_SCHEMA, "part").count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        create_table(_rows(spark, 5), f"{tmp_dir}/t", ("part",))
    assert os.listdir(tmp_dir) == ["t"]
