"""Shared pieces of the jobs: how a job finds its input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featureloom.schemas import DROP_SCHEMA
from featureloom.sources.drops import read_drops

RETENTION_DROPS = "retention_drops"
COST_DROPS = "cost_drops"

PROJECT_START = "2024-11-02"
PROJECT_END = "2024-12-01"


def table_path(source_dir: str, name: str) -> str:
    """Location of input table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def drops_of(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_drops(spark, table_path(source_dir, name), DROP_SCHEMA)
