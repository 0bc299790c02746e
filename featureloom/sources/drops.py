"""Raw drops: declared-schema reads, per-file validation, landing-area export, bronze append."""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.schemas import DROP_SCHEMA
from featureloom.sources.tables import _fs_path, clustered

log = logging.getLogger(__name__)

FOOTERS_AT_ONCE = 32

DROP_FOLDER_COL = "drop"
"""Partition column of the landing area: one ``drop=<drop_id>`` folder per drop."""


def read_drops(spark: SparkSession, path: str, schema: T.StructType = DROP_SCHEMA) -> DataFrame:
    """Reads drop rows with the declared schema (never an inferred one)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def list_parquet_files(spark: SparkSession, path: str) -> list[str]:
    """Data files below ``path`` (or ``path`` itself), skipping ``_`` and ``.`` entries.

    Only file names reach the driver, never rows.
    """
    fs, root = _fs_path(spark, path)
    status = fs.getFileStatus(root)
    if status.isFile():
        return [status.getPath().toString()]
    files = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        p = it.next().getPath()
        rel = p.toString()[len(status.getPath().toString()) :]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        files.append(p.toString())
    return sorted(files)


def _stored_as(spark_type: T.DataType) -> str:
    """A pattern for how a Parquet footer describes a column of a type, after ``optional`` or ``required``."""
    if isinstance(spark_type, T.LongType):
        return r"int64 {name}( \(INTEGER\(64,true\)\))?"
    if isinstance(spark_type, T.TimestampNTZType):
        return r"int64 {name} \(TIMESTAMP\((MILLIS|MICROS),false\)\)"
    if isinstance(spark_type, T.DecimalType):
        return rf".* {{name}} \(DECIMAL\({spark_type.precision},{spark_type.scale}\)\)"
    if isinstance(spark_type, T.DoubleType):
        return r"double {name}"
    if isinstance(spark_type, T.StringType):
        return r"binary {name} \((STRING|UTF8)\)"
    raise TypeError(f"no check for columns of type {spark_type.simpleString()}")


def _footer(spark: SparkSession, path: str) -> tuple[dict[str, str], int]:
    """A Parquet file's columns, as its footer describes them, and its row count; works on every file system of Spark."""
    hadoop = spark.sparkContext._jvm.org.apache.parquet.hadoop
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file = hadoop.util.HadoopInputFile.fromPath(place, spark.sparkContext._jsc.hadoopConfiguration())
    reader = hadoop.ParquetFileReader.open(file)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {field.getName(): field.toString() for field in fields}, reader.getRecordCount()
    finally:
        reader.close()


def _problems(found: dict[str, str], schema: T.StructType) -> str | None:
    """What differs between a file's columns and the schema; None if nothing does."""
    problems = []
    for field in schema.fields:
        described = found.get(field.name)
        if described is None:
            problems.append(f"missing {field.name}")
        elif not re.fullmatch("(optional|required) " + _stored_as(field.dataType).format(name=re.escape(field.name)), described):
            problems.append(f"{field.name} is {described}")
    return "; ".join(problems) or None


@dataclass
class DropScan:
    """Result of a validated scan: accepted rows, their count and the rejected files."""

    rows: DataFrame
    row_count: int
    rejected: DataFrame


def scan_validated(spark: SparkSession, path: str, schema: T.StructType = DROP_SCHEMA) -> DropScan:
    """Reads every file whose footer has the declared columns and types; rejects the others whole.

    Footers are read on the driver, like the file listing, several at a time.
    A file that cannot be read at all raises, so a failing store never looks
    like an empty folder. The accepted files are then read with the declared
    schema. The footers also give the row count; it and each rejected file
    are logged.
    """
    files = list_parquet_files(spark, path)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        footers = list(pool.map(lambda file: _footer(spark, file), files))
    verdicts = [(file, _problems(found, schema), n_rows) for file, (found, n_rows) in zip(files, footers, strict=True)]
    accepted = [file for file, problem, _ in verdicts if problem is None]
    rejected = spark.createDataFrame([v[:2] for v in verdicts if v[1] is not None], "path string, problem string")
    if accepted:
        rows = spark.read.schema(schema).parquet(*accepted).select(*schema.fieldNames())
    else:
        rows = spark.createDataFrame([], schema)
    row_count = sum(n_rows for _, problem, n_rows in verdicts if problem is None)
    log.info("%s: %d rows in %d files", path, row_count, len(accepted))
    for file, problem, _ in verdicts:
        if problem is not None:
            log.warning("rejected %s: %s", file, problem)
    return DropScan(rows=rows, row_count=row_count, rejected=rejected)


def export_drops(drops: DataFrame, landing_dir: str) -> None:
    """Writes each drop as its own ``drop=<drop_id>`` folder holding all six drop columns.

    Rewriting a drop replaces its folder (dynamic partition overwrite) and
    leaves the other drops' folders alone.
    """
    (
        clustered(drops.withColumn(DROP_FOLDER_COL, F.col("drop_id")), (DROP_FOLDER_COL,))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DROP_FOLDER_COL)
        .parquet(landing_dir)
    )


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType = DROP_SCHEMA) -> DataFrame:
    """Reads all drop folders of a landing area back as drop rows."""
    full = T.StructType(schema.fields + [T.StructField(DROP_FOLDER_COL, T.LongType())])
    return spark.read.schema(full).parquet(landing_dir).select(*schema.fieldNames())


def bronze_append(drops: DataFrame, bronze_dir: str) -> None:
    """Appends drops unchanged, partitioned by landing date; nothing is matched or removed."""
    (
        clustered(drops.withColumn("landed_ds", F.to_date("landed_at")), ("landed_ds",))
        .write.mode("append")
        .partitionBy("landed_ds")
        .parquet(bronze_dir)
    )


def read_bronze(spark: SparkSession, bronze_dir: str, schema: T.StructType = DROP_SCHEMA) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("landed_ds", T.DateType())])
    return spark.read.schema(full).parquet(bronze_dir).select(*schema.fieldNames())
