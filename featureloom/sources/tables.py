"""Date-partitioned Parquet tables: create, append, and replace whole dates safely.

Every table the pipeline owns is a Parquet folder partitioned by
``ds = to_date(ts)`` (NULL ``ts`` lands in Spark's default NULL partition).
A change to some days rewrites only those days' folders:

1. the full new contents of the affected dates (surviving old rows plus new
   rows) are written to a new staging folder beside the table;
2. optional checks (audits) run on the staged rows; a failure stops here and
   leaves the table as it was;
3. the staged rows replace the affected dates by a dynamic partition
   overwrite, which leaves every other date's files untouched;
4. affected dates that ended up with no rows are cleared by a static
   partition overwrite with no rows.

Overwriting a path from a plan that reads the same path is never done
directly; staging cuts that dependency (and the lineage with it).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.sources.value_folders import write_value_folders

PARTITION_COL = "ds"


class SchemaMismatch(ValueError):
    """Incoming rows do not have the stored table's columns and types."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def count_files(spark: SparkSession, path: str) -> int:
    """The number of files anywhere below ``path``."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getFileCount()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder that this process created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_own_folder(spark: SparkSession, source: str, target: str) -> None:
    """Renames a folder this process wrote (staging) to a new table location that does not exist yet."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def with_date(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Adds the ``ds`` partition column, the calendar date of ``ts_col``."""
    return df.withColumn(PARTITION_COL, F.to_date(F.col(ts_col)))


def stored_schema(schema: T.StructType) -> T.StructType:
    """The on-disk schema: the declared columns plus the ``ds`` partition column."""
    return T.StructType(schema.fields + [T.StructField(PARTITION_COL, T.DateType())])


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    dates: Iterable[dt.date | None] | None = None,
    keep_date: bool = False,
) -> DataFrame:
    """Reads a date-partitioned table with its declared schema.

    ``dates`` restricts the scan to those partitions (pruned at planning
    time); ``None`` in ``dates`` selects the NULL-date partition.
    """
    df = spark.read.schema(stored_schema(schema)).parquet(path)
    if dates is not None:
        df = df.where(date_filter(dates))
    return df if keep_date else df.select(*schema.fieldNames())


def date_filter(dates: Iterable[dt.date | None]) -> F.Column:
    dates = list(dates)
    real = [d for d in dates if d is not None]
    cond = F.col(PARTITION_COL).isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        # isin never matches NULL, so the NULL partition is selected explicitly.
        cond = cond | F.col(PARTITION_COL).isNull()
    return cond


def check_schema(incoming: DataFrame, schema: T.StructType, what: str = "rows") -> None:
    """Raises :class:`SchemaMismatch` unless ``incoming`` has exactly these columns and types."""
    want = [(f.name, f.dataType) for f in schema.fields]
    got = [(f.name, f.dataType) for f in incoming.schema.fields]
    if got != want:
        raise SchemaMismatch(f"{what} have columns {got}, expected {want}")


CLUSTER_COLS = ("part", "ts")
"""Within each date's files rows are ordered by entity then time, so the Parquet
row-group statistics of ``part`` and ``ts`` are narrow and entity or time
predicates skip row groups when the table is read."""


WRITE_PARTITIONS = 1000
"""Partitions from which a write's shuffle starts, before small ones are merged and large ones split."""


def clustered(df: DataFrame, partition_cols: tuple[str, ...] = (PARTITION_COL,)) -> DataFrame:
    """Groups rows by partition value into evenly sized tasks, ordered by it, entity and time inside each.

    Without this, every task of the producing stage would write one small
    file for every date it holds (tasks times dates files). The rebalance
    shuffles rows by date; adaptive execution then splits a date that is
    too large for one task and merges small ones, so files come out near the
    by many tasks. A split partition gives each value in it one file per piece,
    so the shuffle starts from many small partitions and only a value that is
    large itself is split. The ordering inside tasks satisfies the file writer's
    grouping by date, so it replaces the writer's own sort.
    """
    partition_cols = tuple(c for c in partition_cols if c in df.columns)
    if not partition_cols:
        return df
    cols = [*partition_cols] + [c for c in CLUSTER_COLS if c in df.columns and c not in partition_cols]
    return df.hint("rebalance", WRITE_PARTITIONS, *partition_cols).sortWithinPartitions(*cols)


def _may_have_many_folders(df: DataFrame, partition_by: tuple[str, ...]) -> bool:
    whole_numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    return len(partition_by) == 1 and partition_by[0] in whole_numbers and len(df.columns) > 1


def _create_value_folders(spark: SparkSession, df: DataFrame, path: str, column: str) -> None:
    """Writes the folders beside ``path`` and renames them to it once they are complete."""
    if path_exists(spark, path):
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] Path {path} already exists.")
    staging = beside(path, "staging")
    fs, folder = _fs_path(spark, staging)
    fs.mkdirs(folder)
    try:
        write_value_folders(clustered(df, (column,)), fs.makeQualified(folder).toUri().getPath(), column)
        move_own_folder(spark, staging, path)
    finally:
        remove_own_folder(spark, staging)


def create_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (PARTITION_COL,)) -> None:
    """Creates a table from ``df``; fails without writing when ``path`` exists.

    A whole-number partition column can have a value for every entity. On a
    local or mounted disk its folders are written without Hadoop's file system.
    """
    spark = df.sparkSession
    if _may_have_many_folders(df, partition_by) and _fs_path(spark, path)[0].getUri().getScheme() == "file":
        _create_value_folders(spark, df, path, partition_by[0])
        return
    writer = clustered(df, tuple(partition_by)).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (PARTITION_COL,)) -> None:
    """Adds rows without matching anything."""
    writer = clustered(df, tuple(partition_by)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def distinct_dates(df: DataFrame) -> list[dt.date | None]:
    """The distinct ``ds`` values of ``df``; only these small values reach the driver."""
    return [r[0] for r in df.select(PARTITION_COL).distinct().collect()]


def _clear_dates(spark: SparkSession, path: str, schema: T.StructType, dates: list[dt.date]) -> None:
    """Removes the given date partitions through Spark's static partition overwrite.

    A transient external table over ``path`` lets Spark itself drop the
    partition folders; dropping the table afterwards keeps the data.
    """
    name = f"featureloom_clear_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, {PARTITION_COL} DATE) USING parquet "
        f"PARTITIONED BY ({PARTITION_COL}) LOCATION '{path}'"
    )
    try:
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COL} = DATE'{d.isoformat()}') "
                f"SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def stage_dates(
    spark: SparkSession,
    schema: T.StructType,
    new_contents: DataFrame,
    dates: Iterable[dt.date | None],
    staging: str,
    keep_date_list: bool = True,
) -> DataFrame:
    """Writes the new contents of the affected dates to ``staging``; returns the staged rows.

    With ``keep_date_list`` the affected dates are saved beside the rows, so
    a later process can redo the swap from the staging folder alone. Writing
    overwrites whatever a cut-off earlier attempt left in ``staging``.
    """
    stored = stored_schema(schema)
    clustered(new_contents.select(*stored.fieldNames())).write.mode("overwrite").partitionBy(PARTITION_COL).parquet(staging)
    if keep_date_list:
        spark.createDataFrame([(d,) for d in dates], "ds date").coalesce(1).write.mode("overwrite").parquet(
            f"{staging}/_dates"
        )
    return spark.read.schema(stored).parquet(staging)


def file_dates(df: DataFrame) -> set[dt.date | None]:
    """Partition dates of the files behind a scan, from the file listing alone (no job)."""
    found = set()
    for f in df.inputFiles():
        for part in f.split("/"):
            if part.startswith(PARTITION_COL + "="):
                value = part[len(PARTITION_COL) + 1 :]
                found.add(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
    return found


def staged_dates(spark: SparkSession, staging: str) -> list[dt.date | None]:
    return [r[0] for r in spark.read.schema("ds date").parquet(f"{staging}/_dates").collect()]


def swap_dates(spark: SparkSession, path: str, schema: T.StructType, staging: str, dates: Iterable[dt.date | None]) -> None:
    """Replaces the given dates of ``path`` by the staged rows; idempotent, so a cut-off swap can be redone.

    Dates with staged rows are replaced by a dynamic partition overwrite
    (other dates' files are untouched); dates without staged rows are
    cleared. A missing table is created.
    """
    stored = stored_schema(schema)
    staged = spark.read.schema(stored).parquet(staging)
    if not path_exists(spark, path):
        staged.write.mode("errorifexists").partitionBy(PARTITION_COL).parquet(path)
        return
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COL).parquet(path)
    kept = file_dates(staged)
    stored_names = {folder.rsplit("/", 1)[-1] for folder in child_folders(spark, path)}
    emptied = [d for d in dates if d is not None and d not in kept and f"{PARTITION_COL}={d}" in stored_names]
    if emptied:
        _clear_dates(spark, path, schema, emptied)


@dataclass(frozen=True)
class StagedDates:
    """The complete new contents of some dates of a table, written beside it and not yet part of it."""

    path: str
    schema: T.StructType
    folder: str
    dates: tuple[dt.date | None, ...]

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(stored_schema(self.schema)).parquet(self.folder).select(*self.schema.fieldNames())

    def apply(self, spark: SparkSession) -> None:
        """Puts the staged rows in the table's place for their dates; a missing table is created by a rename."""
        if path_exists(spark, self.path):
            swap_dates(spark, self.path, self.schema, self.folder, self.dates)
        else:
            move_own_folder(spark, self.folder, self.path)

    def discard(self, spark: SparkSession) -> None:
        remove_own_folder(spark, self.folder)


def beside(path: str, purpose: str) -> str:
    """A new folder name next to a table, on the same file system, so that it can be renamed to the table."""
    return f"{path.rstrip('/')}_{purpose}_{uuid.uuid4().hex}"


def prepare_dates(
    spark: SparkSession, path: str, schema: T.StructType, new_contents: DataFrame, dates: Iterable[dt.date | None]
) -> StagedDates:
    """Stages the complete new contents of the given dates of ``path``; the table itself stays as it is."""
    staged = StagedDates(path, schema, beside(path, "staging"), tuple(dict.fromkeys(dates)))
    stage_dates(spark, schema, new_contents, staged.dates, staged.folder, keep_date_list=False)
    return staged


def replace_dates(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    new_contents: DataFrame,
    dates: Iterable[dt.date | None],
    check: Callable[[DataFrame], None] | None = None,
) -> list[dt.date | None]:
    """Replaces exactly the given date partitions of ``path`` by ``new_contents``.

    ``new_contents`` holds the declared columns plus ``ds`` and must be the
    complete new contents of the affected dates. Creates the table when it
    does not exist. ``check`` runs on the staged rows before anything is
    replaced. Returns the affected dates.
    """
    dates = list(dict.fromkeys(dates))
    if check is None and not path_exists(spark, path):
        create_table(new_contents.select(*stored_schema(schema).fieldNames()), path)
        return dates
    staged = prepare_dates(spark, path, schema, new_contents, dates)
    try:
        if check is not None:
            check(staged.rows(spark))
        staged.apply(spark)
    finally:
        staged.discard(spark)
    return dates
