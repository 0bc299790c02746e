"""Reading partitioned lake tables from their JSON commit logs, without a table connector.

The log of a table is a sequence of numbered commits (``<20-digit
version>.json``), one JSON action per line: ``protocol``, ``metaData``,
``add``, ``remove`` or ``commitInfo``. Here the log lines arrive as a table
``(table_path, file_name, line_no, action)`` and the data files' rows as
``(table_path, file_path, <columns>)``; everything is derived with Spark
from those two tables:

* the table history (one row per commit),
* an integrity check (contiguous versions from 0, a schema, supported
  reader features, no deletion vectors),
* the live files as of any version (a path is live when its last action is
  an ``add``) and so time travel,
* per-file statistics parsed from the ``add`` actions,
* current or past rows, read only from live files, typed by the logged
  schema.

Log actions are parsed once with a declared schema; the only values that
reach the driver are the tables' schema strings.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.functions import ts_in_range, ts_literal
from featureloom.operators.quality import multiset_diff
from featureloom.schemas import OBSERVATION_SCHEMA
from featureloom.session import checkpoint_root
from featureloom.sources.tables import _fs_path, path_exists

SUPPORTED_READER_FEATURES = ("timestampNtz",)

ACTION_SCHEMA = T.StructType(
    [
        T.StructField(
            "protocol",
            T.StructType(
                [
                    T.StructField("minReaderVersion", T.IntegerType()),
                    T.StructField("minWriterVersion", T.IntegerType()),
                    T.StructField("readerFeatures", T.ArrayType(T.StringType())),
                    T.StructField("writerFeatures", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "metaData",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("schemaString", T.StringType()),
                    T.StructField("partitionColumns", T.ArrayType(T.StringType())),
                    T.StructField("configuration", T.MapType(T.StringType(), T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "add",
            T.StructType(
                [
                    T.StructField("path", T.StringType()),
                    T.StructField("partitionValues", T.MapType(T.StringType(), T.StringType())),
                    T.StructField("size", T.LongType()),
                    T.StructField("modificationTime", T.LongType()),
                    T.StructField("dataChange", T.BooleanType()),
                    T.StructField("stats", T.StringType()),
                    T.StructField("deletionVector", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "remove",
            T.StructType(
                [
                    T.StructField("path", T.StringType()),
                    T.StructField("deletionTimestamp", T.LongType()),
                    T.StructField("dataChange", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "commitInfo",
            T.StructType(
                [
                    T.StructField("timestamp", T.LongType()),
                    T.StructField("operation", T.StringType()),
                    T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType())),
                    T.StructField("operationMetrics", T.MapType(T.StringType(), T.LongType())),
                    T.StructField("readVersion", T.LongType()),
                ]
            ),
        ),
    ]
)

_COLUMN_STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("numRecords", T.LongType()),
        T.StructField("minValues", _COLUMN_STATS),
        T.StructField("maxValues", _COLUMN_STATS),
        T.StructField(
            "nullCount",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("ts", T.LongType()),
                    T.StructField("value", T.LongType()),
                ]
            ),
        ),
    ]
)


def parse_log(log_lines: DataFrame) -> DataFrame:
    """``table_path, version, line_no, a``: each log line with its version and parsed action."""
    version = F.regexp_extract("file_name", r"(\d{20})\.json$", 1)
    return log_lines.select(
        "table_path",
        F.when(version != "", version.cast("bigint")).alias("version"),
        "line_no",
        F.from_json("action", ACTION_SCHEMA).alias("a"),
    ).where(F.col("version").isNotNull())


def zone_less(text: F.Column) -> F.Column:
    """Parses statistics timestamps written with a ``Z`` as wall-clock time, without a zone shift."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def millis_to_ntz(ms: F.Column) -> F.Column:
    """Milliseconds since 1970-01-01 as a zone-less timestamp (no session zone involved)."""
    days = F.floor(ms / F.lit(86_400_000))
    rest = (ms - days * F.lit(86_400_000)).cast("decimal(20,0)") / F.lit(1000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days=days.cast("int"), secs=rest.cast("decimal(18,6)"))


def history(actions: DataFrame) -> DataFrame:
    """One row per commit that has a ``commitInfo`` line, with its add and remove counts."""
    per_version = actions.groupBy("table_path", "version").agg(
        F.max_by(F.col("a.commitInfo"), F.when(F.col("a.commitInfo").isNotNull(), F.col("line_no"))).alias("c"),
        F.count(F.col("a.add")).alias("n_added"),
        F.count(F.col("a.remove")).alias("n_removed"),
    )
    return per_version.where(F.col("c").isNotNull()).select(
        "table_path",
        "version",
        F.col("c.timestamp").alias("commit_ms"),
        millis_to_ntz(F.col("c.timestamp")).alias("commit_time"),
        F.col("c.operation").alias("operation"),
        F.col("c.readVersion").alias("read_version"),
        F.col("c.operationParameters").alias("operation_parameters"),
        F.col("c.operationMetrics").alias("operation_metrics"),
        "n_added",
        "n_removed",
    )


def integrity(actions: DataFrame) -> DataFrame:
    """Per table: latest version, missing versions, reader features and whether it is readable.

    A table whose files name their columns otherwise than its schema (column mapping) is not: they would read as NULL.
    """
    mapping = F.col("a.metaData.configuration")["delta.columnMapping.mode"]
    per_table = actions.groupBy("table_path").agg(
        F.max("version").alias("latest_version"),
        F.collect_set("version").alias("_versions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("a.protocol.readerFeatures")))).alias("reader_features"),
        F.max(F.when((F.col("version") == 0) & F.col("a.protocol").isNotNull(), True)).alias("_v0_protocol"),
        F.max(F.when((F.col("version") == 0) & F.col("a.metaData").isNotNull(), True)).alias("_v0_meta"),
        F.max(F.when(F.col("a.add.deletionVector").isNotNull(), True)).alias("_dv"),
        F.max(F.when(F.coalesce(mapping, F.lit("none")) != "none", True)).alias("_mapped"),
    )
    missing = F.array_sort(F.array_except(F.sequence(F.lit(0).cast("bigint"), F.col("latest_version")), F.col("_versions")))
    supported = F.array(*[F.lit(f) for f in SUPPORTED_READER_FEATURES])
    readable = (
        (F.size(missing) == 0)
        & F.coalesce(F.col("_v0_protocol"), F.lit(False))
        & F.coalesce(F.col("_v0_meta"), F.lit(False))
        & (F.size(F.array_except(F.col("reader_features"), supported)) == 0)
        & F.col("_dv").isNull()
        & F.col("_mapped").isNull()
    )
    return per_table.select(
        "table_path", "latest_version", missing.alias("missing_versions"), "reader_features", readable.alias("readable")
    )


def readable_tables(actions: DataFrame, min_version: int | None = None) -> DataFrame:
    """``table_path, latest_version`` of readable tables (with ``latest_version >= min_version``)."""
    t = integrity(actions).where("readable")
    if min_version is not None:
        t = t.where(F.col("latest_version") >= F.lit(min_version))
    return t.select("table_path", "latest_version")


def live_adds(actions: DataFrame, version: int | None = None) -> DataFrame:
    """``table_path``, ``path`` and ``last`` (``version`` and ``add``) of the files live in each readable table.

    A path is live when its last ``add``/``remove`` action up to ``version`` (default: each table's latest)
    is an ``add``. One aggregate per ``(table_path, path)``; ``max_by`` keeps
    the whole last action without a window.
    """
    tables = readable_tables(actions, version)
    file_actions = actions.where(F.col("a.add").isNotNull() | F.col("a.remove").isNotNull()).select(
        "table_path",
        "version",
        "line_no",
        F.coalesce(F.col("a.add.path"), F.col("a.remove.path")).alias("path"),
        F.col("a.add").alias("add"),
    )
    if version is not None:
        file_actions = file_actions.where(F.col("version") <= F.lit(version))
    last = file_actions.join(tables, "table_path", "left_semi").groupBy("table_path", "path").agg(
        F.max_by(F.struct("version", "add"), F.struct("version", "line_no")).alias("last")
    )
    return last.where(F.col("last.add").isNotNull())


def live_files(actions: DataFrame, version: int | None = None) -> DataFrame:
    """Files live in each readable table as of ``version`` (default: each table's latest), with logged statistics."""
    live = live_adds(actions, version)
    stats = F.from_json(F.col("last.add.stats"), STATS_SCHEMA)
    return live.select(
        "table_path",
        "path",
        F.col("last.version").alias("added_version"),
        F.col("last.add.partitionValues")["part"].try_cast("bigint").alias("part"),
        F.col("last.add.size").alias("size"),
        stats["numRecords"].alias("num_records"),
        zone_less(stats["minValues"]["ts"]).alias("_min_ts"),
        zone_less(stats["maxValues"]["ts"]).alias("_max_ts"),
    )


def file_stats(actions: DataFrame) -> DataFrame:
    """One row per ``add`` line: row count and min, max and NULL count of id, ts and value."""
    adds = actions.where(F.col("a.add").isNotNull())
    s = F.from_json(F.col("a.add.stats"), STATS_SCHEMA)
    return adds.select(
        "table_path",
        "version",
        F.col("a.add.path").alias("path"),
        s["numRecords"].alias("num_records"),
        s["minValues"]["id"].alias("min_id"),
        s["maxValues"]["id"].alias("max_id"),
        zone_less(s["minValues"]["ts"]).alias("min_ts"),
        zone_less(s["maxValues"]["ts"]).alias("max_ts"),
        s["minValues"]["value"].alias("min_value"),
        s["maxValues"]["value"].alias("max_value"),
        s["nullCount"]["id"].alias("null_id"),
        s["nullCount"]["ts"].alias("null_ts"),
        s["nullCount"]["value"].alias("null_value"),
    )


def logged_schema(actions: DataFrame) -> T.StructType:
    """The current data schema of the readable tables, from their last ``metaData.schemaString``.

    Tables stacked in one frame must share a schema; differing schemas raise.
    """
    last = actions.where(F.col("a.metaData.schemaString").isNotNull()).groupBy("table_path").agg(
        F.max_by("a.metaData.schemaString", F.struct("version", "line_no")).alias("schema")
    )
    found = [r[0] for r in last.join(readable_tables(actions), "table_path", "left_semi").select("schema").distinct().collect()]
    schemas = {json.dumps(json.loads(x), sort_keys=True) for x in found}
    if len(schemas) != 1:
        raise ValueError(f"expected one logged schema, found {len(schemas)}")
    return T.StructType.fromJson(json.loads(found[0]))


def snapshot(actions: DataFrame, data_files: DataFrame, version: int | None = None) -> DataFrame:
    """Rows of the files live at ``version`` (default latest) in each readable table.

    Columns are ``table_path`` then the logged schema's columns in logged
    order and types; partition columns take the file's logged partition
    value. Rows of removed files are never read.
    """
    return rows_of_files(live_files(actions, version), data_files, logged_schema(actions))


def rows_of_files(files: DataFrame, data_files: DataFrame, schema: T.StructType) -> DataFrame:
    """``table_path`` and the logged columns of the rows stored in ``files``."""
    files = files.select("table_path", F.col("path").alias("file_path"), F.col("part").alias("_part"))
    rows = data_files.join(files, ["table_path", "file_path"], "inner")
    cols = []
    for f in schema.fields:
        src = F.col("_part") if f.name == "part" else F.col(f.name)
        cols.append(src.cast(f.dataType).alias(f.name))
    return rows.select("table_path", *cols)


def version_diff(actions: DataFrame, data_files: DataFrame, a: int, b: int) -> DataFrame:
    """Rows added and removed between snapshots ``a`` and ``b`` of each table (multiset difference).

    A file live at both versions adds the same rows to both sides, so only files live at one of them are read.
    """
    schema, file = logged_schema(actions), ["table_path", "path"]
    old = live_files(actions, a).join(readable_tables(actions, b), "table_path", "left_semi")
    new = live_files(actions, b)
    before = rows_of_files(old.join(new, file, "left_anti"), data_files, schema)
    after = rows_of_files(new.join(old, file, "left_anti"), data_files, schema)
    diff = multiset_diff(after, before, "added", "removed", "change")
    return diff.select("table_path", "change", *[c for c in after.columns if c != "table_path"], "n")


def partition_summary(actions: DataFrame) -> DataFrame:
    """Per table and partition value at the latest version: live files, rows, bytes and ``ts`` range."""
    return live_files(actions).groupBy("table_path", "part").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("num_records").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.min("_min_ts").alias("min_ts"),
        F.max("_max_ts").alias("max_ts"),
    )


def stats_check(actions: DataFrame, data_files: DataFrame) -> DataFrame:
    """Compares each ``add`` line's statistics with the rows stored in that file."""
    logged = file_stats(actions)
    actual = data_files.groupBy("table_path", "file_path").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.min("id").alias("a_min_id"),
        F.max("id").alias("a_max_id"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("a_null_id"),
        F.min("ts").alias("a_min_ts"),
        F.max("ts").alias("a_max_ts"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("a_null_ts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("a_null_value"),
    )
    j = logged.join(actual, (logged.table_path == actual.table_path) & (logged.path == actual.file_path), "left")
    file_rows = F.coalesce(F.col("file_rows"), F.lit(0).cast("bigint"))

    def same(a: str, b: str) -> F.Column:
        return F.col(a).eqNullSafe(F.col(b))

    def same_count(a: str, b: str) -> F.Column:
        return F.col(a).eqNullSafe(F.coalesce(F.col(b), F.lit(0).cast("bigint")))

    ok = (
        F.col("num_records").eqNullSafe(file_rows)
        & same("min_id", "a_min_id")
        & same("max_id", "a_max_id")
        & same_count("null_id", "a_null_id")
        & same("min_ts", "a_min_ts")
        & same("max_ts", "a_max_ts")
        & same_count("null_ts", "a_null_ts")
        & same_count("null_value", "a_null_value")
    )
    return j.select(
        logged.table_path, "version", "path", F.col("num_records").alias("stats_rows"), file_rows.alias("file_rows"), ok.alias("ok")
    )


class UnreadableTable(ValueError):
    """A lake table whose log is incomplete or asks for features that are not supported."""


@dataclass(frozen=True)
class LakeScan:
    """The rows of several lake tables, each with its ``table_path``, and the :func:`integrity` of those left out."""

    rows: DataFrame
    unreadable: DataFrame


# Spark and Hadoop write the scheme of one and the same file differently, so only the path counts.
_SCHEME = "^[^:/]+:(//[^/]*)?"


def _path_in_store(spark: SparkSession, path: str) -> tuple[str, str]:
    """A path in full, and without its scheme as ``_metadata.file_path`` shows it."""
    fs, found = _fs_path(spark, path)
    full = fs.makeQualified(found)
    return full.toString(), full.toUri().getRawPath()


def read_actions(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The parsed logs of the lake tables in ``folders``, kept as they are now while others may commit.

    ``table_path`` is the folder as given. A folder without a log gives no actions.
    """
    checkpoint_root(spark)
    names = [(_path_in_store(spark, folder)[1], folder) for folder in folders]
    logs = [f"{folder.rstrip('/')}/_delta_log" for folder in folders]
    logs = [f"{log}/*.json" for log in logs if path_exists(spark, log)]
    if not logs:
        return parse_log(spark.createDataFrame([], "table_path string, file_name string, line_no long, action string"))
    place = F.regexp_replace(F.regexp_replace("_metadata.file_path", _SCHEME, ""), "/_delta_log/[^/]*$", "")
    lines = spark.read.text(logs).select(
        place.alias("_folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("action"),
    )
    named = lines.join(spark.createDataFrame(names, "_folder string, table_path string"), "_folder")
    return parse_log(named).checkpoint()


def scan_lake_tables(
    spark: SparkSession, folders: list[str], version: int | None = None, columns: list[str] | None = None, start=None, end=None
) -> LakeScan:
    """Reads many lake tables at once, as of ``version`` (default: the latest), given only their folders.

    Schema, partition columns, live files and partition values come from the JSON commits in ``_delta_log``; data
    files removed by then are not read. All tables with the same layout are read in one scan. ``columns`` limits the
    columns, which the tables must then share; by default all columns of the schema that they must share.

    With ``start`` or ``end``, only rows with ``ts`` in ``[start, end)`` are returned, and files whose logged minimum
    and maximum lie outside are not opened (maxima may be cut to milliseconds). Tables with an incomplete log (also
    one replaced by a checkpoint file), without the version or with unsupported features are left out and listed.
    """
    actions = read_actions(spark, folders)
    checked = spark.createDataFrame([(folder,) for folder in folders], "table_path string").join(integrity(actions), "table_path", "left")
    known = F.coalesce("readable", F.lit(False))
    if version is not None:
        known &= F.col("latest_version") >= version
        actions = actions.where(F.col("version") <= version)
    unreadable = checked.where(~known)

    live = live_adds(actions)
    stats = F.from_json("last.add.stats", STATS_SCHEMA)
    if start is not None:
        latest = zone_less(stats["maxValues"]["ts"]) + F.expr("INTERVAL 1 MILLISECOND")
        live = live.where(F.coalesce(latest >= ts_literal(start), F.lit(True)))
    if end is not None:
        live = live.where(F.coalesce(zone_less(stats["minValues"]["ts"]) < ts_literal(end), F.lit(True)))
    metadata = actions.where(F.col("a.metaData").isNotNull()).groupBy("table_path")
    metadata = metadata.agg(F.max_by("a.metaData", F.struct("version", "line_no")).alias("m"))
    metadata = metadata.join(checked.where(known), "table_path", "left_semi")

    layouts: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for row in metadata.select("table_path", "m.schemaString", "m.partitionColumns").collect():
        layout = json.dumps(json.loads(row.schemaString), sort_keys=True), tuple(row.partitionColumns or ())
        layouts.setdefault(layout, []).append(row.table_path)
    # Spark lists the files of any scan on the driver; this is the same list.
    files: dict[str, list[tuple[str, str, str, dict]]] = {}
    roots: dict[str, str] = {}
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for row in live.select("table_path", "path", "last.add.partitionValues").collect():
        if row.table_path not in roots:
            roots[row.table_path] = _path_in_store(spark, row.table_path)[0]
        full = f"{roots[row.table_path]}/{unquote(row.path)}"
        shown = new_path(full).toUri().getRawPath()
        files.setdefault(row.table_path, []).append((full, shown, row.table_path, row.partitionValues))

    scans = []
    for (schema, keys), tables in sorted(layouts.items()):
        schema = T.StructType.fromJson(json.loads(schema))
        held = [file for table in tables for file in files.get(table, ())]
        fields = schema.fields if columns is None else [schema[name] for name in columns]
        if not held:
            scans.append(spark.createDataFrame([], T.StructType([T.StructField("table_path", T.StringType()), *fields])))
            continue
        stored = T.StructType([field for field in schema.fields if field.name not in keys])
        rows = spark.read.schema(stored).parquet(*[full for full, *_ in held])
        rows = rows.withColumn("_file", F.regexp_replace("_metadata.file_path", _SCHEME, ""))
        named = spark.createDataFrame([file[1:] for file in held], "_file string, table_path string, _values map<string,string>")
        typed = [F.col("_values")[f.name].cast(f.dataType).alias(f.name) if f.name in keys else F.col(f.name) for f in fields]
        scans.append(rows.join(named, "_file").select("table_path", *typed))
    if not scans:
        fields = T.StructType([f for f in OBSERVATION_SCHEMA.fields if columns is None or f.name in columns])
        scans.append(spark.createDataFrame([], fields).select(F.lit("").alias("table_path"), "*"))
    if len({scan.schema.simpleString() for scan in scans}) > 1:
        raise ValueError(f"the tables differ in their columns: {[scan.columns for scan in scans]}")
    rows = reduce(DataFrame.unionByName, scans)
    return LakeScan(rows if start is None and end is None else rows.where(ts_in_range("ts", start, end)), unreadable)


def read_lake_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of the lake table in folder ``path``, as of ``version`` (default: the latest).

    See :func:`scan_lake_tables`; a table that it would leave out raises :class:`UnreadableTable`.
    """
    scan = scan_lake_tables(spark, [path], version)
    if not scan.unreadable.isEmpty():
        raise UnreadableTable(f"cannot read {path} from its log")
    return scan.rows.drop("table_path")
