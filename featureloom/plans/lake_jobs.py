"""Jobs over existing lake tables, read from their commit-log lines and data-file rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators.features import FEATURE_KEY, grouped_mean
from featureloom.plans.jobs_common import read_input
from featureloom.sources import lake_log

log = logging.getLogger(__name__)


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_log.parse_log(read_input(spark, source_dir, "delta_log"))


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "delta_files")


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per commit of each lake table."""
    return lake_log.history(_actions(spark, source_dir))


def log_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each lake table's log can be read safely."""
    return lake_log.integrity(_actions(spark, source_dir))


def table_live_files(spark: SparkSession, source_dir: str, version: int | None = None) -> DataFrame:
    """Live data files of each readable table as of ``version`` (default latest)."""
    return lake_log.live_files(_actions(spark, source_dir), version).drop("_min_ts", "_max_ts")


def table_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged statistics of every added file."""
    return lake_log.file_stats(_actions(spark, source_dir))


def scan_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of every readable lake table."""
    return lake_log.snapshot(_actions(spark, source_dir), _files(spark, source_dir))


def scan_delta_as_of(spark: SparkSession, source_dir: str, version: int = 5) -> DataFrame:
    """Rows of every readable lake table as of ``version``."""
    return lake_log.snapshot(_actions(spark, source_dir), _files(spark, source_dir), version)


def table_version_diff(spark: SparkSession, source_dir: str, a: int = 2, b: int = 6) -> DataFrame:
    """Rows added and removed between versions ``a`` and ``b``."""
    return lake_log.version_diff(_actions(spark, source_dir), _files(spark, source_dir), a, b)


def table_partition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and partition value: live files, rows, bytes and time range."""
    return lake_log.partition_summary(_actions(spark, source_dir))


def file_stats_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged statistics checked against stored rows."""
    return lake_log.stats_check(_actions(spark, source_dir), _files(spark, source_dir))


def lake_features(spark: SparkSession, folders: list[str], start=None, end=None) -> DataFrame:
    """Feature 1 of several lake tables, given only their folders: one row per table, ``part`` and ``ts``.

    Only rows with ``ts`` in ``[start, end)`` count (default: any time). Tables that cannot be read are logged and
    give no rows.
    """
    scan = lake_log.scan_lake_tables(spark, folders, columns=["part", "ts", "value"], start=start, end=end)
    for row in scan.unreadable.collect():
        log.warning("left out %s: missing versions %s, reader features %s", row.table_path, row.missing_versions, row.reader_features)
    means = grouped_mean(scan.rows.where("ts IS NOT NULL"), ("table_path", *FEATURE_KEY))
    return means.select("table_path", *FEATURE_KEY, (F.col("mean_value") * F.col("mean_value")).alias("mean_cust_retention"))


_ACTIONS = """
actions AS (
    SELECT table_path, CAST(regexp_extract(file_name, '(\\d{20})\\.json$', 1) AS BIGINT) AS version, line_no,
           json_extract(action, '$.add') AS a_add, json_extract(action, '$.remove') AS a_remove,
           json_extract(action, '$.commitInfo') AS a_ci, json_extract(action, '$.protocol') AS a_protocol,
           json_extract(action, '$.metaData') AS a_meta
    FROM delta_log
)"""

_READABLE = """
per_table AS (
    SELECT table_path, max(version) AS latest_version,
           bool_or(version = 0 AND a_protocol IS NOT NULL) AS p0, bool_or(version = 0 AND a_meta IS NOT NULL) AS m0,
           bool_or(json_extract(a_add, '$.deletionVector') IS NOT NULL
                   AND json_type(json_extract(a_add, '$.deletionVector')) <> 'NULL') AS dv,
           count(DISTINCT version) AS n_versions
    FROM actions GROUP BY table_path
),
features AS (
    SELECT table_path, list(DISTINCT f ORDER BY f) AS reader_features FROM (
        SELECT table_path, unnest(CAST(json_extract(a_protocol, '$.readerFeatures') AS VARCHAR[])) AS f
        FROM actions WHERE a_protocol IS NOT NULL)
    GROUP BY table_path
),
readable AS (
    SELECT p.table_path, p.latest_version FROM per_table p LEFT JOIN features f USING (table_path)
    WHERE p.n_versions = p.latest_version + 1 AND p.p0 AND p.m0 AND NOT p.dv
      AND coalesce(list_filter(f.reader_features, lambda x: x <> 'timestampNtz') = [], true)
)"""

_LIVE = """
file_actions AS (
    SELECT table_path, version, line_no,
           coalesce(json_extract_string(a_add, '$.path'), json_extract_string(a_remove, '$.path')) AS path,
           a_add
    FROM actions WHERE (a_add IS NOT NULL OR a_remove IS NOT NULL) {version_filter}
),
last AS (
    SELECT *, row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC, line_no DESC) AS rn
    FROM file_actions WHERE table_path IN (SELECT table_path FROM readable {min_version})
),
live AS (
    SELECT table_path, path, version AS added_version,
           TRY_CAST(json_extract_string(a_add, '$.partitionValues.part') AS BIGINT) AS part,
           CAST(json_extract(a_add, '$.size') AS BIGINT) AS size,
           CAST(json_extract(CAST(json_extract_string(a_add, '$.stats') AS JSON), '$.numRecords') AS BIGINT) AS num_records
    FROM last WHERE rn = 1 AND a_add IS NOT NULL
)"""

TABLE_LIVE_FILES_SQL = (
    "WITH " + _ACTIONS + "," + _READABLE + "," + _LIVE.format(version_filter="", min_version="") + " SELECT * FROM live"
)

SCAN_DELTA_SQL = (
    "WITH "
    + _ACTIONS
    + ","
    + _READABLE
    + ","
    + _LIVE.format(version_filter="", min_version="")
    + """
SELECT f.table_path, f.id, f.ts, l.part, f.value
FROM delta_files f JOIN live l ON f.table_path = l.table_path AND f.file_path = l.path
"""
)

SCAN_DELTA_AS_OF_SQL = (
    "WITH "
    + _ACTIONS
    + ","
    + _READABLE
    + ","
    + _LIVE.format(version_filter="AND version <= 5", min_version="WHERE latest_version >= 5")
    + """
SELECT f.table_path, f.id, f.ts, l.part, f.value
FROM delta_files f JOIN live l ON f.table_path = l.table_path AND f.file_path = l.path
"""
)

TABLE_HISTORY_SQL = (
    "WITH "
    + _ACTIONS
    + """
SELECT table_path, version,
       CAST(any_value(json_extract(a_ci, '$.timestamp')) FILTER (WHERE a_ci IS NOT NULL) AS BIGINT) AS commit_ms,
       make_timestamp(CAST(any_value(json_extract(a_ci, '$.timestamp')) FILTER (WHERE a_ci IS NOT NULL) AS BIGINT) * 1000) AS commit_time,
       any_value(json_extract_string(a_ci, '$.operation')) FILTER (WHERE a_ci IS NOT NULL) AS operation,
       CAST(any_value(json_extract(a_ci, '$.readVersion')) FILTER (WHERE a_ci IS NOT NULL) AS BIGINT) AS read_version,
       count(a_add) AS n_added, count(a_remove) AS n_removed
FROM actions GROUP BY table_path, version HAVING count(a_ci) > 0
"""
)
