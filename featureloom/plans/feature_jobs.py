"""Jobs over the two features and the training table.

Each job takes ``(spark, source_dir)`` plus keyword parameters, reads its
input tables by name from ``source_dir`` and returns a lazy DataFrame.
Silver tables are derived from the drops with the same rule the ingest
uses (per non-NULL ``(ts, part)``, the rows of the last drop holding it;
every NULL-key row), so these jobs need no stored state. The two features
are computed straight from the drops: per key and drop the value totals are
aggregated map-side, then the last drop's totals are kept per key, which
gives the features of that silver without building its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureloom.operators import features as feat
from featureloom.operators.quality import grain_violations, multiset_diff, negative_part_rows
from featureloom.plans.jobs_common import COST_DROPS, RETENTION_DROPS, drops_of, read_input
from featureloom.plans.silver import silver_view
from featureloom.plans.store import FeatureStore
from featureloom.schemas import GOLD_SCHEMA, TRAINING_SCHEMA
from featureloom.session import work_dir

RUN_START = "2024-11-02 00:00:00"
RUN_END = "2024-11-30 23:59:59.999999"
KEY_PARTITIONS = 1000
DEFAULT_SWEEP = ((5.0, 1.0, 5.0), (5.0, 10000.0, 2500.0))


def silver_1(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_view(drops_of(spark, source_dir, RETENTION_DROPS))


def silver_2(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_view(drops_of(spark, source_dir, COST_DROPS))


def retention_rows(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feature 1 over ``[start, end)`` (default all time), negative parts kept; nothing is written."""
    return feat.retention_of_drops(drops_of(spark, source_dir, RETENTION_DROPS), start, end)


def spread_rows(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feature 2 over ``[start, end)`` (default all time), for ``part < 4``; nothing is written."""
    return feat.cost_spread_of_drops(drops_of(spark, source_dir, COST_DROPS), start, end)


def feature_retention(
    spark: SparkSession, source_dir: str, start=None, end=None, store: FeatureStore | None = None, env: str = "dev"
) -> DataFrame:
    """Writes feature 1 over ``[start, end)`` (default all time) to its feature table and returns the range's rows.

    ``store`` is a new one unless given. Only the range is replaced. Rows with a negative part are reported and kept.
    """
    store = store or FeatureStore(work_dir(spark, "store"))
    return store.write_range(spark, env, "mean_cust_retention", retention_rows(spark, source_dir, start, end), start, end)


def feature_cost_spread(
    spark: SparkSession, source_dir: str, start=None, end=None, store: FeatureStore | None = None, env: str = "dev"
) -> DataFrame:
    """Writes feature 2 over ``[start, end)``, for ``part < 4``, as :func:`feature_retention` does feature 1."""
    store = store or FeatureStore(work_dir(spark, "store"))
    return store.write_range(spark, env, "cust_cost_spread", spread_rows(spark, source_dir, start, end), start, end)


def training_set(
    spark: SparkSession,
    source_dir: str,
    start=RUN_START,
    end=RUN_END,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
    keep_features: bool = False,
) -> DataFrame:
    """The labelled training table for ``start <= ts <= end``: ``(part INT, ts, prediction)``."""
    return feat.training_rows(
        retention_rows(spark, source_dir),
        spread_rows(spark, source_dir),
        start,
        end,
        multiplier,
        min_cost,
        max_retention,
        keep_features,
    )


def latest_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving table, as written: for each entity the newest known value of each feature and its time."""

    def newest(rows: DataFrame, name: str, ts_name: str) -> DataFrame:
        known = rows.where(F.col("part").isNotNull() & F.col(name).isNotNull())
        return known.groupBy("part").agg(F.max_by(name, "ts").alias(name), F.max("ts").alias(ts_name))

    retention = newest(retention_rows(spark, source_dir), "mean_cust_retention", "retention_ts")
    spread = newest(spread_rows(spark, source_dir), "cust_cost_spread", "spread_ts")
    target = work_dir(spark, "serving")
    rows = retention.join(spread, "part", "full")
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def grouped_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean value per ``(part, ts)`` over all raw retention drop rows, no upsert applied."""
    return feat.grouped_mean(drops_of(spark, source_dir, RETENTION_DROPS))


def threshold_label(
    spark: SparkSession,
    source_dir: str,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Recomputes the label of the published gold rows with the given thresholds."""
    gold = read_input(spark, source_dir, "gold_training", GOLD_SCHEMA)
    return feat.labelled(gold, multiplier, min_cost, max_retention).select(*GOLD_SCHEMA.fieldNames())


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold rows shaped to the training model's declared columns and types."""
    return feat.conform(read_input(spark, source_dir, "gold_training", GOLD_SCHEMA), TRAINING_SCHEMA)


def join_coverage(spark: SparkSession, source_dir: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Feature keys inside the window that the training join drops."""
    return feat.join_coverage(
        retention_rows(spark, source_dir), spread_rows(spark, source_dir), start, end
    )


def threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    start=RUN_START,
    end=RUN_END,
    settings: Sequence[tuple[float, float, float]] = DEFAULT_SWEEP,
) -> DataFrame:
    """Training rows, true labels and NULL-feature rows per threshold setting."""
    rows = training_set(spark, source_dir, start, end, keep_features=True)
    return feat.threshold_sweep(rows, settings)


def audit_violations(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Rows of either feature over ``[start, end)`` with a negative ``part``; empty means the audit passes."""
    r = negative_part_rows(retention_rows(spark, source_dir, start, end), "mean_cust_retention", "mean_cust_retention")
    s = negative_part_rows(spread_rows(spark, source_dir, start, end), "cust_cost_spread", "cust_cost_spread")
    return r.unionByName(s)


def grain_check(spark: SparkSession, source_dir: str, table: str = "gold_training", grain=("part", "ts")) -> DataFrame:
    """Grain values of a table held by more than one row."""
    return grain_violations(read_input(spark, source_dir, table), list(grain))


def observation_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(id, ts)`` keys stored more than once in silver 1, with distinct values and parts among them.

    Distinct counts treat NULL as a value. The rows are dealt out by key once,
    into many partitions; the first row of each value and of each part is then
    marked by sorting, which needs little memory however many rows a key has.
    """
    silver = silver_1(spark, source_dir).repartition(KEY_PARTITIONS, "id", "ts")

    def first_of(column: str) -> F.Column:
        window = Window.partitionBy("id", "ts", column).orderBy(column)
        return (F.row_number().over(window) == 1).cast("long")

    return (
        silver.select("id", "ts", "part", first_of("value").alias("_value"))
        .select("id", "ts", "_value", first_of("part").alias("_part"))
        .groupBy("id", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("_value").alias("n_values"),
            F.sum("_part").alias("n_parts"),
        )
        .where("n_rows > 1")
    )


def expected_rows_diff(
    spark: SparkSession,
    source_dir: str,
    start=RUN_START,
    end=RUN_END,
    multiplier: float = feat.DEFAULT_MULTIPLIER,
    min_cost: float = feat.DEFAULT_MIN_COST,
    max_retention: float = feat.DEFAULT_MAX_RETENTION,
) -> DataFrame:
    """Multiset difference of fresh training rows (with features) and gold rows in the same window."""
    from featureloom.functions import ts_between

    actual = training_set(spark, source_dir, start, end, multiplier, min_cost, max_retention, keep_features=True)
    expected = read_input(spark, source_dir, "gold_training", GOLD_SCHEMA).where(ts_between("ts", start, end))
    return multiset_diff(actual, expected.select(*actual.columns), "actual_only", "expected_only")
