"""Data-quality checks: audits, grain checks and multiset table diffs.

Each check is a query that selects offending rows; an empty result passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AuditFailed(RuntimeError):
    """An audit selected at least one row; the step it guards must not publish."""


def negative_part_rows(df: DataFrame, model: str, value_col: str) -> DataFrame:
    """Rows of a model's output whose ``part`` is below 0 (0 and NULL pass)."""
    return df.where(F.col("part") < 0).select(
        F.lit(model).alias("model"), "part", "ts", F.col(value_col).cast("double").alias("value")
    )


def assert_no_rows(violations: DataFrame, what: str) -> None:
    """Raises :class:`AuditFailed` when ``violations`` holds any row (reads at most one)."""
    if not violations.isEmpty():
        raise AuditFailed(f"audit {what} failed: {violations.limit(5).collect()}")


def grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Grain values held by more than one row: ``n_rows`` and distinct full rows ``n_distinct``.

    NULLs group together and distinct rows treat NULL as equal. Counting
    distinct full rows is a second aggregate on ``grain + all columns``,
    map-side combined, so a hot grain value never gathers its rows in one task.
    """
    missing = [c for c in grain if c not in df.columns]
    if missing:
        raise ValueError(f"grain columns missing from the table: {missing}")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy(*grain)
        .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where("n_rows > 1")
    )


def multiset_diff(
    left: DataFrame, right: DataFrame, left_label: str, right_label: str, label_col: str = "side"
) -> DataFrame:
    """Rows whose count differs between two frames with the same columns.

    For each distinct row (NULL equal to NULL), ``d`` = count in ``left`` -
    count in ``right``; rows with ``d > 0`` are labelled ``left_label`` with
    ``n = d``, rows with ``d < 0`` ``right_label`` with ``n = -d``. One
    aggregate over the union, so no join on nullable columns is needed.
    """
    cols = left.columns
    both = left.select(*cols, F.lit(1).alias("_d")).unionByName(right.select(*cols, F.lit(-1).alias("_d")))
    counted = both.groupBy(*cols).agg(F.sum("_d").alias("_d")).where("_d <> 0")
    return counted.select(
        F.when(F.col("_d") > 0, left_label).otherwise(right_label).alias(label_col),
        *cols,
        F.abs("_d").cast("long").alias("n"),
    )


def keyed_diff(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str], tolerances: dict[str, float | None]
) -> DataFrame:
    """Keys on which two tables disagree, with the values of both sides.

    ``tolerances`` names the compared columns. Values agree when they are equal, NULL with NULL and NaN with NaN; a
    number also counts as agreeing if it is at most its tolerance times the expected value away. Returns the keys
    (NULL being a key like any other), ``status`` and, for each column ``c``, ``actual_c`` and ``expected_c``. The
    status is ``repeated`` where ``actual`` has several rows of a key (its values are then NULL), else ``missing``
    where only ``expected`` has it, ``extra`` where only ``actual`` has it, else ``differs``. ``expected`` has one row
    for each key.
    """
    one = actual.groupBy(*keys).agg(F.count("*").alias("_rows"), *[F.any_value(c).alias(f"actual_{c}") for c in tolerances])
    want = expected.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(c).alias(f"expected_{c}") for c in tolerances], F.lit(True).alias("_wanted"))
    same_key = [one[k].eqNullSafe(want[f"_{k}"]) for k in keys]
    agree = F.lit(True)
    for name, tolerance in tolerances.items():
        a, b = F.col(f"actual_{name}"), F.col(f"expected_{name}")
        equal = a.eqNullSafe(b)
        if tolerance is not None:
            equal |= F.coalesce(F.abs(a - b) <= F.abs(b) * tolerance, F.lit(False))
        agree &= equal
    status = (
        F.when(F.col("_rows") > 1, "repeated")
        .when(F.col("_rows").isNull(), "missing")
        .when(F.col("_wanted").isNull(), "extra")
        .when(~agree, "differs")
    )
    compared = one.join(want, same_key, "full_outer").withColumn("status", status).where("status IS NOT NULL")
    values = [
        column
        for name in tolerances
        for column in (F.when(F.col("status") != "repeated", F.col(f"actual_{name}")).alias(f"actual_{name}"), f"expected_{name}")
    ]
    return compared.select(*[F.when(F.col("_rows").isNull(), F.col(f"_{k}")).otherwise(F.col(k)).alias(k) for k in keys], "status", *values)
