"""Upserts of raw drops into observation tables, as lazy DataFrame plans.

A drop replaces, for every non-NULL key it holds, all stored rows of that
key. Applied one at a time in landing order (``landed_at``, then
``drop_id``), a sequence of drops leaves, per non-NULL key, exactly the rows
of the last drop holding it, and every NULL-key row of every drop (NULL never
equals anything, so such rows are only ever added). That closed form is what
:func:`latest_rows` computes in one pass, so a whole batch of drops merges
with one aggregate and one semi-join instead of one rewrite per drop.

Scale notes: the last drop per key is a ``max`` aggregate (partial,
map-side combined, so a hot key costs one row per task). Joining rows back
on ``key + drop`` spreads a hot key over its drops; adaptive execution
splits whatever skew remains and broadcasts the per-key side only when its
measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions import key_not_null, landing_rank

SILVER_KEY = ("ts", "part")
ROW_KEY = ("id", "ts")
LANDING_ORDER = ("landed_at", "drop_id")
RANK_COL = "_landing_rank"
COPIES_AT_ONCE = 2**20
COPY_TASKS = 200


class DuplicateKeyError(ValueError):
    """A drop holds the same non-NULL key more than once in error mode."""


def _ranked(drops: DataFrame, order: Sequence[str]) -> DataFrame:
    if tuple(order) == LANDING_ORDER:
        return drops.withColumn(RANK_COL, landing_rank(*LANDING_ORDER))
    return drops.withColumn(RANK_COL, F.struct(*order))


def latest_per_key(
    drops: DataFrame, keys: Sequence[str] = SILVER_KEY, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """One row per non-NULL key: the key and the rank of the last drop holding it."""
    keyed = _ranked(drops.where(key_not_null(*keys)), order)
    return keyed.groupBy(*keys).agg(F.max(RANK_COL).alias(RANK_COL))


def latest_rows(
    drops: DataFrame, keys: Sequence[str] = SILVER_KEY, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """The rows a sequence of drops leaves behind when applied in ``order``.

    Keeps all input columns. Duplicates inside the winning drop stay.
    """
    keyed = _ranked(drops.where(key_not_null(*keys)), order)
    winners = keyed.join(latest_per_key(drops, keys, order), [*keys, RANK_COL], "left_semi").drop(RANK_COL)
    return winners.unionByName(drops.where(~key_not_null(*keys)))


def latest_key_totals(
    drops: DataFrame,
    value_col: str = "value",
    keys: Sequence[str] = SILVER_KEY,
    order: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Per key, the sum and count of non-NULL ``value_col`` over the rows :func:`latest_rows` leaves.

    Returns ``keys``, ``_total`` and ``_count``. A non-NULL key takes the
    totals of its last drop; a key with a NULL part counts every drop's rows
    (such rows are never replaced). Rows are aggregated to one row per key
    and drop first, map-side, and the last drop's totals are then picked per
    key, so the raw rows are read once and never joined back.
    """
    ranked = _ranked(drops, order)
    per_drop = ranked.groupBy(*keys, RANK_COL).agg(
        F.sum(value_col).alias("_drop_total"), F.count(value_col).alias("_drop_count")
    )
    per_key = per_drop.groupBy(*keys).agg(
        F.max_by("_drop_total", RANK_COL).alias("_last_total"),
        F.max_by("_drop_count", RANK_COL).alias("_last_count"),
        F.sum("_drop_total").alias("_all_total"),
        F.sum("_drop_count").alias("_all_count"),
    )
    replaced = key_not_null(*keys)
    return per_key.select(
        *keys,
        F.when(replaced, F.col("_last_total")).otherwise(F.col("_all_total")).alias("_total"),
        F.when(replaced, F.col("_last_count")).otherwise(F.col("_all_count")).alias("_count"),
    )


def upsert_rows(
    stored: DataFrame,
    drops: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    order: Sequence[str] = LANDING_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stored rows after applying ``drops``: survivors of unmatched keys plus the drops' latest rows.

    ``stored`` may be limited to the dates the drops touch; since the date is
    derived from a key column, a key never lives outside its date.
    """
    columns = list(columns or stored.columns)
    incoming = latest_rows(drops, keys, order)
    # Every non-NULL key of the drops has a last drop, so the per-key aggregate
    # is exactly the set of keys to replace (and its exchange is reused).
    drop_keys = latest_per_key(drops, keys, order).select(*keys)
    survivors = stored.join(drop_keys, list(keys), "left_anti")
    return survivors.select(*columns).unionByName(incoming.select(*columns))


def repeated(rows: DataFrame, copies_col: str) -> DataFrame:
    """Every row as many times as ``copies_col`` (at least 1) says; the column is dropped.

    A row is first cut into pieces of at most ``COPIES_AT_ONCE`` copies, which
    are dealt out to all tasks, so neither the memory nor the work of one task
    depends on how often a single row is repeated.
    """
    for size in (COPIES_AT_ONCE**2, COPIES_AT_ONCE, 1):
        if size == 1:
            rows = rows.repartition(COPY_TASKS)
        last = F.expr(f"({copies_col} - 1) div {size}L")
        rows = rows.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        left = F.col(copies_col) - F.col("_piece") * F.lit(size)
        rows = rows.withColumn(copies_col, F.least(left, F.lit(size).cast("long"))).drop("_piece")
    return rows.drop(copies_col)


def fanout_rows(
    drops: DataFrame, keys: Sequence[str] = SILVER_KEY, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Rows left by applying drops with a multiplying merge (plain equality on a non-unique key).

    When a key's stored rows (m of them) meet n drop rows, every stored row
    becomes n full copies of the drop rows, so the key ends with m * n rows;
    a drop with a new key inserts its rows once. After drops holding a key
    with n1, ..., nj rows, the key therefore holds every row of the last drop
    n1 * ... * n(j-1) times. NULL-key rows are always inserted once. A stream is
    refused: a batch redone after a failure would multiply rows again.
    """
    if drops.isStreaming:
        raise ValueError("the multiplying merge cannot run on a stream")
    keyed = drops.where(key_not_null(*keys))
    per_drop = keyed.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_n"))
    last = F.struct(*order)
    # One row per key: the last drop, and the product of all the key's drop counts
    # divided by the last drop's count, kept exact in 64-bit integers. The list of
    # counts holds one small number per drop holding the key.
    per_key = per_drop.groupBy(*keys).agg(
        F.max(last).alias("_last"),
        F.max_by("_n", last).alias("_last_n"),
        F.aggregate(F.collect_list("_n"), F.lit(1).cast("long"), lambda acc, n: acc * n).alias("_all"),
    )
    winner = per_key.select(
        *keys, *[F.col("_last")[c].alias(c) for c in order], F.expr("_all div _last_n").alias("_copies")
    )
    winners = keyed.join(winner, [*keys, *order], "inner")
    return repeated(winners, "_copies").unionByName(drops.where(~key_not_null(*keys)))


def duplicate_key_drops(
    drops: DataFrame, keys: Sequence[str] = ROW_KEY, drop_col: str = "drop_id"
) -> DataFrame:
    """Drop ids holding some non-NULL key on two or more rows (error mode rejects them)."""
    return (
        drops.where(key_not_null(*keys))
        .groupBy(drop_col, *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select(drop_col)
        .distinct()
    )
