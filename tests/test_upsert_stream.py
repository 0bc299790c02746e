"""Upserts and the streaming batch writer against a one-drop-at-a-time brute force, on small invented drops."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from featureloom.operators.upsert import latest_rows, upsert_rows
from featureloom.schemas import DROP_SCHEMA, OBSERVATION_SCHEMA
from featureloom.sources.tables import read_table
from featureloom.streaming.ingest import DropBatchWriter

T0 = dt.datetime(2024, 11, 1, 9, 0)
L1 = dt.datetime(2024, 11, 3, 8, 0)
L2 = dt.datetime(2024, 11, 4, 8, 0)


def _row(i, ts, part, value, drop_id, landed):
    return (i, ts, part, None if value is None else Decimal(value), drop_id, landed)


# Drop 20 and drop 10 land at the same instant, so drop 20 is the later one; drop 30 lands first
# although it is listed last. Keys repeat inside drops, and NULL keys appear in several drops.
DROPS = [
    _row(1, T0, 1, "1.0", 10, L2),
    _row(2, T0, 1, "2.0", 10, L2),
    _row(3, T0, 2, "3.0", 10, L2),
    _row(4, None, 2, "4.0", 10, L2),
    _row(5, T0, 1, "5.0", 20, L2),
    _row(6, T0 + dt.timedelta(days=1), None, "6.0", 20, L2),
    _row(7, T0 + dt.timedelta(days=1), 3, "7.0", 20, L2),
    _row(8, T0, 2, "8.0", 30, L1),
    _row(9, T0, 2, "9.0", 30, L1),
    _row(10, T0 + dt.timedelta(days=1), 3, None, 30, L1),
    _row(11, None, None, "11.0", 30, L1),
    _row(12, T0 + dt.timedelta(days=2), -4, "12.0", -1, L1),
]


def _apply(rows, stored=()):
    """Applies drops one at a time in landing order: each drop replaces its non-NULL keys' stored rows."""
    stored = list(stored)
    drops = {}
    for r in rows:
        drops.setdefault((r[5], r[4]), []).append(r)
    for _, src in sorted(drops.items()):
        keys = {(r[1], r[2]) for r in src if r[1] is not None and r[2] is not None}
        stored = [r for r in stored if (r[1], r[2]) not in keys or r[1] is None or r[2] is None] + src
    return stored


def _sequential(rows, stored=()):
    return Counter(tuple(r[:4]) for r in _apply(rows, stored))


def _obs(df):
    return Counter(tuple(r) for r in df.select(*OBSERVATION_SCHEMA.fieldNames()).collect())


def test_latest_rows_equal_sequential_application(spark):
    drops = spark.createDataFrame(DROPS, DROP_SCHEMA)
    assert _obs(latest_rows(drops)) == _sequential(DROPS)


def test_batches_upsert_in_the_order_they_are_ingested(spark):
    # The second batch holds drop 30, which landed before the first batch's drops: a batch
    # ingest applies batches as they come, so drop 30 replaces key (T0, 2) of drop 10.
    first, second = DROPS[:5], DROPS[5:]
    stored = latest_rows(spark.createDataFrame(first, DROP_SCHEMA))
    got = upsert_rows(stored.select(*OBSERVATION_SCHEMA.fieldNames()), spark.createDataFrame(second, DROP_SCHEMA))
    assert _obs(got) == _sequential(second, _apply(first))
    assert _obs(got) != _sequential(DROPS)


BATCH_ORDERS = {
    # The later drops' files arrive first, and drop 10 is split over two batches.
    "out_of_order_split": [[4, 5, 6], [0, 1], [7, 8, 9, 10, 11], [2, 3]],
    "landing_order": [[7, 8, 9, 10, 11], [0, 1, 2, 3], [4, 5, 6]],
    "one_batch": [list(range(len(DROPS)))],
}


@pytest.mark.parametrize("order", sorted(BATCH_ORDERS))
def test_stream_batches_in_any_order_equal_sequential_application(spark, tmp_dir, order):
    writer = DropBatchWriter(f"{tmp_dir}/silver", f"{tmp_dir}/work")
    for batch_id, idx in enumerate(BATCH_ORDERS[order]):
        writer(spark.createDataFrame([DROPS[i] for i in idx], DROP_SCHEMA), batch_id)
    assert _obs(read_table(spark, f"{tmp_dir}/silver", OBSERVATION_SCHEMA)) == _sequential(DROPS)


def test_redone_stream_batch_adds_nothing_twice(spark, tmp_dir):
    writer = DropBatchWriter(f"{tmp_dir}/silver", f"{tmp_dir}/work", feature_path=f"{tmp_dir}/feature")
    batches = [spark.createDataFrame([DROPS[i] for i in idx], DROP_SCHEMA) for idx in BATCH_ORDERS["out_of_order_split"]]
    writer(batches[0], 0)
    # Batch 1 is cut off after staging but before its completion marker: the redo recomputes it.
    writer._stage(spark, batches[1], writer._staging(spark, 1))
    writer(batches[1], 1)
    # Batch 2 completed staging and swapping; a redo with the same id repeats the swap only.
    writer(batches[2], 2)
    writer(batches[2], 2)
    writer(batches[3], 3)
    silver = read_table(spark, f"{tmp_dir}/silver", OBSERVATION_SCHEMA)
    assert _obs(silver) == _sequential(DROPS)

    from featureloom.operators.features import retention_feature
    from featureloom.schemas import RETENTION_SCHEMA
    from tests.helpers import rows_of

    stored_feature = read_table(spark, f"{tmp_dir}/feature", RETENTION_SCHEMA)
    assert rows_of(stored_feature) == rows_of(retention_feature(silver))


def test_features_of_drops_equal_features_of_their_latest_rows(spark):
    from featureloom.operators.features import retention_feature, retention_of_drops
    from tests.helpers import rows_of

    drops = spark.createDataFrame(DROPS, DROP_SCHEMA)
    assert rows_of(retention_of_drops(drops)) == rows_of(retention_feature(latest_rows(drops)))
