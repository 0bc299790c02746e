import pytest
from tests.helpers import rows_of


def _sequential_metrics(rows):
    """Applies drops one at a time (brute force) and records the metrics of each."""
    from collections import defaultdict

    drops = defaultdict(list)
    landed = {}
    for r in rows:
        drops[r.drop_id].append(r)
        landed[r.drop_id] = r.landed_at
    stored = []
    out = {}
    for drop_id in sorted(drops, key=lambda d: (landed[d], d)):
        src = drops[drop_id]
        keys = {(r.ts, r.part) for r in src if r.ts is not None and r.part is not None}
        dates = {None if r.ts is None else r.ts.date() for r in src}
        replaced = [r for r in stored if r.ts is not None and r.part is not None and (r.ts, r.part) in keys]
        stored_keys = {(r.ts, r.part) for r in replaced}
        matched = sum(1 for r in src if r.ts is not None and r.part is not None and (r.ts, r.part) in stored_keys)
        survivors = [r for r in stored if not (r.ts is not None and r.part is not None and (r.ts, r.part) in keys)]
        copied = sum(1 for r in survivors if (None if r.ts is None else r.ts.date()) in dates)
        stored = survivors + src
        out[drop_id] = (len(src), len(replaced), matched, len(src) - matched, copied, len(stored))
    return out


def test_first_load_refuses_existing_table(spark, sf0001, tmp_dir):
    from featureloom.plans import silver
    from featureloom.plans.jobs_common import drops_of

    drops = drops_of(spark, sf0001, "retention_drops")
    target = f"{tmp_dir}/silver"
    silver.first_load(spark, drops, target)
    before = rows_of(silver.read_silver(spark, target))
    with pytest.raises(FileExistsError):
        silver.first_load(spark, drops, target)
    assert rows_of(silver.read_silver(spark, target)) == before


def test_written_files_hold_one_date_each_ordered_by_entity_then_time(spark, tmp_dir):
    from pyspark.sql import functions as F

    from featureloom.sources.tables import create_table, with_date

    rows = spark.range(0, 4000, numPartitions=7).select(
        (F.col("id") * 7919 % 5).alias("part"),
        F.timestamp_seconds(F.lit(1731024000) + F.col("id") * 997 % 259200).cast("timestamp_ntz").alias("ts"),
        F.col("id"),
    )
    create_table(with_date(rows), f"{tmp_dir}/t")
    back = spark.read.parquet(f"{tmp_dir}/t").select("*", F.col("_metadata.file_path").alias("f"))
    assert back.count() == 4000
    assert back.groupBy("f").agg(F.countDistinct("ds").alias("dates")).where("dates != 1").isEmpty()
    for f in back.select("f").distinct().collect():
        got = [(r.part, r.ts) for r in spark.read.parquet(f.f).select("part", "ts").collect()]
        assert got == sorted(got)
