"""Streaming jobs: drops exported to a landing area, then ingested by a file stream until drained."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.plans import silver
from featureloom.plans.jobs_common import RETENTION_DROPS, drops_of
from featureloom.schemas import OBSERVATION_SCHEMA, RETENTION_SCHEMA
from featureloom.session import work_dir
from featureloom.sources.drops import export_drops
from featureloom.sources.tables import read_table
from featureloom.streaming.ingest import DropBatchWriter, run_until_drained


def _layout(spark: SparkSession) -> dict[str, str]:
    root = work_dir(spark, "stream")
    return {
        "landing": f"{root}/landing",
        "silver": f"{root}/silver",
        "feature": f"{root}/mean_cust_retention",
        "work": f"{root}/work",
        "checkpoint": f"{root}/checkpoint",
    }


def stream_ingest(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver built by streaming every exported retention drop through the batch upsert."""
    paths = _layout(spark)
    export_drops(drops_of(spark, source_dir, RETENTION_DROPS), paths["landing"])
    writer = DropBatchWriter(paths["silver"], paths["work"])
    run_until_drained(spark, paths["landing"], writer, paths["checkpoint"], max_files_per_trigger)
    return read_table(spark, paths["silver"], OBSERVATION_SCHEMA)


def stream_ingest_restart(
    spark: SparkSession, source_dir: str, stop_at: str = "2024-11-01 00:00:00", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Silver after a stream is stopped once the drops landed before ``stop_at`` are in, then restarted."""
    paths = _layout(spark)
    drops = drops_of(spark, source_dir, RETENTION_DROPS)
    writer = DropBatchWriter(paths["silver"], paths["work"])
    export_drops(silver.drops_landed(drops, end=stop_at), paths["landing"])
    run_until_drained(spark, paths["landing"], writer, paths["checkpoint"], max_files_per_trigger)
    export_drops(silver.drops_landed(drops, start=stop_at), paths["landing"])
    run_until_drained(spark, paths["landing"], writer, paths["checkpoint"], max_files_per_trigger)
    return read_table(spark, paths["silver"], OBSERVATION_SCHEMA)


def stream_feature_refresh(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feature 1 kept current by the stream: each batch recomputes only the keys it touched."""
    paths = _layout(spark)
    export_drops(drops_of(spark, source_dir, RETENTION_DROPS), paths["landing"])
    writer = DropBatchWriter(paths["silver"], paths["work"], feature_path=paths["feature"])
    run_until_drained(spark, paths["landing"], writer, paths["checkpoint"], max_files_per_trigger)
    return read_table(spark, paths["feature"], RETENTION_SCHEMA)


def stream_late_order(
    spark: SparkSession,
    source_dir: str,
    deliveries: Sequence[tuple] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Silver after drops reached the landing area out of landing order.

    ``deliveries`` lists half-open ranges of ``landed_at`` in the order in which their drops arrive; by default the
    landing days in four parts, the latest first. Every delivery is ingested before the next one arrives.
    """
    paths = _layout(spark)
    drops = drops_of(spark, source_dir, RETENTION_DROPS)
    if deliveries is None:
        days = [row.day for row in drops.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
        starts = days[:: max(1, -(-len(days) // 4))]
        deliveries = list(zip(starts, [*starts[1:], None], strict=True))[::-1]
    writer = DropBatchWriter(paths["silver"], paths["work"])
    for start, end in deliveries:
        export_drops(silver.drops_landed(drops, start, end), paths["landing"])
        run_until_drained(spark, paths["landing"], writer, paths["checkpoint"], max_files_per_trigger)
    return silver.read_silver(spark, paths["silver"])
