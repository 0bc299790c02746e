"""Continuous ingest: a file stream of drops upserted into silver batch by batch.

Each micro-batch is applied by :class:`DropBatchWriter` inside
``foreachBatch``:

* **Last drop wins, in any arrival order.** A side table keeps, per
  non-NULL ``(ts, part)``, the landing rank of the drop whose rows silver
  holds. A batch replaces a key's rows only when it brings a later drop;
  rows of the same drop arriving in a later batch (a drop split over files)
  are added; rows of an earlier drop are ignored. So the result equals
  applying all drops in landing order, whichever files each batch holds.
* **Idempotent redo.** All new contents (silver, the key ranks and, when
  enabled, the feature table) are first staged in a folder named after the
  stream and the batch id, then a completion marker is written, then the
  tables are swapped. A batch that was cut off is redone with the same id: if
  its staging is complete the swap is simply repeated, otherwise nothing was
  swapped yet and the batch is recomputed from the unchanged tables. Staging
  of a batch is removed once a later batch is in the tables.
* **Each file once.** The files a batch brought are recorded with it. A stream
  that starts anew, under a new checkpoint, reads old files again; their rows
  are left out, so no drop's rows are ever added twice.
* **Only touched dates.** Tables are partitioned by the date of ``ts``; a
  batch reads and rewrites only the dates its rows fall on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureloom.functions import key_not_null, landing_rank
from featureloom.operators.features import retention_feature
from featureloom.operators.upsert import RANK_COL, SILVER_KEY
from featureloom.schemas import DROP_SCHEMA, OBSERVATION_SCHEMA, RETENTION_SCHEMA
from featureloom.sources.drops import DROP_FOLDER_COL
from featureloom.sources.tables import (
    PARTITION_COL,
    count_files,
    distinct_dates,
    path_exists,
    read_table,
    remove_own_folder,
    stage_dates,
    staged_dates,
    swap_dates,
    with_date,
)

KEY_RANK_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("part", T.LongType()),
        T.StructField(RANK_COL, T.DecimalType(38, 0)),
    ]
)
OBS_COLS = OBSERVATION_SCHEMA.fieldNames()
SOURCE_FILE_COL = "source_file"
MIN_BATCH_FILES = 64
STREAM_ID_PROPERTY = "sql.streaming.queryId"


def _same_key(a: DataFrame, b: DataFrame):
    """``(ts, part)`` equality where NULL equals NULL (a NULL-part key is still one feature key)."""
    return a["ts"].eqNullSafe(b["ts"]) & a["part"].eqNullSafe(b["part"])


@dataclass
class DropBatchWriter:
    """``foreachBatch`` handler upserting whole or partial drops into silver; see the module notes."""

    silver_path: str
    work_root: str
    feature_path: str | None = None
    _own_staging: list[str] = field(default_factory=list, init=False, repr=False)

    @property
    def files_path(self) -> str:
        return self.silver_path.rstrip("/") + "_source_files"

    @property
    def ranks_path(self) -> str:
        return self.silver_path.rstrip("/") + "_key_ranks"

    def _staging(self, spark: SparkSession, batch_id: int) -> str:
        # The id lives in the checkpoint: it survives restarts, and a new checkpoint has another one.
        stream = spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY) or "direct"
        return f"{self.work_root}/batches/{stream}/{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = self._staging(spark, batch_id)
        if not path_exists(spark, f"{staging}/_complete/_SUCCESS"):
            if not path_exists(spark, staging):
                self._own_staging.append(staging)
            if not self._stage(spark, batch, staging):
                return
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{staging}/_complete")
        self._swap(spark, staging)
        for older in [s for s in self._own_staging if s != staging]:
            remove_own_folder(spark, older)
            self._own_staging.remove(older)

    def _new_rows(self, spark: SparkSession, batch: DataFrame) -> DataFrame:
        """The batch with landing ranks and dates, without the rows of files that earlier batches brought."""
        columns = [*OBS_COLS, landing_rank().alias(RANK_COL)]
        if SOURCE_FILE_COL in batch.columns:
            columns.append(SOURCE_FILE_COL)
            if path_exists(spark, self.files_path):
                known = spark.read.schema(f"{SOURCE_FILE_COL} string").parquet(self.files_path)
                batch = batch.join(known, SOURCE_FILE_COL, "left_anti")
        return with_date(batch.select(*columns))

    def _changes(self, spark: SparkSession, rows: DataFrame, held: DataFrame | None) -> DataFrame:
        """Keys to which the batch brings the last drop, with its rank; ``_newer`` if it replaces the stored rows."""
        incoming = rows.where(key_not_null(*SILVER_KEY)).groupBy(*SILVER_KEY).agg(F.max(RANK_COL).alias(RANK_COL))
        if held is None:
            return incoming.withColumn("_newer", F.lit(True))
        compared = incoming.join(held.withColumnRenamed(RANK_COL, "_held"), list(SILVER_KEY), "left")
        newer = F.col("_held").isNull() | (F.col(RANK_COL) > F.col("_held"))
        return compared.where(newer | (F.col(RANK_COL) == F.col("_held"))).select(
            *SILVER_KEY, RANK_COL, newer.alias("_newer")
        )

    def _stage(self, spark: SparkSession, batch: DataFrame, staging: str) -> bool:
        # The batch's rows and the keys they change are read by several jobs while
        # staging, so both are kept (memory, spilling to disk) until then.
        rows = self._new_rows(spark, batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = distinct_dates(rows)
            if SOURCE_FILE_COL in rows.columns:
                rows.select(SOURCE_FILE_COL).distinct().write.mode("overwrite").parquet(f"{staging}/files")
            if not dates:
                return False
            held = None
            if path_exists(spark, self.ranks_path):
                held = read_table(spark, self.ranks_path, KEY_RANK_SCHEMA, dates)
            changes = self._changes(spark, rows, held).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._stage_tables(spark, rows, changes, held, dates, staging)
            finally:
                changes.unpersist()
        finally:
            rows.unpersist()
        return True

    def _stage_tables(
        self, spark: SparkSession, rows: DataFrame, changes: DataFrame, held: DataFrame | None, dates, staging: str
    ) -> None:
        newer = changes.where("_newer").select(*SILVER_KEY, RANK_COL)
        last_rows = rows.join(changes, [*SILVER_KEY, RANK_COL], "left_semi")
        silver_new = last_rows.unionByName(rows.where(~key_not_null(*SILVER_KEY))).select(*OBS_COLS, PARTITION_COL)
        if path_exists(spark, self.silver_path):
            stored = read_table(spark, self.silver_path, OBSERVATION_SCHEMA, dates, keep_date=True)
            silver_new = silver_new.unionByName(stored.join(newer, list(SILVER_KEY), "left_anti"))
        staged_silver = stage_dates(spark, OBSERVATION_SCHEMA, silver_new, dates, f"{staging}/silver")

        ranks_new = newer if held is None else newer.unionByName(held.join(newer, list(SILVER_KEY), "left_anti"))
        stage_dates(spark, KEY_RANK_SCHEMA, with_date(ranks_new), [d for d in dates if d is not None], f"{staging}/ranks")

        if self.feature_path is not None:
            self._stage_feature(spark, rows, staged_silver, dates, staging)

    def _stage_feature(self, spark: SparkSession, rows: DataFrame, staged_silver: DataFrame, dates, staging: str) -> None:
        """Recomputes the feature for exactly the ``(part, ts)`` keys the batch holds (NULL part included)."""
        touched = rows.where(F.col("ts").isNotNull()).select("part", "ts").distinct()
        on_keys = _same_key
        silver_keys = staged_silver.join(touched, on_keys(staged_silver, touched), "left_semi")
        fresh = retention_feature(silver_keys.select(*OBS_COLS))
        feature_dates = [d for d in dates if d is not None]
        if path_exists(spark, self.feature_path):
            stored = read_table(spark, self.feature_path, RETENTION_SCHEMA, feature_dates)
            fresh = fresh.unionByName(stored.join(touched, on_keys(stored, touched), "left_anti"))
        stage_dates(spark, RETENTION_SCHEMA, with_date(fresh), feature_dates, f"{staging}/feature")

    def _swap(self, spark: SparkSession, staging: str) -> None:
        swap_dates(spark, self.silver_path, OBSERVATION_SCHEMA, f"{staging}/silver", staged_dates(spark, f"{staging}/silver"))
        swap_dates(spark, self.ranks_path, KEY_RANK_SCHEMA, f"{staging}/ranks", staged_dates(spark, f"{staging}/ranks"))
        if self.feature_path is not None:
            swap_dates(
                spark, self.feature_path, RETENTION_SCHEMA, f"{staging}/feature", staged_dates(spark, f"{staging}/feature")
            )
        # Recorded last; a redo may record a file twice, which the anti-join does not mind.
        if path_exists(spark, f"{staging}/files"):
            files = spark.read.schema(f"{SOURCE_FILE_COL} string").parquet(f"{staging}/files")
            files.coalesce(1).write.mode("append").parquet(self.files_path)


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = MIN_BATCH_FILES) -> DataFrame:
    """Drop files of a landing area (``drop=<id>`` folders) as a stream with the declared drop schema and each row's file."""
    schema = T.StructType(DROP_SCHEMA.fields + [T.StructField(DROP_FOLDER_COL, T.LongType())])
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .select(*DROP_SCHEMA.fieldNames(), F.col("_metadata.file_path").alias(SOURCE_FILE_COL))
    )


def run_until_drained(
    spark: SparkSession,
    landing_dir: str,
    writer: DropBatchWriter,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Processes every file available in the landing area, then stops (``availableNow`` trigger).

    Every batch rewrites the dates it touches. So that a long backlog is not
    rewritten once for every few files, a batch takes up to half of the landing
    area's files unless ``max_files_per_trigger`` says otherwise.
    """
    if max_files_per_trigger is None:
        max_files_per_trigger = max(MIN_BATCH_FILES, -(-count_files(spark, landing_dir) // 2))
    query = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
