"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, turns a join
    # into a broadcast only when the measured side is small, and splits
    # skewed join partitions (one entity can hold a large share of rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writes rebalance rows by date; a date too large for one task is split.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Target size of a shuffle partition, hence of a written file.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Zone-less timestamps must not shift with the session zone.
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Adds :data:`RECOMMENDED_CONF` to a session builder (settings given later still win)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only for an unset local session.

    Every table a job writes for its own use (staging, intermediate tables,
    stream checkpoints) lives below this folder, so executors on any node can
    read it and lineage can be cut by a written table instead of a
    ``localCheckpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            # Executors on other machines could not see a folder on this one.
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="featureloom-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/featureloom/{name}-{uuid.uuid4().hex[:12]}"
