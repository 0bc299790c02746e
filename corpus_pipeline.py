"""A training corpus from raw documents: filter, drop near copies and leaked questions, redact secrets, pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame, which is written as Parquet and read again as the
next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm import credentials, decontamination, packing, quality, simhash
from featureloom.llm.components import saved
from featureloom.llm.text import NO_ID, keyed
from featureloom.session import work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that break no quality rule."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: one with the smallest id, or any if none has an id."""
    rows = keyed(docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("component"))
    ids = rows.select("row_key", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"))
    members = saved(groups.join(ids, "row_key"))
    kept = members.groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    copies = members.join(kept, "row_key", "left_anti").select("row_key")
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = keyed(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("row_key").alias("doc_id"), "text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the secrets in every text and counts its characters anew."""
    clean = credentials.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and places them, tokens included, in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
