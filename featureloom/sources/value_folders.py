"""One folder per value of a column on a local or mounted disk, for columns with very many values.

Hadoop's local file system starts a ``chmod`` process for every folder and
file that it makes, side files included, which costs far more than writing a few hundred
rows. Tasks on such a disk therefore write their Parquet files through Arrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

ROW_GROUP_ROWS = 1_000_000
"""Rows gathered before a row group is written, so that a task's memory does not grow with a value's rows."""


def _runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Cuts batches sorted by ``column`` into pieces of one value, without that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(column))
        rows, start = batch.drop_columns([column]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, rows.slice(start, end - start)
            start = end


def _row_groups(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n_rows = [], 0
    for piece in pieces:
        held.append(piece)
        n_rows += piece.num_rows
        if n_rows >= ROW_GROUP_ROWS:
            yield pa.Table.from_batches(held)
            held, n_rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _write_file(groups: Iterator[pa.Table], path: str) -> int:
    first = next(groups)
    n_rows = first.num_rows
    with pq.ParquetWriter(path, first.schema, store_schema=False) as writer:
        writer.write_table(first, ROW_GROUP_ROWS)
        for group in groups:
            writer.write_table(group, ROW_GROUP_ROWS)
            n_rows += group.num_rows
    return n_rows


def write_value_folders(df: DataFrame, root: str, column: str) -> int:
    """Writes ``df``, sorted by ``column`` inside its partitions, to ``root/column=value/``; returns the rows written.

    ``root`` is a plain path that every executor can reach. A task names its
    files by its partition and puts them in place by a rename, so a repeated
    task replaces what an earlier attempt left.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.parquet"
        n_rows = 0
        for value, pieces in groupby(_runs(batches, column), key=itemgetter(0)):
            folder = f"{root}/{column}={NULL_FOLDER if value is None else value}"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
            n_rows += _write_file(_row_groups(rows for _, rows in pieces), unfinished)
            os.replace(unfinished, f"{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"n_rows": pa.array([n_rows], pa.int64())})

    return sum(r.n_rows for r in df.mapInArrow(write, "n_rows bigint").collect())


def read_value_folders(spark: SparkSession, root: str, schema: T.StructType, column: str) -> DataFrame:
    """Reads a table with one folder per value of the whole-number ``column``, with its declared schema.

    The value is taken from each file's path, as partition discovery needs
    time that grows with the square of the number of folders.
    """
    stored = T.StructType([f for f in schema.fields if f.name != column])
    value = F.regexp_extract("_metadata.file_path", f"/{column}=(-?[0-9]+)/[^/]*$", 1)
    rows = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(root)
    return rows.withColumn(column, value.try_cast(schema[column].dataType)).select(*schema.fieldNames())
