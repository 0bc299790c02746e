"""Shared pieces of the text operators: document rows, Arrow byte views and content hashes.

The hashes are polynomials over bytes or word names modulo 2^64. With one prefix sum per slice, the
hash of any substring is two look-ups and one product, so equal substrings get equal names on every
executor without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.components import saved

RADIX = 0x9E3779B97F4A7C15  # any odd number serves; odd numbers have an inverse modulo 2^64
INVERSE = pow(RADIX, -1, 2**64)
NO_ID = 2**63 - 1  # stands for a null doc_id while rows are matched, so such rows sort last


def document_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` (a null one becomes :data:`NO_ID`) and ``text`` (a null one becomes empty); no other columns."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def parted_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``id``, where each text without an id is a document of its own.

    ``id`` is the id as given. Where it is null, ``doc_id`` is a number of 2^62 or more named by the text, so such texts
    come late and what is gathered for one of them is bounded by its size; only equal ones count as one document.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    late = F.xxhash64(text).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    given = docs["doc_id"].cast("long")
    return docs.select(F.coalesce(given, late).alias("doc_id"), text.alias("text"), given.alias("id"))


def original_id(column="doc_id"):
    """Turns the stand-in of a null ``doc_id`` back into null."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias("doc_id")


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, a long that tells rows apart and stays the same whenever they are read again.

    Rows of Parquet files are known by file and place. Others could be numbered differently the next time, so they are
    written to the checkpoint folder once.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))
    except AnalysisException:
        return saved(docs.withColumn("row_key", F.monotonically_increasing_id()))


def once(value: Column) -> Column:
    """Has Spark work out ``value`` once for each row, even if a later filter or lambda refers to it.

    The optimizer copies plain projections into whatever uses them, which inside a lambda means once per element.
    """
    return F.explode(F.array(value))


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of whole documents of about ``most_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column("text"))[1]))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, end to end, and the offsets of the texts in them."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Names:
    """Content hashes of the substrings of one sequence."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        if len(Names._up) <= n:
            size = max(n + 1, 1 << 19)
            for name, base in (("_up", RADIX), ("_down", INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(Names, name, np.cumprod(factors))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * Names._up[:n], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the substrings ``[start, end)``."""
        return mixed((self.sums[ends] - self.sums[starts]) * Names._down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hashes, bits not spread, of all substrings of one length."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * Names._down[:count]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The content hash of each word (parted by ASCII white space), and each text's first word, closed by the word count."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(solid & (fresh[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (fresh[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    return Names(data).between(starts, ends), np.searchsorted(starts, offsets)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the places below ``size`` that lie in any of the ranges ``[start, end)``."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps)[:size] > 0


def listed(rows: DataFrame, value: Column | str, name: str) -> DataFrame:
    """Gathers ``value`` of each ``doc_id`` in one list, whose size the text bounds.

    Nearly every document has its values in every partition, so plain rows shuffle smaller than partial lists.
    """
    rows = rows.select("doc_id", (F.col(value) if isinstance(value, str) else value).alias(name))
    return rows.repartition("doc_id").groupBy("doc_id").agg(F.collect_list(name).alias(name))


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, end to end, and the row that each belongs to; a null list is empty."""
    sizes = np.array(column.value_lengths().fill_null(0))
    return np.array(column.flatten()), np.repeat(np.arange(len(column)), sizes)
