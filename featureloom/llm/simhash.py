"""Near-duplicate groups by SimHash fingerprints, with pivot distance tables to discard pairs early.

Documents with equal fingerprints form one class, and only classes are compared. Two fingerprints within
``bits`` bits agree on whole blocks of bits, so classes meet where they share those blocks. For each class the
Hamming distances to fixed reference fingerprints (pivots) are tabulated: if two classes' distances to any pivot
differ by more than ``bits``, the triangle inequality discards the pair; the few survivors are verified.

Pivot tables alone would have to look at all pairs. Where a large group of near copies crowds one bucket, pairs
would too; there, fingerprints are linked through the values half-way between them, which takes a fixed number
of rows for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.components import components, saved
from featureloom.llm.text import document_rows, original_id, slices

SHINGLE = 3
BITS = 2
SEED = 42
BLOCKS = 4
PIVOTS = 16
CROWD = 64  # a bucket with more classes than this is linked half-way instead of by pairs


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Returns ``doc_id`` and its 64-bit ``fingerprint`` as a long, one row for each input row.

    A-Z are lower-cased and words parted by ASCII white space. Each run of ``shingle`` words, repeats included,
    votes with its XXH64 hash; a bit is set if more than half of the votes set it. A text with fewer words votes
    as a whole; one without words (or a null one) has the fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes, counts = [], []
            for text in batch.column("text").to_pylist():
                found = text.encode().lower().split()
                joined = b" ".join(found)
                ends = (np.cumsum([len(word) + 1 for word in found], dtype=np.int64) - 1).tolist()
                starts = [0, *(end + 1 for end in ends[: len(ends) - shingle])]
                spans = zip(starts, ends[shingle - 1 :] or ends[-1:], strict=False)
                votes += [xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans]
                counts.append(len(votes))
            counts = np.diff(counts, prepend=0)
            sums = np.zeros((len(counts), 64), np.int64)
            if votes:
                bits = np.unpackbits(np.array(votes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
                filled = counts > 0
                sums[filled] = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int64)
            packed = np.packbits(2 * sums > counts[:, None], axis=1).view(">i8")[:, 0].astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed)], ["doc_id", "fingerprint"])

    return document_rows(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def _bucket_keys(fingerprint: Column, bits: int) -> Column:
    """What a fingerprint holds outside each choice of ``bits`` blocks: fingerprints within ``bits`` bits share one."""
    blocks = BLOCKS if bits < BLOCKS else bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for out in combinations(range(blocks), bits):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks) if i not in out)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), fingerprint.bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def _verified_pairs(rows: DataFrame, bits: int) -> DataFrame:
    """Links within buckets of bounded size: pairs that the pivot tables leave and whose bit distance is small."""
    pivots = [F.xxhash64(F.lit(i)) for i in range(PIVOTS)]
    table = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots])
    rows = rows.select("key", "fingerprint", table.alias("distances"))
    one, other = rows.alias("one"), rows.alias("other")
    gap = F.greatest(*[F.abs(F.col("one.distances")[i] - F.col("other.distances")[i]) for i in range(PIVOTS)])
    distance = F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint")))
    near = (F.col("one.key") == F.col("other.key")) & (F.col("one.fingerprint") < F.col("other.fingerprint"))
    pairs = one.join(other, near & (gap <= bits) & (distance <= bits))
    return pairs.select(F.col("one.fingerprint").alias("a"), F.col("other.fingerprint").alias("b"))


def _half_way_links(classes: DataFrame, bits: int) -> DataFrame:
    """Links classes that share a value ``bits / 2`` flips from both, as all within ``bits`` bits do and no others."""
    values = classes.select("fingerprint", F.col("fingerprint").alias("value"))
    for _ in range(bits // 2):
        flips = [F.col("value").bitwiseXOR(F.lit((1 << i) - ((i == 63) << 64))) for i in range(64)]
        values = values.select("fingerprint", F.explode(F.array(F.col("value"), *flips)).alias("value")).distinct()
    # Few distinct fingerprints lie around one value: 65 for two bits.
    met = values.groupBy("value").agg(F.collect_set("fingerprint").alias("met")).where("size(met) > 1")
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others, at ``bits`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the
    group, one row for each input row. ``bits`` must be even. Null and blank texts share the fingerprint zero and are
    linked like any others. Rows without a ``doc_id`` come last: their group is null unless another row gives it an id.
    """
    if bits % 2 or not 0 <= bits <= 8:
        raise ValueError("bits must be 0, 2, 4, 6 or 8")
    marked = saved(fingerprints(docs, shingle))
    classes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    keyed = classes.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), bits)).alias("key"))
    shared = saved(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    met = keyed.join(shared, "key")
    crowded = met.where(F.col("size") > CROWD).select("fingerprint").distinct()
    links = _verified_pairs(met.where(F.col("size") <= CROWD), bits).union(_half_way_links(crowded, bits))
    # Fingerprints are the nodes, as several classes can have the same smallest id, or none.
    linked = saved(classes.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(least, "component").select("fingerprint", "component_id")
    classes = saved(
        classes.join(named, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    return marked.join(classes, "fingerprint").select(
        original_id(),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        original_id("component_id").alias("component_id"),
    )
