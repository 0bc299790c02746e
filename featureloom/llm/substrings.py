"""Removal of long word passages that an earlier document already holds, found by recompression.

Rounds of naming shorten each text: a run of equal symbols, or a pair whose first symbol hashes low and
second hashes high, melts into one symbol named by its content. Names depend on content alone, so equal
passages get equal symbols inside, on every executor. A border between symbols that outlives many rounds
is rare, and whether it does depends on few words around it. Each window of words is therefore filed
under the longest-lived borders that its own words decide: equal windows are filed alike.

Borders named in one document only settle their windows at once. Just the other windows are hashed whole
and compared. Both comparisons send back what is unique or first, so a passage that a third of all
documents share is reduced before the shuffle and never joined with its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text import Names, covered, listed, lists, mixed, parted_rows, slices, text_bytes, words

WINDOW = 50
ROUNDS = 16
SPARE_BITS = np.uint64(16)  # border names shuffle smaller; two that meet by chance have their windows compared whole


def filed_windows(names: np.ndarray, firsts: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Files each window of words under symbol borders that it decides itself.

    ``names`` are the words of several texts and ``firsts`` the first word of each, closed by the word count.
    Yields, from the longest-lived borders down: border names, the first and last window start that each
    border can serve, and a mask of the window starts filed at this level. Every window is filed once.
    """
    n = len(names)
    content = Names(names)
    edges = np.arange(n + 1)
    wall = np.zeros(n + 1, bool)
    wall[firsts] = wall[[0, n]] = True
    # The words [left, right) decide whether a border has lasted so far; at first every border has.
    left, right = edges.copy(), edges.copy()
    symbols, levels = names, []
    for _ in range(ROUNDS):
        if len(edges) < 3:
            break
        left[1:-1], right[1:-1] = np.minimum(left[1:-1], left[:-2]), np.maximum(right[1:-1], right[2:])
        before, after, inner = symbols[:-1], symbols[1:], ~wall[edges[1:-1]]
        low, high = np.maximum(right[1:-1] - window, 0), left[1:-1]
        useful = inner & (low <= high)
        if not useful.any():
            break
        levels.append((mixed(before * np.uint64(3) + after)[useful] >> SPARE_BITS, low[useful], high[useful]))
        melts = (before == after) | ((before & np.uint64(1)) < (after & np.uint64(1)))
        stays = np.concatenate(([True], ~(melts & inner), [True]))
        left[0], right[-1] = -1, n + 1  # that a text ends here depends on what lies outside it
        edges, left, right = edges[stays], left[stays], right[stays]
        symbols = content.between(edges[:-1], edges[1:])
    spans = np.diff(firsts)
    free = covered(firsts[:-1], firsts[:-1] + np.maximum(spans - window + 1, 0), n)
    for keys, low, high in reversed(levels):
        filed = free & covered(low, high + 1, n)
        count = np.concatenate(([0], np.cumsum(filed)))
        used = count[high + 1] > count[low]
        if used.any():
            yield keys[used], low[used], high[used], filed
        free &= ~filed


def _doubtful(names: np.ndarray, firsts: np.ndarray, window: int, lone: pa.Array) -> np.ndarray:
    """Marks the window starts filed under no border name of the text's own list ``lone``."""
    values, rows = lists(lone)
    own = np.unique(mixed(values.astype(np.uint64)) + rows.astype(np.uint64))
    doubtful = np.zeros(len(names), bool)
    for keys, low, high, filed in filed_windows(names, firsts, window):
        rows = np.searchsorted(firsts, high, "right") - 1
        single = np.isin(mixed(keys) + rows.astype(np.uint64), own)
        doubtful |= filed & ~covered(low[single], high[single] + 1, len(names))
    return doubtful


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes the words covered by a window of ``window`` words that also starts in a document with a smaller ``doc_id``.

    Words are parted by ASCII white space and compared unchanged; windows are judged on the input, not on what
    is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    One row comes back for each input row. A null text counts as empty. Rows with the same ``doc_id`` count as
    one document, so they remove nothing from each other. Each text without one is a document of its own, after all
    with an id below 2^62; equal ones among these count as one.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, firsts = words(*text_bytes(batch.column("text")))
            ids = np.array(batch.column("doc_id"))
            for keys, _, high, _ in filed_windows(names, firsts, window):
                owner = ids[np.searchsorted(firsts, high, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owner)], ["key", "doc_id"])

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, firsts = words(*text_bytes(batch.column("text")))
            starts = np.flatnonzero(_doubtful(names, firsts, window, batch.column("lone")))
            owner = np.array(batch.column("doc_id"))[np.searchsorted(firsts, starts, "right") - 1]
            keys = Names(names).between(starts, starts + window).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owner)], ["key", "doc_id"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, firsts = words(*text_bytes(batch.column("text")))
            starts = np.flatnonzero(_doubtful(names, firsts, window, batch.column("lone")))
            rows = np.searchsorted(firsts, starts, "right") - 1
            values, of = lists(batch.column("first"))
            own = mixed(values.astype(np.uint64)) + of.astype(np.uint64)
            keys = mixed(Names(names).between(starts, starts + window)) + rows.astype(np.uint64)
            starts = starts[~np.isin(keys, own)]
            gone = covered(starts, starts + window, len(names))
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[firsts])
            texts = []
            for text, first, last in zip(batch.column("text").to_pylist(), firsts[:-1], firsts[1:], strict=True):
                pieces = text.encode().split()
                texts.append(b" ".join(compress(pieces, ~gone[first:last])).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(firsts)), pa.array(removed), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    rows = parted_rows(docs)
    keyed = "key long, doc_id long"
    lone = (
        rows.mapInArrow(borders, keyed)
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
    )
    doubtful = rows.join(listed(lone, "key", "lone"), "doc_id", "left")
    first = doubtful.mapInArrow(whole_windows, keyed).groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    return doubtful.join(listed(first, "key", "first"), "doc_id", "left").mapInArrow(
        kept, "doc_id long, n_words long, n_removed long, text string"
    )
