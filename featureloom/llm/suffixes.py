"""Removal of repeated byte strings with suffix arrays built by induced sorting, one shard at a time.

Every window of bytes is filed under the gram of its own bytes that hashes lowest. Neighbouring windows mostly share
that gram, so a text falls into few segments, and equal windows always lie in segments of one gram. If all segments of
a gram are equal, the first one stays and its copies go. Only the segments of other grams need their windows compared.
They are dealt to shards by gram; each shard sorts its suffixes, and common prefixes of a window's length show which
windows are equal.

A gram with very many segments is dealt to several shards. What comes first in each of those is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text import Names, covered, listed, lists, mixed, parted_rows, slices, text_bytes

WINDOW = 100
GRAM = 20
SHARD_BYTES = 1 << 20
SEGMENTS = 20_000  # a gram with more segments than this is dealt to several shards
SPREAD = 16  # a gram's segments are matched with its count in this many parts
BREAK = b"\xff"  # no UTF-8 text holds this byte


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Sorts the suffixes of ``codes`` by their first ``depth`` codes at least; the last code must be the least, and single.

    Suffixes are classified as smaller (S) or larger (L) than the next one. The leftmost S suffixes of each run are
    sorted through their names; all others are induced from these, bucket by bucket.
    """
    n = len(codes)
    step = np.sign(np.diff(codes.astype(np.int32)))
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.concatenate((step[np.minimum(following, n - 2)] > 0, [True]))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(codes))
    begins = np.concatenate(([0], ends[:-1]))
    buckets = np.unique(codes).tolist()

    def put(sa: np.ndarray, found: np.ndarray, free: np.ndarray, way: int) -> None:
        """Appends suffixes to their buckets' free places, from the front (way 1) or the back (way -1)."""
        own = codes[found]
        order = np.argsort(own, kind="stable")
        own, found = own[order], found[order]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        sizes = np.diff(np.append(first, len(own)))
        rank = np.arange(len(own)) - np.repeat(first, sizes)
        sa[free[own] + way * rank - (way < 0)] = found
        free[own[first]] += way * sizes

    def induced(sorted_leftmost: np.ndarray) -> np.ndarray:
        sa = np.zeros(n, np.int64)
        front, back = begins.copy(), ends.copy()
        put(sa, sorted_leftmost[::-1], back, -1)
        for bucket in buckets:
            at = begins[bucket]
            seeds = sa[back[bucket] : ends[bucket]].copy()
            while at < front[bucket] or len(seeds):
                if at < front[bucket]:
                    part, at = sa[at : front[bucket]], front[bucket]
                else:
                    part, seeds = seeds, seeds[:0]
                before = part[part > 0] - 1
                before = before[~smaller[before]]
                if len(before):
                    put(sa, before, front, 1)
        back = ends.copy()
        for bucket in reversed(buckets):
            at, larger = ends[bucket], sa[begins[bucket] : front[bucket]][::-1].copy()
            if bucket == codes[-1]:
                sa[0], back[bucket] = n - 1, 0
            while at > back[bucket] or len(larger):
                if at > back[bucket]:
                    part, at = sa[back[bucket] : at][::-1], back[bucket]
                else:
                    part, larger = larger, larger[:0]
                before = part[part > 0] - 1
                before = before[smaller[before]]
                if len(before):
                    put(sa, before, back, -1)
        return sa

    if len(leftmost) > 1:
        first_pass = induced(leftmost)
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        ordered = first_pass[is_leftmost[first_pass]]
        stops = np.minimum(np.append(leftmost[1:], n - 1)[np.searchsorted(leftmost, ordered)] + 1, n)
        content = Names(codes).between(ordered, stops)
        names = np.empty(n, np.int64)
        names[ordered] = np.cumsum(np.concatenate(([False], content[1:] != content[:-1])))
        # The names spell a text a third as long, whose suffixes are sorted by twice as many names each time.
        names, length = names[leftmost], 1
        while names.max() + 1 < len(names) and 2 * length < depth:
            ahead = np.concatenate((names[length:] + 1, np.zeros(min(length, len(names)), np.int64)))[: len(names)]
            names = np.unique(names * (len(names) + 1) + ahead, return_inverse=True)[1]
            length *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return induced(leftmost)


def common_prefixes(data: np.ndarray, sa: np.ndarray, fresh: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``data``, how many bytes its suffix shares with the one sorted before it (up to about ``most``).

    In text order, the shared length drops by one from place to place while the neighbour moves along. Bytes are only
    compared where it does not, and at the places ``fresh``.
    """
    n = len(data)
    before = np.full(n + 1, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    before = before[:n]
    compared = np.concatenate(([True], before[1:] != before[:-1] + 1))
    compared[fresh] = True
    places = np.flatnonzero(compared & (before >= 0) & (before < n))
    eights = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(most + 16, np.uint8)), 8)
    eights = np.ascontiguousarray(eights).view("<u8")[:, 0]
    shared = np.zeros(n, np.int64)
    one, other, rows = places, before[places], places
    for done in range(0, most, 8):
        differing = eights[np.minimum(one + done, len(eights) - 1)] ^ eights[np.minimum(other + done, len(eights) - 1)]
        low = differing & (~differing + np.uint64(1))
        stops = differing > 0
        shared[rows[stops]] = done + np.log2(low[stops].astype(float)).astype(np.int64) // 8
        shared[rows[~stops]] = done + 8
        one, other, rows = one[~stops], other[~stops], rows[~stops]
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return shared[last] - (np.arange(n) - last)


def first_windows(texts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The windows of the segments ``texts`` that no equal window in them precedes: segment number and place in it.

    A segment stands at ``starts`` in document ``doc_ids``; documents, then places, give the order.
    """
    data = np.frombuffer(b"".join(text + BREAK for text in texts), np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = np.cumsum(sizes) - sizes
    sa = suffix_array(np.append(data.astype(np.int16) + 1, 0).astype(np.int16), window)
    shared = common_prefixes(data, sa, offsets, 2 * window + 56)
    whole = covered(offsets, offsets + np.maximum(sizes - window, 0), len(data))
    sa = sa[1:]
    groups = np.cumsum(shared[sa] < window)
    sa, groups = sa[whole[sa]], groups[whole[sa]]
    segment = np.searchsorted(offsets, sa, "right") - 1
    order = (np.unique(doc_ids, return_inverse=True)[1][segment] << 34) + starts[segment] + sa - offsets[segment]
    least = np.minimum.reduceat(order, np.flatnonzero(np.diff(groups, prepend=-1)))
    sa = np.sort(sa[order == np.repeat(least, np.unique(groups, return_counts=True)[1])])
    segment = np.searchsorted(offsets, sa, "right") - 1
    return segment, sa - offsets[segment]


def segments(names: Names, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts [low, high) that share their lowest-hashing gram, and that gram's place."""
    size = len(names.sums) - 1
    gram = min(GRAM, window)
    order = names.every(gram) * np.uint64(0xD6E8FEB86659FD93)
    order = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        order, span = np.minimum(order[:-span], order[span:]), 2 * span
    if span < width:
        order = np.minimum(order[: span - width], order[width - span :])
    starts = np.flatnonzero(covered(offsets[:-1], offsets[:-1] + np.maximum(np.diff(offsets) - window + 1, 0), size))
    grams = (order[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64) if len(starts) else starts
    first = np.flatnonzero((np.diff(grams, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    low = starts[first]
    return low, starts[np.append(first[1:], len(starts)) - 1] + 1 if len(starts) else low, grams[first]


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes each byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document; overlaps count, and
    strings are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``text``, the remaining bytes end to end as binary, since a cut may part a character.

    One row comes back for each input row. A null text counts as empty. Equal rows remove nothing from each other. If
    different texts share a ``doc_id``, what is first in one of them stays at that place in all of them. Each text without
    one is a document of its own, after all with an id below 2^62.
    """

    def cut(batch: pa.RecordBatch) -> tuple:
        data, offsets = text_bytes(batch.column("text"))
        names = Names(data)
        low, high, at = segments(names, offsets, window)
        keys = names.between(at, at + min(GRAM, window))
        return data, offsets, names, low, high, at, keys, np.searchsorted(offsets, low, "right") - 1

    def standing(batch: pa.RecordBatch, offsets: np.ndarray, at: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Marks the segments that stay whole: the text's first ones of the grams listed in ``whole``."""
        places, of = lists(batch.column("whole"))
        _, first, group = np.unique(mixed(keys) + rows.astype(np.uint64), return_index=True, return_inverse=True)
        stays = np.zeros(len(at), bool)
        if len(places):
            stays[first[np.unique(group[np.isin(at, places + offsets[of])])]] = True
        return stays

    def all_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, offsets, names, low, high, at, keys, rows = cut(batch)
            content = names.between(low, high + window - 1)
            columns = [keys.view(np.int64), content.view(np.int64), np.array(batch.column("doc_id"))[rows], (at - offsets[rows]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "content", "doc_id", "at"])

    def other_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, offsets, _, _, _, at, keys, rows = cut(batch)
            chosen = ~standing(batch, offsets, at, keys, rows)
            columns = [keys.view(np.int64), np.array(batch.column("doc_id"))[rows], (at - offsets[rows]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(column[chosen]) for column in columns], ["key", "doc_id", "at"])

    def open_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets, names, low, high, at, keys, rows = cut(batch)
            places, shards = open_places(batch, offsets)
            known = np.isin(places, at)  # a place may be that of another text with the same id
            order, shards = np.searchsorted(at, places[known]), shards[known]
            whole, ids = data.tobytes(), np.array(batch.column("doc_id"))
            # Of equal segments, only the first of the slice moves on.
            content = names.between(low[order], high[order] + window - 1)
            sort = np.lexsort((low[order], ids[rows[order]], content))
            sort = sort[np.diff(content[sort], prepend=~content[sort[:1]]) != 0]
            order, shards = order[sort], shards[sort]
            texts = [whole[a : b + window - 1] for a, b in zip(low[order].tolist(), high[order].tolist(), strict=True)]
            columns = [pa.array(keys[order].view(np.int64)), pa.array(texts, pa.binary()), pa.array(ids[rows[order]])]
            columns += [pa.array((low - offsets[rows])[order]), pa.array(shards)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "segment", "doc_id", "start", "shards"])

    def open_places(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The grams whose windows must be compared, by place, and the number of shards of each."""
        found, of = lists(batch.column("open"))
        if not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A place and its number of shards come as one number.
        places, index = np.unique((found & 0x7FFFFFFF) + offsets[of], return_index=True)
        return places, found[index] >> 31

    def first_in_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows that come first; of spread grams, single windows with their hash, to be compared again."""

        def judged(rows: pa.Table) -> pa.RecordBatch:
            keys, ids, starts = (np.array(rows.column(name)) for name in ("key", "doc_id", "start"))
            spread, texts = np.array(rows.column("spread")), rows.column("segment").to_pylist()
            same = keys[1:] == keys[:-1]
            alone = ~spread & ~np.append(same, False) & ~np.concatenate(([False], same))
            # A gram's only segment has no equal windows.
            settled = np.flatnonzero(alone)
            sizes = np.array([len(text) for text in texts]) - window + 1
            found = [(ids[settled], starts[settled], starts[settled] + sizes[settled], np.zeros(len(settled), np.int64), np.ones(len(settled), bool))]
            rest = np.flatnonzero(~alone)
            if len(rest):
                segment, place = first_windows([texts[i] for i in rest], ids[rest], starts[rest], window)
                segment = rest[segment]
                single = spread[segment]
                fresh = np.flatnonzero(single | (np.diff(segment, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
                stops = place[np.append(fresh[1:], len(place)) - 1] + 1
                segment, place, single = segment[fresh], place[fresh], single[fresh]
                hashes = np.zeros(len(fresh), np.int64)
                for i in np.flatnonzero(single):
                    part = np.frombuffer(texts[segment[i]], np.uint8)[place[i] : place[i] + window]
                    hashes[i] = Names(part).between(np.array([0]), np.array([window])).view(np.int64)[0]
                found.append((ids[segment], starts[segment] + place, starts[segment] + stops, hashes, ~single))
            columns = [pa.array(np.concatenate(parts)) for parts in zip(*found, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop", "window", "settled"])

        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += batch.nbytes
            if size >= SHARD_BYTES:
                rows = pa.concat_tables(held).combine_chunks()
                keys = np.array(rows.column("key"))
                last = int(np.searchsorted(keys, keys[-1]))  # the last gram may go on
                if last:
                    yield judged(rows.slice(0, last))
                held = [rows.slice(last)]
                size = held[0].nbytes
        if held and sum(table.num_rows for table in held):
            yield judged(pa.concat_tables(held).combine_chunks())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets, _, low, high, at, keys, rows = cut(batch)
            moved = ~standing(batch, offsets, at, keys, rows)
            repeated = covered(low[moved], high[moved], len(data))
            ranges, of = lists(batch.column("first"))
            for (start, stop), row in zip(((r["start"], r["stop"]) for r in ranges), of, strict=True):
                repeated[offsets[row] + start : min(offsets[row] + stop, offsets[row + 1])] = False
            starts = np.flatnonzero(repeated)
            gone = covered(starts, starts + window, len(data))
            begins = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
            begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            sums = [np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets]) for marks in (gone, begins)]
            rest, stops = data[~gone].tobytes(), np.concatenate(([0], np.cumsum(~gone)))[offsets].tolist()
            texts = [rest[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), *map(pa.array, sums), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "text"],
            )

    rows = parted_rows(docs)
    grams = (
        rows.mapInArrow(all_segments, "key long, content long, doc_id long, at int")
        .where("key is not null")  # as the join below implies, and the other use must match
        .groupBy("key")
        .agg(
            # One struct keeps both uses below alike, so Spark shuffles the segments once for both.
            F.struct(
                F.count("*").alias("many"),
                F.min("content").alias("least"),
                F.max("content").alias("most"),
                F.min("doc_id").alias("doc_id"),
                F.min_by("at", "doc_id").alias("at"),
            ).alias("gram")
        )
    )
    whole = listed(grams.where("gram.least = gram.most").select("gram.*"), "at", "whole")
    marked = rows.join(whole, "doc_id", "left")
    differing = grams.where("gram.least != gram.most").select(
        "key", (1 + F.col("gram.many") / SEGMENTS).cast("long").alias("shards"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    differing = (
        marked.mapInArrow(other_segments, "key long, doc_id long, at int")
        .withColumn("part", part)
        .join(differing, ["key", "part"])
    )
    marked = marked.join(listed(differing, F.shiftleft("shards", 31) + F.col("at"), "open"), "doc_id", "left")
    sharded = (
        marked.where("open is not null")
        .mapInArrow(open_segments, "key long, segment binary, doc_id long, start long, shards long")
        .withColumn("part", F.expr("pmod(xxhash64(segment), shards)"))
        .repartition("key", "part")
        .groupBy("key", "part", "segment", (F.col("shards") > 1).alias("spread"))
        .agg(F.min(F.struct("doc_id", "start")).alias("place"))
        .select("key", "segment", "spread", "place.*")
        .sortWithinPartitions("key")
    )
    first = (
        sharded.mapInArrow(first_in_shard, "doc_id long, start long, stop long, window long, settled boolean")
        .groupBy("window", F.when(F.col("settled"), F.struct("doc_id", "start")).alias("own"))
        .agg(F.min(F.struct("doc_id", "start", "stop")).alias("run"))
        .select("run.*")
    )
    first = listed(first, F.struct("start", "stop"), "first")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"
    return marked.join(first, "doc_id", "left").mapInArrow(kept, schema)
