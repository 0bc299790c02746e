"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

How full a sequence gets depends on lengths alone, so best fit decreasing runs over counts for each length, of
which there are no more than tokens in a sequence. The plan gives each length's documents, by rank, their slots;
documents then take their slots by that rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featureloom.llm.components import saved
from featureloom.llm.text import document_rows, slices

SIZE = 2048
END = 0
DEALT = 256  # documents of one length are ranked in this many parts
KNOWN = 400_000  # a worker remembers the tokens of as many words, and of as many that it met before those
KNOWN_LETTERS = 8_000_000  # or fewer words, if they have more characters; texts without blanks are words of any size
TOGETHER = 4096  # words tokenized in one call


class WordTokens:
    """Token ids, as little-endian 32-bit bytes, of whole texts, put together from those of their words.

    Byte-level tokenizers split a text at every blank between other characters, so a text's ids are those of its
    words with the blank before them, end to end. Each word is tokenized once, together with others new beside it.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write a blank as "Ġ".
        self.after_blank = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = 0  # in known words

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[str]) -> None:
        """Makes all ``words`` known but those with white space at an end, which may melt with the blank beside it."""
        if len(self.known) >= KNOWN or self.letters >= KNOWN_LETTERS:
            self.known, self.older, self.letters = {}, self.known, 0
        met = words.difference(self.known)
        self.letters += sum(map(len, met))
        self.known.update({word: self.older[word] for word in met if word in self.older})
        fresh = [word for word in met.difference(self.known) if word and word == word.strip()]
        for some in batched(fresh, TOGETHER):
            ids = self.encode(" " + " ".join(some))
            starts = (4 * np.flatnonzero(self.after_blank[ids])).tolist()
            ids = ids.tobytes()
            self.known.update(zip(some, (ids[a:b] for a, b in pairwise([*starts, len(ids)])), strict=True))

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        parted = [text.split(" ") for text in texts]
        self.learn(set().union(*(words[1:] for words in parted)))
        for text, words in zip(texts, parted, strict=True):
            ids = None if any(token in text for token in self.special) else [*map(self.known.get, words[1:])]
            if ids is None or None in ids:
                yield self.encode(text).tobytes()
            else:
                yield self.encode(words[0]).tobytes() + b"".join(ids)


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One tokenizer for all tasks of a Python worker, with the words that it has met."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end: int = END) -> DataFrame:
    """Tokenizes documents and cuts the long ones: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    The token ``end`` closes each document. Documents of more than ``size`` tokens are cut into pieces of ``size``
    tokens, of which the first may be shorter. ``ids`` holds little-endian unsigned 32-bit numbers. A null text
    counts as empty: one piece that holds ``end`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB, whatever the input

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        known, close = word_tokens(tokenizer.value), np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), known.of(batch.column("text").to_pylist()), strict=True):
                ids += close
                total = len(ids) // 4
                stops = range((total - 1) % size + 1, total + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size)
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
            columns = [list(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return document_rows(docs).mapInArrow(cut, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(2**63 - 1)))


def plan(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int]]:
    """Packs ``counts[length]`` items of each length, longest first, each where it leaves the least room.

    Returns runs ``(length, first rank, first sequence, offset)``: from that rank on, up to the length's next run,
    items of the length take one sequence after another, at that offset.
    """
    runs: list[tuple[int, int, int, int]] = []
    rooms: list[int] = []  # amounts of free room, ascending; at each, runs of sequences: (first, how many)
    free: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                insort(rooms, room)
                free[room] = []
            free[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, many = size, opened, -(-left // (size // length))
                opened += many
            each = room // length
            full = min(many, left // each)
            rest = min(left - full * each, each) if full < many else 0
            for slot in range(each):
                taken = full + (slot < rest)
                if taken:
                    runs.append((length, rank, first, size - room + slot * length))
                    rank += taken
            left -= full * each + rest
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), many - full - bool(rest))
    return runs


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and a ``length`` of 1 to ``size``.

    Sequences are filled from offset 0 without gaps. Other columns are carried along; equal rows are packed once each.
    """
    pieces = saved(pieces)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(DEALT)).alias("part")
    sizes = pieces.groupBy("length", part).agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.withColumn("before", F.coalesce(F.sum("many").over(before), F.lit(0))))
    counts = {row.length: row.many for row in sizes.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    if any(not 1 <= length <= size for length in counts):
        raise ValueError(f"lengths must be 1 to {size}")
    runs = np.array(sorted(plan(counts, size)), np.int64).reshape(-1, 4)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (np.array(batch.column(name)) for name in ("length", "rank"))
            _, first_rank, sequence, offset = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"sequence_id": pa.array(sequence + rank - first_rank), "offset": pa.array(offset)}
            del columns["rank"]
            yield pa.RecordBatch.from_pydict(columns)

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    # At most size * DEALT rows, whatever the input.
    ranked = pieces.withColumn("part", part).join(F.broadcast(sizes.drop("many")), ["length", "part"])
    ranked = ranked.withColumn("rank", F.row_number().over(order) - 1 + F.col("before"))
    schema = pieces.limit(0).withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.select(*pieces.columns, "rank").mapInArrow(placed, schema)
