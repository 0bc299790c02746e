"""Finds benchmark questions in documents, also when their numbers, names or units were replaced.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of template words are matched
by a hash join. Matches that line up form one candidate, whose slots must be filled consistently: the same value in
the question always stands for the same value in the document.

Copies word for word are also matched by windows of the plain words, whatever their case: a placeholder depends on the
words around it, and a short question has no window to spare.

Wording that many questions share, such as "answer the following question", gives none of them away: an item is looked
for by its other windows, if it has any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.llm.components import saved
from featureloom.llm.text import Names, document_rows, original_id, slices

WINDOW = 8
LITERAL = 2  # words of a window that must be no placeholders
NAMES = 3  # placeholders of a window that may be names, which also stand for any word of a headline
SHORTEST = 4  # words of the shortest item looked for
SHARED = 20  # a window that more items of different wording hold is common wording
MATCHED = 13  # template words in a row that give a question away
BITMAP = 1 << 25
KNOWN = 400_000  # words whose template a task remembers
LONG = 50  # characters of the longest word remembered; texts without blanks are words of any size

UNITS = frozenset(
    "% percent km cm mm kg mg ml lb oz mph km/h miles mile feet foot inches inch meters metres liters litres grams "
    "hours hour minutes minute seconds second days day weeks week months month years year dollars dollar euros euro "
    "cents pounds degrees".split()
)
EDGES = re.compile(r"^[^\w%]+|[^\w%]+$")
NUMBER, UNIT, NAME = 1, 2, 3
HASH = np.uint64((1 << 60) - 1)


class TemplateWords(dict):
    """Words as numbers: a placeholder or 0 (2 bits), a hash, whether it is capitalised and whether it ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        core = EDGES.sub("", word)
        code = xxhash.xxh64_intdigest(core.lower().encode()) >> 4 | 4
        if any(map(str.isdigit, core)):
            code |= NUMBER << 60
        elif core.lower() in UNITS:
            code |= UNIT << 60
        code = (code << 2 | core[:1].isupper() << 1 | (word[-1] in ".!?:")) if core else 0
        if len(word) <= LONG:
            self[word] = code
        return code


def _windows(batch: pa.RecordBatch, known: TemplateWords, bitmap: np.ndarray | None, lengths: range | list[int]) -> Iterator[tuple]:
    """``(key, doc_id, start, slot values, plain, wording)`` of each text's windows; with a bitmap, only of keys marked in it.

    ``lengths`` are those of the plain windows. Without a bitmap, the texts are questions: one shorter than the usual
    window is a plain window as a whole.
    """
    words, ids, owners = [], [], []
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
        found = [word for word in text.split() if known[word]]
        words += found
        ids.append(doc_id)
        owners.append(len(found))
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    sizes = np.array(owners, np.int64)
    owner = np.repeat(np.arange(len(ids)), sizes)
    first = np.diff(owner, prepend=-1) > 0
    fresh = first | np.concatenate(([True], codes[:-1] & np.uint64(1) > 0))[: len(codes)]
    kinds, plain = codes >> np.uint64(62), codes >> np.uint64(2) & HASH
    kinds[(codes & np.uint64(2) > 0) & ~fresh & (kinds == 0)] = NAME
    slots = kinds > 0
    filled, named = (np.concatenate(([0], np.cumsum(marks))) for marks in (slots, kinds == NAME))
    templates, literals = Names(np.where(slots, kinds, plain)), Names(plain | HASH + np.uint64(1))
    begins = np.cumsum(sizes) - sizes
    wording = templates.between(begins, begins + sizes).view(np.int64)
    for length in (0, *lengths):
        size = length or WINDOW
        starts = np.arange(max(0, len(codes) - size + 1))
        starts = starts[owner[starts] == owner[starts + size - 1]]
        if not length:
            few = (filled[starts + size] - filled[starts] <= WINDOW - LITERAL) & (named[starts + size] - named[starts] <= NAMES)
            starts = starts[few]
        elif bitmap is None and length < WINDOW:
            starts = starts[sizes[owner[starts]] == length]
        keys = (literals if length else templates).between(starts, starts + size)
        if bitmap is not None:
            bits = (keys % np.uint64(BITMAP)).astype(np.int64)
            marked = bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0
            starts, keys = starts[marked], keys[marked]
            if 0 < length < WINDOW:  # a whole question: one place in each text is enough
                once = np.unique(np.stack([owner[starts].astype(np.uint64), keys]), axis=1, return_index=True)[1]
                starts, keys = starts[once], keys[once]
        owned = owner[starts]
        places = (starts - begins[owned]).tolist()
        for key, start, text, at, whole in zip(keys.view(np.int64).tolist(), starts.tolist(), owned.tolist(), places, wording[owned].tolist(), strict=True):
            values = [] if length else [EDGES.sub("", words[i]).lower() for i in range(start, start + size) if slots[i]]
            yield key, ids[text], at, values, length, whole


def windows(texts: DataFrame, bitmap=None, lengths: range | list[int] = range(1, WINDOW + 1)) -> DataFrame:
    """The template windows and plain windows of ``doc_id`` and ``text``.

    Each has its ``key``, ``doc_id``, ``start``, slot values ``slots``, its length ``plain`` (0 for template windows) and
    ``wording``, a hash of its text's template.
    """
    types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64())
    schema = pa.schema(list(zip(("key", "doc_id", "start", "slots", "plain", "wording"), types, strict=True)))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marked = TemplateWords(), None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        for batch in slices(batches):
            rows = list(_windows(batch, known, marked, lengths))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema=schema)

    return document_rows(texts).mapInArrow(found, "key long, doc_id long, start long, slots array<string>, plain long, wording long")


def _bitmap_of(asked: DataFrame) -> tuple[bytes, list[int]]:
    """Marks the windows' keys in a bitmap of fixed size (4 MB), in which documents look before they send a window.

    Also returns the lengths of the plain windows, as documents need no others.
    """
    bit = F.pmod(F.conv(F.hex("key"), 16, 10).cast("decimal(20,0)"), F.lit(BITMAP)).cast("long")
    parts = asked.select(bit.alias("bit"), "plain").groupBy(F.shiftright("bit", 15).alias("part"))
    marks, lengths = np.zeros((BITMAP >> 15, 4096), np.uint8), set()
    bits = F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")
    for row in parts.agg(bits, F.collect_set("plain").alias("lengths")).toLocalIterator():
        marks[row.part] = np.frombuffer(row.bits, np.uint8)
        lengths.update(row.lengths)
    return marks.tobytes(), sorted(lengths - {0})


def item_words(text: Column | str) -> Column:
    """The number of words of a text that hold a letter or digit; a null text has none."""
    parts = F.filter(F.split(text, r"(?U)\s+"), lambda word: word.rlike(r"(?U)[\w%]"))
    return F.coalesce(F.size(parts), F.lit(0))


def short_items(benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The benchmark items of fewer than ``shortest`` words: they are not looked for, as clean texts hold them too."""
    return benchmark.where(item_words(benchmark["text"]) < shortest)


def telling_windows(items: DataFrame, shared: int = SHARED) -> DataFrame:
    """The windows that give items away, by ``key``: ``item_id``, ``at``, ``asked``, ``plain``, ``place`` and ``needed``.

    ``place`` numbers the windows of an item and kind, and ``needed`` is how many must be found side by side. Windows
    held by more than ``shared`` items of different wording are left out, unless an item has no others.
    """
    asked = windows(items).select(
        "key", F.col("doc_id").alias("item_id"), F.col("start").alias("at"), F.col("slots").alias("asked"), "plain", "wording"
    )
    kind = ["item_id", "wording", F.col("plain") > 0]
    holders = asked.groupBy("key").agg((F.count_distinct("wording") > shared).alias("common"))
    placed = asked.withColumn("place", F.dense_rank().over(Window.partitionBy(*kind).orderBy("at"))).join(holders, "key")
    telling = placed.withColumn("all_common", F.min("common").over(Window.partitionBy(*kind))).where("all_common or not common")
    # Places side by side keep their distance to their rank.
    row = F.col("place") - F.dense_rank().over(Window.partitionBy(*kind).orderBy("place"))
    telling = telling.withColumn("row", row)
    side_by_side = F.max("place").over(Window.partitionBy(*kind, "row")) - F.min("place").over(Window.partitionBy(*kind, "row")) + 1
    telling = telling.withColumn("side_by_side", side_by_side)
    needed = F.least(F.max("side_by_side").over(Window.partitionBy(*kind)), F.lit(MATCHED - WINDOW + 1))
    return telling.select("key", "item_id", "at", "asked", "plain", "place", needed.alias("needed"))


def _in_a_row(places: str, needed: str) -> Column:
    """Whether ``needed`` numbers of a sorted list without repeats follow each other."""
    ahead = F.col(needed) - 1
    return F.coalesce(F.exists(F.transform(places, lambda place, i: F.get(places, i + ahead) == place + ahead), lambda met: met), F.lit(False))


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST, shared: int = SHARED) -> DataFrame:
    """Returns ``doc_id``, ``item_id``, ``n_windows`` and ``n_changed`` for each document that holds a benchmark item.

    An item counts as held if 13 or more of its template words (or all, if it has fewer) stand in a row in the document
    or as many of its plain words do, whatever their case, and its slots are filled consistently there. An item of fewer
    than 8 words is held where all its plain words stand in a row, and one of fewer than ``shortest`` never is (see
    :func:`short_items`). Wording that more than ``shared`` items have in common does not count, unless an item has no
    other. ``n_windows`` is the number of its windows found in the best place, and ``n_changed`` the number of slot values
    that differ there. Null texts hold nothing, and items without words are never held; repeated rows give the same
    result as one, and null ids are kept as one document or item.
    """
    items = benchmark.where(item_words(benchmark["text"]) >= shortest).select(benchmark["item_id"].alias("doc_id"), "text")
    asked = saved(telling_windows(items, shared))
    marks, lengths = _bitmap_of(asked)
    bitmap = docs.sparkSession.sparkContext.broadcast(marks)
    met = windows(docs, bitmap, lengths).drop("plain", "wording").join(asked, "key")
    pairs = F.arrays_zip(F.col("asked"), F.col("slots").alias("slots"))
    kinds = {"templates": F.col("plain") == 0, "literals": F.col("plain") > 0}
    placed = met.groupBy("doc_id", "item_id", (F.col("start") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled"),
        *[F.array_sort(F.collect_set(F.when(kind, F.col("place")))).alias(name) for name, kind in kinds.items()],
        *[F.max(F.when(kind, F.col("needed"))).alias(f"needed_{name}") for name, kind in kinds.items()],
    )
    values = F.array_distinct(F.transform("filled", lambda pair: pair["asked"]))
    changed = F.size(F.filter("filled", lambda pair: pair["asked"] != pair["slots"]))
    alike, copied = [_in_a_row(name, f"needed_{name}") for name in kinds]
    held = placed.where(F.size(values) == F.size("filled")).withColumns({"alike": alike, "copied": copied}).where("alike or copied")
    found = F.when(F.col("alike"), F.size("templates")).otherwise(F.size("literals")).cast("long")
    place = F.struct("alike", found.alias("n_windows"), (-changed).alias("same"))
    best = held.groupBy("doc_id", "item_id").agg(F.max(place).alias("best"))
    return best.select(
        original_id(), original_id("item_id").alias("item_id"), "best.n_windows", (-F.col("best.same")).cast("long").alias("n_changed")
    )
