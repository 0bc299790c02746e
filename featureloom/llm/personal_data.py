"""Personal data in documents: strict patterns, and a semi-Markov conditional random field for looser writings.

The field looks at neighbouring chunks (words that hold a digit or an at sign). Features describe whole spans of up
to five chunks, such as digit groups, check sums and separators. Dynamic programming then picks the best division of
all chunks into entities and other text, so boundaries and kinds are chosen together.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featureloom.llm.text import document_rows, original_id, slices

KINDS = ("email", "ip", "card", "phone")
# Possessive runs keep the search linear on texts without blanks. An address is looked for at the end of a run.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]++")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

MARKED = re.compile(r"[0-9@]")
CHUNKS = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
OUTER = ".,;:!?\"'<>[]{}"
LONGEST = 5  # chunks in an entity
EXAMPLES = 600


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def fits_byte(part: str) -> bool:
    """Whether a run of decimal digits, of any length, is at most 255."""
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Mail addresses from left to right; one never begins inside the one before."""
    end = 0
    for run in LOCAL.finditer(text):
        start = max(run.start(), end)
        if start < run.end() and text.startswith("@", run.end()) and (domain := DOMAIN.match(text, run.end())):
            end = domain.end()
            yield "email", start, end


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the strict patterns, leftmost and not overlapping within each kind; those that fail a check are dropped."""
    if not MARKED.search(text):
        return []
    found = list(emails(text)) if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(fits_byte, m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


def features(span: str, before: str, chunks: int) -> np.ndarray:
    """What is true of a whole span, given the word before it."""
    digits, groups = digits_of(span), [len(group) for group in re.findall("[0-9]+", span)]
    letters, parts = re.search(r"[^\W\d_]", span) is not None, span.split(".")
    tests = [
        True,
        chunks > 1,
        chunks > 2,
        "@" in span,
        re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[^\W\d_]{2,}", span) is not None,
        letters,
        len(parts) == 4 and all(part.isdecimal() and fits_byte(part) for part in parts),
        *(low <= len(digits) <= high for low, high in ((0, 6), (7, 8), (9, 11), (12, 12), (13, 15), (16, 19))),
        len(digits) > 19,
        13 <= len(digits) <= 19 and passes_luhn(digits),
        len(groups) > 2 and set(groups[:-1]) == {4},
        groups[-3:] == [3, 3, 4],
        len(groups) == 1,
        span.startswith("+"),
        "(" in span and ")" in span,
        "-" in span,
        any(mark in span for mark in "/:,=$%#_"),
        re.fullmatch(r"(?i)(tele)?phone|tel|call|mobile|fax|cell", before.strip(OUTER)) is not None,
        re.fullmatch(r"(?i)card|visa|mastercard|amex", before.strip(OUTER)) is not None,
    ]
    return np.array(tests, float)


class SpanField:
    """A semi-Markov conditional random field over chunks; kind 0 is other text, one chunk at a time."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS) + 1, len(features("0", "", 1))))

    @staticmethod
    def table(text: str, chunks: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
        """The features of every span of chunks [i, j) that is short enough."""
        table = {}
        for i, (start, _) in enumerate(chunks):
            before = (text[max(0, start - 20) : start].split() or [""])[-1]
            for j in range(i + 1, min(i + LONGEST, len(chunks)) + 1):
                table[i, j] = features(text[start : chunks[j - 1][1]].strip(OUTER), before, j - i)
        return table

    def scores(self, table: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
        scored = dict(zip(table, np.stack(list(table.values())) @ self.weights.T, strict=True))
        for (i, j), row in scored.items():
            if j > i + 1:
                row[0] = -np.inf
        return scored

    def best(self, table: dict[tuple[int, int], np.ndarray]) -> list[tuple[int, int, int]]:
        """The division (start chunk, end chunk, kind) of highest total score."""
        scored, size = self.scores(table), max(j for _, j in table)
        top, back = [0.0] + [-np.inf] * size, [(0, 0)] * (size + 1)
        for (i, j), row in sorted(scored.items()):
            kind = int(row.argmax())
            if top[i] + row[kind] > top[j]:
                top[j], back[j] = top[i] + row[kind], (i, kind)
        spans, end = [], size
        while end:
            start, kind = back[end]
            spans.append((start, end, kind))
            end = start
        return spans[::-1]

    def slope(self, table: dict[tuple[int, int], np.ndarray], truth: list[tuple[int, int, int]]) -> np.ndarray:
        """The gradient of the log likelihood: features of the true division less those expected."""
        scored, size = self.scores(table), max(j for _, j in table)
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0
        for (i, j), row in sorted(scored.items()):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + np.logaddexp.reduce(row))
        for (i, j), row in sorted(scored.items(), reverse=True):
            behind[i] = np.logaddexp(behind[i], behind[j] + np.logaddexp.reduce(row))
        slope = np.zeros_like(self.weights)
        for (i, j), row in scored.items():
            slope -= np.outer(np.exp(ahead[i] + row + behind[j] - ahead[size]), table[i, j])
        for i, j, kind in truth:
            slope[kind] += table[i, j]
        return slope

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 8, rate: float = 0.2) -> None:
        """Climbs the likelihood of labelled passages, one after another."""
        tables = [(self.table(text, [m.span() for m in CHUNKS.finditer(text)]), truth) for text, truth in examples]
        for turn in range(rounds):
            for table, truth in tables:
                self.weights += rate / (1 + turn) * (self.slope(table, truth) - 1e-3 * self.weights)


def labelled_passages(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Passages made by rule, with their true divisions: personal data in loose writings among plain numbers."""
    draw = random.Random(seed)

    def number(size: int) -> str:
        return str(draw.randint(1, 9)) + "".join(draw.choices("0123456789", k=size - 1))

    def card() -> str:
        digits = number(15)
        digits += next(last for last in "0123456789" if passes_luhn(digits + last))
        return draw.choice((" ", "-", ".", "")).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, middle, line = number(3), number(3), number(4)
        return draw.choice(("", "", "+1 ", "1-")) + draw.choice((f"({area}) {middle}-{line}", f"{area}-{middle}-{line}", f"{area}.{middle}.{line}"))

    def plain() -> str:
        n = draw.randint(1, 3000)
        return draw.choice((f"{n}", f"{n % 99}.{n % 7}", f"{n % 24}:30", f"20{n % 30:02}-{n % 12 + 1:02}-11", f"${n},000", f"v{n % 9}.{n % 7}.1", f"#{number(8)}", number(20), f"no.{n}", f"x{n}@", f"{n}%", number(12), f"{draw.getrandbits(160):040x}"))

    def email() -> str:
        return f"{draw.choice(('ann', 'j.doe', 'li_wu'))}{draw.randint(0, 99)}@{draw.choice(('mail', 'post1'))}.{draw.choice(('org', 'example.com'))}"

    makers = (plain, email, lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)), card, phone)
    examples = []
    for _ in range(count):
        text, truth, at = "", [], 0
        for _ in range(draw.randint(1, 4)):
            kind = draw.choice((0, 0, 0, 1, 2, 3, 4))
            value = makers[kind]()
            size = len(value.split())
            truth.append((at, at + size, kind))
            at += size
            text += draw.choice(("", "", "call ", "card ", "of ")) + value + draw.choice((" ", ", ", ". "))
        examples.append((text, truth))
    return examples


def trained_field(examples: int = EXAMPLES) -> SpanField:
    """A field fitted to ``examples`` labelled passages."""
    field = SpanField()
    field.fit(labelled_passages(examples, seed=1))
    return field


def personal_spans(text: str, field: SpanField) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in a text, by kind and then start; strict matches win over others."""
    found = strict_spans(text)
    if MARKED.search(text):
        runs: list[list[tuple[int, int]]] = []
        for m in CHUNKS.finditer(text):
            if runs and text[runs[-1][-1][1] : m.start()] == " ":
                runs[-1].append(m.span())
            else:
                runs.append([m.span()])
        strict = sorted((start, end) for _, start, end in found)
        starts, reach = [start for start, _ in strict], [0, *accumulate((end for _, end in strict), max)]
        for run in runs:
            for i, j, kind in field.best(field.table(text, run)):
                if kind:
                    start, end = run[i][0], run[j - 1][1]
                    start += len(text[start:end]) - len(text[start:end].lstrip(OUTER))
                    end = start + len(text[start:end].rstrip(OUTER))
                    if reach[bisect_left(starts, end)] <= start:  # no strict match overlaps it
                        found.append((KINDS[kind - 1], start, end))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """Returns ``doc_id`` and ``spans``, one row for each input row.

    A span has a ``kind`` (email, ip, card or phone), ``start`` and ``end`` (characters, end exclusive), and ``strict``:
    whether a strict pattern found it. A null text has no spans.
    """
    field = field or trained_field()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "strict")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True))))
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                strict = set(strict_spans(text))
                rows.append([dict(zip(names, (*span, span in strict), strict=True)) for span in personal_spans(text, field)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>"
    return document_rows(docs).mapInArrow(scanned, schema).select(original_id(), "spans")
