"""Secret scans: known credential formats, and a small character network that judges all other key-like strings.

The network reads each candidate with the text around it. It is trained on labelled findings made by rule, then
calibrated on held-out ones, where the threshold is set so that the wanted share of secrets is still found.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text import document_rows, original_id, slices

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # shorter runs would be dropped anyway
LETTER = re.compile(r"[A-Za-z]")
SHORTEST = 16
KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

BEFORE, INSIDE, AFTER = 16, 32, 4
WIDTH, FILTERS = 5, 16
EXAMPLES, RECALL = 4000, 0.98
#: Character classes that the network tells apart; any other character is one more class.
CLASSES = ("aeiou", "bcdf", "ghjklmnpqrstvwxyz", "AEIOU", "BCDF", "GHJKLMNPQRSTVWXYZ", "0123456789", "+/", "_-", ".", "=:", "\"'`", " \n\t", "@")
CLASS_OF = {character: number for number, group in enumerate(CLASSES) for character in group}
DEPTH = len(CLASSES) + 2  # with other characters, and places past the text's ends


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Credentials of known formats, leftmost and not overlapping within each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """What known spans leave of runs of key characters: parts of 16 or more characters, letters among them."""
    taken: list[list[int]] = []
    for _, start, stop in sorted(known, key=lambda span: span[1]):
        if taken and start <= taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], stop)
        else:
            taken.append([start, stop])
    found, ahead = [], 0
    for run in KEY_LIKE.finditer(text):
        at, end = run.span()
        while ahead < len(taken) and taken[ahead][0] < end:
            start, stop = taken[ahead]
            if at < stop:
                found.append((at, start))
                at = stop
            if stop > end:  # it may reach into the next run
                break
            ahead += 1
        found.append((at, end))
    return [(start, end) for start, end in found if end - start >= SHORTEST and LETTER.search(text, start, end)]


def views(start: int, end: int) -> list[tuple[int, int]]:
    """Cuts a candidate into overlapping views of the network's width, so that each key fills half a view at least."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, INSIDE // 2), last)]


def encoded(text: str, start: int, end: int) -> np.ndarray:
    """The character classes of a view and of the text around it."""
    inside = text[start:end]
    parts = ((text[max(0, start - BEFORE) : start], BEFORE, True), (inside, INSIDE, False), (text[end : end + AFTER], AFTER, False))
    codes: list[int] = []
    for part, size, right in parts:
        own = [CLASS_OF.get(character, len(CLASSES)) for character in part]
        rest = [DEPTH - 1] * (size - len(own))
        codes += rest + own if right else own + rest
    return np.array(codes, np.int8)


def labelled_findings(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Encoded findings made by rule, and whether each is a secret.

    Secrets are random strings in common key formats, some of them inside a path or link; the others are host names,
    files, versions, dates, links and compound words, which look key-like but mean something. Long findings give one
    row for each view; views that hold only a small piece of a secret are left out.
    """
    draw = random.Random(seed)
    alnum = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    syllables = "an ble con der en ing ion ka lo mi ne or pa que re sa ti tion ver za".split()

    def word() -> str:
        return "".join(draw.choices(syllables, k=draw.randint(1, 4)))

    def key() -> str:
        alphabet = draw.choice((alnum, alnum + "+/", alnum + "_-", alnum[26:], "0123456789abcdef", alnum[:52]))
        prefix = draw.choice(("", "", "", "sk_live_", "ghp_", "xoxb-", "pk_", "key-"))
        return prefix + "".join(draw.choices(alphabet, k=draw.randint(20, 64)))

    def plain() -> str:
        n = draw.randint(0, 9999)
        return draw.choice(
            (
                f"{word()}{n % 10}.{word()}.{draw.choice(('com', 'org', 'net'))}",
                f"{word()}_{word()}_{word()}_{n}.{draw.choice(('txt', 'py', 'png'))}",
                f"{word()}/{word()}/{word()}-{n % 30}.{n % 7}",
                f"20{n % 30:02}-{n % 12 + 1:02}-{n % 28 + 1:02}-{word()}-{word()}",
                f"{word()}-{word()}-{word()}-{n}",
                f"www.{word()}{word()}.com/{n}",
                f"{word()}{word()}{word()}{word()}{n % 100}",
                f"{word()}{word()}{word()}{word()}",
                "".join(word().capitalize() for _ in range(4)),
                draw.choice(("", "_")).join(word().upper() for _ in range(4)),
                f"{word()}-{word()}-{word()}-{word()}",
                path() + f"{word()}.html",
            )
        )

    def path() -> str:
        return draw.choice(("", "/", "www.")) + "".join(word() + draw.choice("///.-_") for _ in range(draw.randint(2, 8)))

    rows, labels = [], []
    while len(rows) < count:
        secret = draw.random() < 0.5
        token, ahead, behind = key() if secret else plain(), "", ""
        if len(token) < SHORTEST:
            continue
        if secret and draw.random() < 0.3:
            ahead, behind = path() + draw.choice(("/", "/", "=")), "/" + path() + word()
        before = " ".join(word() for _ in range(4)) + draw.choice((" ", " ", " (", ' "', ": ", "=", "@" if not secret else " "))
        text = before + ahead + token + behind + draw.choice((" ", ", ", ".\n", '" ')) + word()
        first = len(before) + len(ahead)
        for start, end in views(len(before), first + len(token) + len(behind)):
            shared = min(end, first + len(token)) - max(start, first)
            if shared >= SHORTEST or shared <= 0:
                rows.append(encoded(text, start, end))
                labels.append(secret and shared > 0)
    return np.stack(rows[:count]), np.array(labels[:count], float)


class CharacterNetwork:
    """One convolution over character classes, its strongest and mean responses, and a logistic output."""

    def __init__(self, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.2, 2 * FILTERS), np.zeros(1)]
        self.scale, self.threshold = 1.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        marks = np.eye(DEPTH, dtype=np.float32)[codes]
        views = np.concatenate([marks[:, i : marks.shape[1] - WIDTH + 1 + i] for i in range(WIDTH)], axis=2)
        response = np.maximum(views @ self.weights[0] + self.weights[1], 0)
        pooled = np.concatenate([response.max(1), response.mean(1)], axis=1)
        return views, response, pooled, pooled @ self.weights[2] + self.weights[3]

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 6, batch: int = 100, rate: float = 0.01) -> None:
        """Minimises the logistic loss by Adam steps."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        order, step = np.random.default_rng(2), 0
        for _ in range(rounds):
            for rows in np.array_split(order.permutation(len(codes)), len(codes) // batch):
                views, response, pooled, score = self._forward(codes[rows])
                error = (1 / (1 + np.exp(-score)) - labels[rows]) / len(rows)
                back = np.outer(error, self.weights[2])
                strongest = np.arange(response.shape[1])[:, None] == response.argmax(1)[:, None]
                flow = (strongest * back[:, None, :FILTERS] + back[:, None, FILTERS:] / response.shape[1]) * (response > 0)
                slopes = [np.tensordot(views, flow, ((0, 1), (0, 1))), flow.sum((0, 1)), pooled.T @ error, error.sum(keepdims=True)]
                step += 1
                for weight, slope, (mean, square) in zip(self.weights, slopes, moments, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float = RECALL) -> None:
        """Scales the scores to fit held-out labels; the threshold is even odds, or lower if ``recall`` asks for it."""
        score = self._forward(codes)[-1]
        scales = np.geomspace(0.1, 10, 41)
        self.scale = min(scales, key=lambda s: np.logaddexp(0, np.where(labels > 0, -s, s) * score).mean())
        self.threshold = min(0.5, float(np.quantile(self.probability(codes)[labels > 0], 1 - recall)))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scale * self._forward(codes)[-1]))


def trained_network(examples: int = EXAMPLES, recall: float = RECALL) -> CharacterNetwork:
    """A network fitted to ``examples`` findings and calibrated on half as many others."""
    network = CharacterNetwork()
    network.fit(*labelled_findings(examples, seed=1))
    network.calibrate(*labelled_findings(examples // 2, seed=2), recall)
    return network


def secret_spans(texts: list[str], network: CharacterNetwork) -> list[list[tuple[str, int, int]]]:
    """For each text, ``(kind, start, end)`` of its secrets, by start and then kind."""
    found = [known_spans(text) for text in texts]
    seen = [(i, run, view) for i, text in enumerate(texts) for run in candidates(text, found[i]) for view in views(*run)]
    last = None
    for at in range(0, len(seen), 4096):
        part = seen[at : at + 4096]
        judged = network.probability(np.stack([encoded(texts[i], *view) for i, _, view in part]))
        for (i, run, (start, end)), probability in zip(part, judged, strict=True):
            if probability >= network.threshold:
                if last == (i, run) and start <= found[i][-1][2]:
                    start = found[i].pop()[1]
                found[i].append(("learned", start, end))
                last = i, run
    return [sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))) for spans in found]


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """Returns ``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive), one row for each input row.

    Kinds are ``assign``, ``access`` and ``hex`` for known formats, and ``learned`` for what the network finds among
    strings of 16 or more key characters. A null text has no spans, repeated rows are judged alike, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    network = network or trained_network()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            spans = secret_spans(batch.column("text").to_pylist(), network)
            named = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return document_rows(docs).mapInArrow(scanned, schema).select(original_id(), "spans")


def redact_secrets(docs: DataFrame, network: CharacterNetwork | None = None, mark: str = "[secret]") -> DataFrame:
    """The input rows with every secret in ``text`` replaced by ``mark``; other columns, and null texts, stay as they are."""
    network = network or trained_network()

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(secret_spans([text or "" for text in texts], network)):
                pieces, at = [], 0
                for _, start, end in spans:
                    if end > at:
                        pieces += [texts[i][at:start], mark] if start >= at else []
                        at = end
                if spans:
                    texts[i] = "".join(pieces) + texts[i][at:]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redacted, docs.schema)
