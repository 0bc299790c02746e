"""Texts that are hard on the text operators: endless runs, huge numbers, missing ids, wording that many share."""

import os
import re
import time

import pytest

from featureloom.llm import credentials, decontamination, packing, personal_data, substrings, suffixes, token_counts

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")

# Made-up addresses and numbers.
SHORT = [
    "a@b.co_x@y.com a@b.c-d@e.f @b.co a@b a@@b.co x@y.z.w. 1.2.3.4.5.6.7.8 1.2.3.4567 01.002.0003.255 256.1.1.1",
    "a.b@c.d@e.f@g.h,i@j.k1.2.3.4@l.m 9.9.9 +a@b.c%d@e.f 1..2.3.4 12.34.56.78x1.1.1.1",
]


@pytest.mark.parametrize("text", SHORT)
def test_strict_matches_are_those_of_the_plain_patterns(text):
    want = [("email", *m.span()) for m in EMAIL.finditer(text)]
    want += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
    assert [span for span in personal_data.strict_spans(text) if span[0] in ("email", "ip")] == want


@pytest.mark.parametrize(
    "text",
    [
        "1.2.3." + "4" * 5000,
        "0" * 5000 + "1.2.3.4",
        "漢" * 500_000 + "1" + "字" * 500_000,
        "7" * 300_000,
        "a" * 1_000_000 + " @ 1",
        "x@y.z " * 20_000,
        "1." * 300_000,
    ],
    ids=["long part", "leading zeros", "one digit", "digits", "letters", "addresses", "dots"],
)
def test_long_runs_take_linear_time(text):
    field = personal_data.trained_field(examples=20)
    before = time.process_time()
    spans = personal_data.personal_spans(text, field)
    assert time.process_time() - before < 20
    assert all(0 <= start < end <= len(text) for _, start, end in spans)
    if text.startswith("0"):
        assert ("ip", 0, len(text)) in spans


def test_known_secrets_are_walked_once():
    # Made-up checksums, then candidates between, across and after known spans.
    text = "\n".join(f"{i:032x}" for i in range(50_000))
    before = time.process_time()
    known = credentials.known_spans(text)
    assert len(known) == 50_000 and credentials.candidates(text, known) == []
    assert time.process_time() - before < 5
    text = "A" * 20 + "-" + "0a" * 12 + "-" + "B" * 20 + " " + "C" * 20
    assert credentials.candidates(text, [("hex", 21, 45)]) == [(0, 21), (45, 66), (67, 87)]
    assert credentials.candidates(text, [("assign", 30, 70), ("hex", 21, 45)]) == [(0, 21), (70, 87)]


@pytest.mark.parametrize("remove", [substrings.remove_repeated_passages, suffixes.remove_repeated_strings])
def test_texts_without_an_id_are_documents_of_their_own(spark, remove):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [(3, passage), (2**63 - 1, "x"), (None, passage + " end"), (None, None), (None, ""), *[(None, f"{i} alone") for i in range(2000)]]
    before = time.monotonic()
    rows = remove(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert time.monotonic() - before < 60
    assert len(rows) == len(texts) and {row.doc_id for row in rows} == {3, 2**63 - 1, None}
    shorter = [row for row in rows if row.n_removed]
    assert [(row.doc_id, len(row.text) < 10) for row in shorter] == [(None, True)]


def test_long_words_are_not_kept_in_memory():
    counts = token_counts.PieceCounts([("a", -1.0), ("b", -2.0)])
    assert counts["a" * 1000] == 1000 and counts["ab"] == 2 and list(counts) == ["ab"]
    words = decontamination.TemplateWords()
    assert words["a" * 1000] == words["A" * 1000] ^ 2 and not words
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    for i in range(12):
        text = f"{i} " + "漢字" * 500_000
        assert next(tokens.of([text])) == tokens.encode(text).tobytes()
    assert sum(map(len, [*tokens.known, *tokens.older])) <= 2 * packing.KNOWN_LETTERS + 2_000_000


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted((row.doc_id, row.item_id) for row in decontamination.find_leaks(docs, benchmark).collect())


def test_separate_pieces_of_an_item_are_no_leak(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    broken = [word if i % 9 < 8 else "other" for i, word in enumerate(words)]
    assert leaks(spark, [" ".join(words[20:33]), " ".join(broken), " ".join(words[20:32])], [" ".join(words)]) == [(0, 0)]


def test_items_of_a_few_words_are_reported_instead(spark):
    items = ["Paris", "Who painted the Mona Lisa?", None, "-- !"]
    assert leaks(spark, ["In Paris, nobody asked who painted the Mona Lisa", "Paris"], items) == [(0, 1)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {row.item_id for row in decontamination.short_items(benchmark).collect()} == {0, 2, 3}


def test_questions_made_mostly_of_numbers(spark):
    item = "What is 17 + 25 * 3 - 8 + 14 / 2 ?"
    assert leaks(spark, [item, "What is 18 + 26 * 4 - 9 + 15 / 5 ?", "It was 18 26 4 9 15 5 then"], [item]) == [(0, 0), (1, 0)]


def test_wording_that_many_items_share_gives_none_away(spark):
    ask = "answer the following question by choosing the best of the four options that are given below it"
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = [f"{ask} " + " ".join(f"{letter}{other}" for other in "rstuvwxyz") for letter in letters]
    texts = [ask, items[3], f"{ask} something else that no item asks for at all"]
    assert leaks(spark, texts, items) == [(1, 3)]
    assert leaks(spark, texts[:1], [*items, ask]) == [(0, len(items))]
