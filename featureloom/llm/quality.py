"""Quality rules for documents: one threshold table, compiled into one Spark projection.

Every measure is an expression of built-in functions over the text, so a scan computes all of them row by row,
without user functions, joins or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text import once

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are with this be from at by not "
    "der die das und ist nicht von zu den mit ein eine dem im des für auf sich als "
    "le la les de et des du un une que qui dans en est pour pas sur par au ce "
    "el los las y del se por con no su para es al lo como más o"
).split()
LANGUAGES = ("en", "de", "fr", "es", "eng", "deu", "ger", "fra", "fre", "spa")  # codes of these languages


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies within [``least``, ``most``]; it is judged from ``from_words`` words on."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


#: Rules on the measures of :func:`measures`; ratios of a null or zero base are null and pass.
RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_words", "100 * n_repeat_words / nullif(n_words, 0)", most=20),
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=16),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.25),
    Rule("stop_words", "if(has_stop_words, n_stop_words / nullif(n_words, 0), null)", least=0.01, from_words=50),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
)


def _bound(value: Column, use) -> Column:
    """Evaluates ``value`` once for each row and hands it to ``use``, which may refer to it for every element."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of :data:`WINDOW` words that occur twice or more in the text."""

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))

        def repeats(rows: Column) -> Column:
            def at(row: Column, i: Column) -> Column:
                twin = (F.get(rows, i - 1)["value"] == row["value"]) | (F.get(rows, i + 1)["value"] == row["value"])
                return F.when(twin, row["at"])

            return F.sort_array(F.array_compact(F.transform(rows, at)))

        def width(starts: Column) -> Column:
            new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
            return F.aggregate(new, F.lit(0), lambda total, more: total + more)

        found = _bound(_bound(placed, repeats), width)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(found)

    windows = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashes = F.transform(windows, lambda word, i: F.xxhash64(word, *[words[i + k] for k in range(1, WINDOW)]))
    return _bound(hashes, count)


def measures(text: Column) -> dict[str, Column]:
    """The measures of a text that need no other measure; a null text counts as empty.

    Words are parted by ASCII white space and lines by line feeds. A repeated line holds a word and equals an
    earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    solid = F.translate(text, WHITE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != "")
    return {
        "word_chars": F.length(solid),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "words": once(F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")),
    }


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether :data:`STOP_WORDS` covers a document's language; without a ``lang``, whether half its characters are A-Z."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    latin = 2 * F.length(F.regexp_replace(text, "[^A-Za-z]", "")) >= F.col("word_chars")
    if "lang" not in docs.columns:
        return latin
    code = F.lower(F.regexp_extract(F.col("document.lang").cast("string"), "^[A-Za-z]*", 0))
    return F.when(F.coalesce(code, F.lit("")) == "", latin).otherwise(code.isin(*LANGUAGES))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Returns every input row as ``document``, its measures as longs and ``failed``, the names of the rules it breaks.

    Input columns of any name are safe inside ``document``. A null text has no words. Equal rows get equal verdicts.
    The stop-word rule passes documents in languages that its list does not cover.
    """
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("document"))
    rows = rows.select("document", *[column.alias(name) for name, column in measures(F.col("document.text")).items()])
    words = F.col("words")
    rows = rows.select(
        "document",
        F.size(words).cast("long").alias("n_words"),
        *[F.col(name).cast("long") for name in ("word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        once(_repeated_words(words).cast("long")).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    broken = [
        F.when((F.col("n_words") >= rule.from_words) & ~F.expr(rule.measure).between(rule.least, rule.most), rule.name)
        for rule in rules
    ]
    rows = rows.withColumn("has_stop_words", _has_stop_words(docs))
    return rows.withColumn("failed", F.array_compact(F.array(*broken))).drop("has_stop_words")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input rows that break no rule, unchanged."""
    return judge(docs, rules).where(F.size("failed") == 0).select("document.*")
