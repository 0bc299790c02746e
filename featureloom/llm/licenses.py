"""License scans with a positional index of rare words, in built-in functions only.

Each template (a short phrase or a notice) is filed under its rarest words, with their positions. A document's
words are looked up in that index; a hit fixes where the template would start. The template's key phrase must stand
there in full, and the other words near their relative positions: a notice may have a few words more or fewer.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.text import document_rows, once, original_id

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RARE = 2  # words that each template is filed under
AGREEMENT = 0.8  # share of a notice's words that must stand in place
SHIFT = 3  # words by which parts of a notice may be out of place


@dataclass(frozen=True)
class Template:
    """A license text; ``key`` must stand in it in full, the rest may differ in part."""

    label: str
    text: str
    key: str
    base: bool = False


#: Phrases that name a license by themselves.
PHRASES = (
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("cc-by", "creative commons attribution", "creative commons attribution"),
)

#: Opening sentences of common notices, which often stand without the license's name.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        "permission to use copy modify",
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        "gnu general public license as published by",  # the lesser and Affero licenses differ here only
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "use this file except in compliance with the license",
    ),
)
TEMPLATES = PHRASES + NOTICES


def _index(templates: tuple[Template, ...]) -> dict[str, list[tuple[int, int]]]:
    """Each template's words of highest inverse document frequency, with (template number, position in it)."""
    texts = [template.text.split() for template in templates]
    held_by = Counter(word for text in texts for word in set(text))
    index: dict[str, list[tuple[int, int]]] = {}
    for number, text in enumerate(texts):
        weight = {word: log(len(texts) / held_by[word]) for word in text}
        rarest = sorted(weight, key=lambda word: (-weight[word], text.index(word)))
        for word in rarest[: 1 if templates[number].key == templates[number].text else RARE]:
            index.setdefault(word, []).extend((number, at) for at, other in enumerate(text) if other == word)
    return index


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Returns ``doc_id``, ``n_words`` and ``places``, one row for each input row.

    A place holds the template's ``label``, whether it is a ``base`` phrase, its first word's position (from 0) and
    the ``score``, the share of the template's words that stand in place. A-Z are lower-cased; words are runs of
    digits, letters and characters beyond ASCII. A null or wordless text has no places; places are in no order.
    """
    index = _index(templates)
    texts = [template.text.split() for template in templates]
    postings = F.create_map(
        *[
            column
            for word, places in index.items()
            for column in (
                F.lit(word),
                F.array(*[F.struct(F.lit(n).alias("template"), F.lit(at).alias("at")) for n, at in places]),
            )
        ]
    )
    details = F.array(
        *[
            F.struct(
                F.lit(template.label).alias("label"),
                F.lit(template.base).alias("base"),
                F.array(*map(F.lit, text)).alias("words"),
                F.array(*map(F.lit, template.key.split())).alias("key"),
                F.lit(len(re.search(rf"^(.*?)\b{template.key}\b", template.text)[1].split())).alias("key_at"),
                F.lit(0 if template.key == template.text else SHIFT).alias("shift"),
            )
            for template, text in zip(templates, texts, strict=True)
        ]
    )
    rows = document_rows(docs)
    words = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))
    rows = rows.select("doc_id", once(words).alias("words"))
    hits = F.array_compact(
        F.transform(
            "words", lambda word, i: F.when(word.isin(list(index)), F.struct(word.alias("word"), i.alias("at")))
        )
    )
    rows = rows.select("doc_id", "words", once(hits).alias("hits"))

    def started(hit: Column) -> Column:
        return F.transform(
            postings[hit["word"]],
            lambda posting: F.struct(posting["template"].alias("template"), (hit["at"] - posting["at"]).alias("start")),
        )

    def near(start: Column, size: Column, shift: Column) -> Column:
        """The words from ``shift`` before a place to ``shift`` after its end."""
        first = F.greatest(start - shift, F.lit(0))
        return F.slice("words", first + 1, F.greatest(start + size + shift - first, F.lit(0)))

    def anchored(candidate: Column) -> Column:
        """The candidate with the start that its key phrase gives, or null: all hits of one notice then agree."""
        detail = details[candidate["template"]]
        shifts = F.sequence(-detail["shift"], detail["shift"])
        starts = F.transform(shifts, lambda shift: candidate["start"] + shift)
        held = F.filter(
            starts,
            lambda start: (start + detail["key_at"] >= 0)
            & (near(start + detail["key_at"], F.size(detail["key"]), F.lit(0)) == detail["key"]),
        )
        return F.when(F.size(held) > 0, F.struct(candidate["template"].alias("template"), F.get(held, F.lit(0)).alias("start")))

    def weighed(candidate: Column) -> Column:
        detail = details[candidate["template"]]
        place = candidate["start"]
        same = F.filter(detail["words"], lambda word, i: F.array_contains(near(place + i, F.lit(1), detail["shift"]), word))
        return F.struct(
            detail["label"].alias("label"),
            detail["base"].alias("base"),
            F.greatest(place, F.lit(0)).cast("long").alias("start"),
            (F.size(same) / F.size(detail["words"])).alias("score"),
        )

    rows = rows.select("doc_id", "words", once(F.array_distinct(F.array_compact(F.transform(F.flatten(F.transform("hits", started)), anchored)))).alias("found"))
    places = F.filter(F.transform("found", weighed), lambda place: place["score"] >= AGREEMENT)
    return rows.select(original_id(), F.size("words").cast("long").alias("n_words"), F.array_distinct(places).alias("places"))
