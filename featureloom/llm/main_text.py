"""The main text of web pages: the stretch of a page where words outweigh tags.

Reading a page from start to end, every word scores 1 and every tag costs what labelled pages say: little for tags that
stand in articles, up to :data:`DEAREST` words for tags of menus and page frames. The main text is the contiguous
stretch with the greatest sum, found in one pass. Pages that mark their article by an ``article`` or ``main`` element
serve as the labelled ones. Elements that name themselves as no part of the text (menus, adverts, forms, ...) are
skipped wherever they stand, also inside the stretch.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED = 2000
CHEAPEST, USUAL, DEAREST = 0.05, 1.0, 8.0

# A tag's attributes end at the first ">" outside quotes; what is never closed reaches to the end of the page.
_ATTRIBUTES = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|textarea|title|iframe|noscript|xmp)(?=[\s/>]){_ATTRIBUTES}.*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED_ELEMENTS = frozenset("aside button dialog footer form head header menu nav object select svg template".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disqus footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLES = frozenset(("article", "main"))
NEVER_SKIPPED = ARTICLES | {"html", "body"}
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}


def _names_itself_aside(attributes: str) -> bool:
    """Whether a class, id or role begins or ends with a word for what surrounds a text, as in ``site-footer``."""
    for found in NAMING.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] not in ("has", "no", "with") and not SKIPPED_NAMES.isdisjoint((parts[0], parts[-1])):
                return True
    return False


class Page:
    """A page as blocks of text with the costs of the tags before them.

    ``texts`` holds the pieces of each block, ``costs`` what stands before it, ``articles`` the number of the outermost
    article around it (0: none). ``tags`` counts tags inside and outside articles.
    """

    def __init__(self, html: str, weights: dict[str, float]) -> None:
        self.texts: list[list[str]] = [[]]
        self.costs, self.articles = [0.0], [0]
        self.tags: Counter[tuple[str, bool]] = Counter()
        # Open elements: name, whether it or one around it is skipped, number of its article, nearest block's place.
        stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        opened: Counter[str] = Counter()
        n_articles = at = 0

        def leave(place: int) -> None:
            while len(stack) > place:
                opened[stack.pop()[0]] -= 1

        for token in TOKEN.finditer(html):
            if token.start() > at and not stack[-1][1]:
                self.texts[-1].append(unescape(html[at : token.start()]))
            at = token.end()
            name = (token["name"] or "").lower()
            if not name:
                continue
            _, skipped, article, block = stack[-1]
            inline = name in INLINE
            if token["close"]:
                if opened[name]:
                    place = len(stack) - 1
                    while stack[place][0] != name:
                        place -= 1
                    leave(place)
            else:
                if not inline and stack[block][0] in ("p", *CLOSED_BY_NEXT.get(name, "").split()) and name not in VOID:
                    leave(block)
                    _, skipped, article, block = stack[-1]
                self.tags[name, article > 0] += 1
                if name not in VOID:
                    if name in ARTICLES and not article:
                        n_articles += 1
                        article = n_articles
                    named = name in SKIPPED_ELEMENTS and not (name == "header" and article)
                    named = named or (name not in NEVER_SKIPPED and _names_itself_aside(token["attributes"]))
                    stack.append((name, skipped or named, article, block if inline else len(stack)))
                    opened[name] += 1
            if name == "br":
                self.texts[-1].append(" ")
            elif not inline and self.texts[-1]:
                self.texts.append([])
                self.costs.append(0.0)
                self.articles.append(0)
            if not skipped:
                self.costs[-1] += weights.get(name, USUAL)
            self.articles[-1] = stack[-1][2]
        if at < len(html) and not stack[-1][1]:
            self.texts[-1].append(unescape(html[at:]))

    def main_text(self) -> str:
        """The blocks of the best stretch, and of the article that it lies in, parted by empty lines."""
        blocks = [" ".join("".join(pieces).split()) for pieces in self.texts]
        best, score, start, stretch = 0.0, 0.0, 0, range(0)
        for place, (text, cost) in enumerate(zip(blocks, self.costs, strict=True)):
            if score <= cost:
                score, start = 0.0, place
            else:
                score -= cost
            score += text.count(" ") + 1 if text else 0
            if score > best:
                best, stretch = score, range(start, place + 1)
        around = {self.articles[place] for place in stretch if blocks[place]} - {0}
        kept = [text for place, text in enumerate(blocks) if text and (place in stretch or self.articles[place] in around)]
        return "\n\n".join(kept)


def tag_costs(pages: DataFrame, labelled: int = LABELLED) -> dict[str, float]:
    """What each tag costs, in words, from up to ``labelled`` pages that mark their article.

    The cost is the logarithm of how much more often, among tags, it stands outside articles than inside, within
    :data:`CHEAPEST` and :data:`DEAREST`. Other tags cost :data:`USUAL`.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                tags += Page(html, {}).tags
        rows = [{"name": name, "inside": inside, "times": times} for (name, inside), times in tags.most_common(1000)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("html").limit(labelled)
    counts = marked.mapInArrow(counted, "name string, inside boolean, times long")
    tags: dict[bool, Counter[str]] = {False: Counter(), True: Counter()}
    for row in counts.groupBy("name", "inside").agg(F.sum("times").alias("times")).collect():
        tags[row.inside][row["name"]] = row.times
    outside, inside = tags[False], tags[True]

    def cost(name: str) -> float:
        odds = (outside[name] + 1) * (inside.total() + 1) / ((inside[name] + 1) * (outside.total() + 1))
        return min(max(math.log(odds), CHEAPEST), DEAREST)

    return {name: cost(name) for name in outside | inside}


def extract_text(pages: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every page.

    Character references are decoded, white space inside a block (no-break spaces included) becomes one space, and
    blocks are parted by an empty line. A null or empty page and one without words give an empty text. Repeated rows
    are kept; other columns do not matter.
    """
    weights = tag_costs(pages, labelled)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html or "", weights).main_text() for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")
