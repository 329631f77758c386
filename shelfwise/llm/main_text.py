"""Main text of web pages as the maximum-scoring run of blocks.

A page is read as a row of text blocks. Words score by what their block looks like and tags cost
something, with weights taken from pages that mark their article; one linear scan finds the
contiguous region with the highest sum. So menus, adverts and footers stay outside without telling
names. Blocks that name themselves as such are taken out before, so that those inside an article do
not cut it in two.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import per_text

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's own text
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
_NAMES = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|sidebar|footer|cookie\w*|consent|notice|newsletter|subscribe|"
          r"comments?|replies|related|share|social|breadcrumbs?|popup|modal)")
#: Words that may stand before and after such a name without changing what it names
_PLACE, _PART = r"(?:site|page|main|top|bottom|global)", r"(?:header|bar|box|slot|list|links|buttons|posts|section|area|widget|container|wrapper|\d+)"


def _named(names: str) -> re.Pattern:
    """Finds a class, id or role that is one of the names as a whole: "no-sidebar" is no sidebar."""
    return re.compile(rf"(?:^|\s)(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"']*\s)?)?(?:{_PLACE}[-_])*{names}"
                      rf"(?:[-_](?:{names}|{_PART}))*(?=[\s\"'/]|\Z)", re.I)


#: Attributes that mark such elements, and those that do so only outside an article, whose header is its own
ASIDE_NAMES, HEADER_NAMES = _named(_NAMES), _named("header")
SAMPLE_PAGES = 300
#: Keys of the cost of a tag, and of what a word gains inside a marked article and loses outside it
TAG, MARK = "<>", "<article>"


class Block(NamedTuple):
    """A text block, its element, the tags before it, and whether it is set aside, in an article, mostly links."""

    text: str
    kind: str
    tags: int
    aside: bool
    article: bool
    linked: bool

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    def looks(self) -> tuple[str, str]:
        """Keys of its weight: by element, links and length, and for elements never seen so, by the latter two."""
        rest = f"{'link' if self.linked else 'text'} {min(self.words // 15, 3)}"
        return f"{self.kind} {rest}", f"* {rest}"


def blocks(page: str) -> list[Block]:
    """The text blocks of a page.

    An element is not set aside if the page's article is in it. With several articles, that is the one in
    the fewest such elements, so that teasers and comments marked as articles stay aside.
    """
    out, open_tags, text, tags, at = [], [], [], 0, 0
    aside, around, article = (), [], 0
    in_link, link_chars = False, 0

    def flush():
        nonlocal text, tags, in_link, link_chars
        words = " ".join("".join(text).split())
        if words:
            kind = next((t[0] for t in reversed(open_tags) if t[0] not in INLINE), "")
            out.append((words, kind, tags, aside, article > 0, 2 * link_chars > len(words)))
            tags = 0
        text, in_link, link_chars = [], False, 0

    for match in TOKEN.finditer(page):
        if match.start() > at:
            text.append(html.unescape(page[at:match.start()]))
            link_chars += len(text[-1]) if in_link else 0
        at = match.end()
        closing, name = match[2], (match[3] or "").lower()
        if not name:
            continue
        tags += 1
        if name in INLINE:
            if name == "a":
                in_link = not closing
            continue
        flush()
        if name in VOID:
            continue
        if not closing:
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            inside = any(t[2] for t in open_tags)
            main = name in ("article", "main")
            if main or name in ("body", "html"):
                off = False
            elif name == "header":
                off = not inside
            else:
                off = name in ASIDE or bool(ASIDE_NAMES.search(match[4])) or not inside and bool(HEADER_NAMES.search(match[4]))
            open_tags.append((name, off, main))
            if off:
                aside += (match.start(),)
            if main:
                around.append(aside)
            article += main
        elif any(t[0] == name for t in open_tags):
            while True:
                last, off, main = open_tags.pop()
                aside, article = aside[:-1] if off else aside, article - main
                if last == name:
                    break
    if at < len(page):
        text.append(html.unescape(page[at:]))
    flush()
    fewest = min(map(len, around), default=0)
    kept = {element for elements in around if len(elements) == fewest for element in elements}
    return [Block(words, kind, before, not kept.issuperset(off), *rest) for words, kind, before, off, *rest in out]


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weight of a word by the looks of its block, and cost of a tag, from pages that mark an article.

    All text outside the articles counts against its looks, as do the adverts and forms inside. That a page marks
    a block as its article outweighs any looks, so a list of links in an article stays.
    """
    inside, outside, tags = Counter(), Counter(), Counter()
    for page in pages:
        found = blocks(page)
        if not any(b.article for b in found):
            continue
        for block in found:
            own = block.article and not block.aside
            for key in (*block.looks(), ""):
                (inside if own else outside)[key] += block.words
            tags[own] += block.tags
    weights = {k: math.log((inside[k] + 1) / (outside[k] + 1)) for k in {*inside, *outside} if k}
    spread = math.log((tags[False] + 1) / (outside[""] + 1) * (inside[""] + 1) / (tags[True] + 1))
    return weights | {
        TAG: -min(0.5, max(0.05, 0.1 * spread)), MARK: 1 + max(map(abs, weights.values()), default=0.0)}


def block_scores(found: list[Block], weights: dict[str, float]) -> list[float]:
    """What the words of each block add to a region.

    If all words speak against an article, they are compared with each other: the best count 1 each.
    """
    mark = weights.get(MARK, 0.0) if any(b.article for b in found) else 0.0
    per_word = [next((weights[k] for k in b.looks() if k in weights), 1.0) + (mark if b.article else -mark) for b in found]
    highest = max(per_word, default=1.0)
    raised = 1 - highest if highest <= 0 else 0.0
    return [b.words * (w + raised) for b, w in zip(found, per_word)]


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text blocks of the best-scoring region, joined by single spaces."""
    found = [b for b in blocks(page) if not b.aside]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for k, (block, gain) in enumerate(zip(found, block_scores(found, weights))):
        total += block.tags * weights[TAG]
        if total <= 0:
            total, start = 0.0, k
        total += gain
        if total > best:
            best, region = total, (start, k + 1)
    return " ".join(b.text for b in found[slice(*region)])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) of every page: its article without menus, adverts, forms, scripts or comments.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined in page order. Weights come from up to about SAMPLE_PAGES pages with an article element;
    without any, every word counts 1. Longer ones than 200,000 characters are extracted like all others, but not learnt from. A null or empty page, or one without text, gives an empty
    text. Broken markup is read as far as it goes. Repeated rows are extracted each.
    """
    marked = pages.where(F.lower(html_col).contains("<article") & (F.length(html_col) < 200_000))
    every = max(1, marked.count() // SAMPLE_PAGES)
    sample = marked.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0).select(html_col).toPandas()[html_col].tolist()
    weights = learn_weights(sample)

    def make():
        return lambda ids, texts: {id_col: ids, "text": [main_text(t, weights) for t in texts]}

    kind = pages.schema[id_col].dataType.simpleString()
    return per_text(pages, id_col, html_col, f"`{id_col}` {kind}, text string", make)


def article_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of all pages, with its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(keyed, "page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
