"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides the
clear ones: menus, footers, adverts, forms and reader comments by their markup,
the rest by length, stop-word density and the share of text inside links. Short
blocks say little about themselves, so the second pass gives them the label of
their nearest decided neighbours.

Markup can mislead: some pages lie in one form, or in an element named after the
sidebar beside the article. An element that holds the article or most of the
page's text is therefore never taken as something around it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Tags whose content is never text of the page.
UNSEEN = {
    "script", "style", "noscript", "noframes", "template", "svg", "head", "title", "iframe", "object", "select", "textarea",
    "button",
}
# Tags that can stand in a head. Any other, and text, ends a head that is still open.
IN_HEAD = {
    "base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title",
}
# Tags that hold what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
FIRM = AROUND - {"form"}
# Tags that hold the article where a page marks it.
ARTICLE = {"article", "main"}
# Other tags that can carry a telling class or id.
PLAIN = {"div", "section", "header", "ul", "ol", "dl", "table", "figure", "details"}
# Further tags that begin and end a block.
BREAKS = {
    "address", "blockquote", "body", "caption", "center", "dd", "dt", "fieldset", "figcaption", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "html", "legend", "li", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
# Class names with these words tell how an element looks or behaves, not what it is.
STATES = {
    "active", "allowed", "closed", "disabled", "enabled", "has", "hidden", "hide", "is", "left", "no", "not", "off", "on",
    "open", "right", "show", "single", "two", "visible", "with", "without",
}
# Names of reader comments, which can be longer than the article.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
# Words in a class or id that name what surrounds an article.
AROUND_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they "
    "this to was were which with you "
    "aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie "
    "sind und von war wie wird zu "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa "
    "se son sur un une vous "
    "al como con del el ella era esta este la las lo los más no para pero por que se ser si su sus una y".split()
)

SHORT = 70
LONG = 200
MAX_LINKS = 0.5
MIN_STOP_WORDS = 0.2
# Pages with a smaller share of stop words are in a language that the list lacks.
KNOWN_LANGUAGE = 0.05
# Characters of scripts without spaces, each of which says as much as a few letters.
WIDE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass(eq=False)
class Surrounding:
    """An element that its markup calls a surrounding."""

    outer: Surrounding | None  # the next such element that it lies in
    firm: bool  # a menu, a footer or comments, whatever it holds
    chars: int = 0
    in_article: int = 0  # characters of these that lie in a marked article
    around: bool = True  # whether it is a surrounding indeed


@dataclass
class Block:
    text: str
    linked: float  # share of the characters inside links
    within: Surrounding | None  # the innermost element marked up as a surrounding that it lies in
    article: int  # number of the article element it lies in, 0 for none

    @property
    def around(self) -> bool:
        return self.within is not None and self.within.around

    @property
    def length(self) -> int:
        return len(self.text) + 2 * len(WIDE.findall(self.text))


class BlockReader(HTMLParser):
    """Splits a page into blocks. Unclosed and stray tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, Surrounding | None, int]] = []  # tag and the three states to go back to
        self.counts: Counter[str] = Counter()
        self.within: Surrounding | None = None
        self.surroundings: list[Surrounding] = []
        self.unseen = self.article = self.articles = self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, min(1.0, self.link_chars / len(text)), self.within, self.article))
        self.parts, self.link_chars = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BREAKS:
            self.end_block()
        elif tag in UNSEEN or tag in AROUND or tag in ARTICLE or tag in PLAIN:
            if tag not in UNSEEN:
                self.end_block()
            self.open.append((tag, self.unseen, self.within, self.article))
            self.counts[tag] += 1
            if tag in UNSEEN:
                self.unseen += 1
                return
            names = telling_names(attrs)
            if tag in AROUND or (tag == "header" and not self.article) or names:
                self.within = Surrounding(self.within, tag in FIRM or not names.isdisjoint(COMMENT_NAMES))
                self.surroundings.append(self.within)
            if tag in ARTICLE and not self.article:
                self.articles += 1
                self.article = self.articles

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:  # an empty drawing or frame; elsewhere the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BREAKS:
            self.end_block()
        elif self.counts[tag]:
            if tag not in UNSEEN:
                self.end_block()
            while True:
                name, unseen, within, article = self.open.pop()
                self.counts[name] -= 1
                if name == tag:
                    break
            self.unseen, self.within, self.article = unseen, within, article
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def telling_names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words of an element's class names, id and role that name surroundings."""
    names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value).lower().split()
    words = [set(re.split(r"[^a-z]+", name)) for name in names]
    return set().union(*(w & AROUND_NAMES for w in words if w.isdisjoint(STATES)))


def settle_surroundings(blocks: list[Block], surroundings: list[Surrounding]) -> None:
    """Clears elements that only seem to surround the article.

    Those are the ones that hold most of the article text, if none lies outside
    of surroundings, or most of the page's text, if no article is marked.
    """
    for block in blocks:
        if block.within:
            block.within.chars += block.length
            block.within.in_article += block.length if block.article else 0
    for element in reversed(surroundings):  # inner ones come after those they lie in
        if element.outer:
            element.outer.chars += element.chars
            element.outer.in_article += element.in_article
    total = sum(b.length for b in blocks)
    article = sum(b.length for b in blocks if b.article)
    free = any(b.article and not b.within for b in blocks)
    for element in surroundings:
        holds_page = not free and (2 * element.in_article > article if article else 2 * element.chars > total)
        element.around = element.firm or not holds_page or (element.outer is not None and element.outer.around)


def stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(block: Block, marked: bool, known: bool) -> bool | None:
    """True for text, False for what surrounds it, None where the block alone can't tell.

    Where the page marks its article (``marked``), all else surrounds it. Where
    its language isn't ``known``, length and links alone decide.
    """
    if block.around or (marked and not block.article):
        return False
    if block.linked > MAX_LINKS:
        return None if marked else False
    if block.length < SHORT:
        return None
    if marked or not known:
        return True
    dense = stop_word_share(block.text) >= MIN_STOP_WORDS
    return dense if dense or block.length >= LONG else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; of two equally near, text wins.

    Inside a marked article only its own blocks count, and without a decided
    one there the mark itself decides.
    """

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        seen: dict[int, tuple[int, bool]] = {}
        found: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            place = blocks[i].article
            if labels[i] is not None:
                seen[place] = (i, labels[i])
            found[i] = seen.get(place)
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    out = []
    for i, label in enumerate(labels):
        if label is None:
            near = [(abs(i - at), not text) for at, text in filter(None, (before[i], after[i]))]
            label = not min(near)[1] if near else blocks[i].article > 0
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The page's text blocks in order, one per line."""
    if not html:
        return ""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    settle_surroundings(reader.blocks, reader.surroundings)
    inner = [b for b in reader.blocks if not b.around]
    marked = any(b.article for b in inner)
    known = marked or stop_word_share(" ".join(b.text for b in inner)) >= KNOWN_LANGUAGE
    labels = second_pass(reader.blocks, [first_pass(b, marked, known) for b in reader.blocks])
    return "\n".join(b.text for b, text in zip(reader.blocks, labels, strict=True) if text)


@F.pandas_udf(StringType())
def main_text_column(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds the main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    A null, empty or text-free page gives an empty text. Rows stay where they
    are; equal rows give equal texts.
    """
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
