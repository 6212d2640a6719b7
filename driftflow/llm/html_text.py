"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags from the root
to it. Blocks of one path are laid out alike, so text length and punctuation
are averaged per path: article paragraphs hold long, punctuated text, while
menus and captions do not. The ratios are smoothed over neighbouring blocks, multiplied and
compared with a threshold. The paths with the best ones show which element holds the
article, and all of its blocks are kept, be they lists, tables, code or links, together with
a headline right above it. Names such as ``sidebar`` mark an element as page furniture only
where it does not hold the main text itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that run within a line of text and do not start a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var"}
#: Elements that never hold article text.
SKIP = {"aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript",
        "object", "script", "select", "style", "svg", "template", "textarea", "title"}
#: Names of reader comments in class, id or role.
COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|replies|respond)(?:$|[_-])", re.I)
#: Names of other page furniture there. It may also wrap the whole page, as forms do.
FURNITURE = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|copyright|disclaimer|"
    r"footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[_-])|"
    r"^related(?:[_-](?:articles?|content|links?|news|posts?|reading|stories))?$", re.I)
#: Names that say what a page has or allows, not what the element is: ``has-sidebar``, ``comments-open``.
STATE = re.compile(r"^(?:has|with|no|without|is)[_-]|[_-](?:open|closed|enabled|disabled|on|off|left|right)$", re.I)
#: An open element of the key ends where one of these starts.
ENDS = {"p": {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
              "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
              "table", "ul"},
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "head": {"body"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: White space of HTML text, with the no-break space that references often stand for.
SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Text blocks of a page in order: (path, text, characters inside links, elements around it, furniture around it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.furniture: list[int] = []
        self.numbers: list[int] = []
        self.elements = 0
        self.skipped = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str, int, list[tuple[int, str]], list[int]]] = []

    def flush(self) -> None:
        if self.parts:
            text = SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                path = "/".join(t for t, _ in self.open if t not in INLINE)
                around = [(n, t) for n, (t, _) in zip(self.numbers, self.open) if t not in INLINE]
                self.blocks.append((path, text, self.linked, around, self.furniture[:]))
            self.parts, self.linked = [], 0

    def pop(self) -> None:
        tag, skipped = self.open.pop()
        if self.numbers.pop() in self.furniture[-1:]:
            self.furniture.pop()
        self.skipped -= skipped
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ") if self.parts else None
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if tag in ENDS.get(self.open[i][0], ()):
                    while len(self.open) > i:
                        self.pop()
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag == "hr":
            return
        inside = any(t in ("article", "main") for t, _ in self.open)
        names = [] if tag in ("html", "body") else [
            name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split() if not STATE.search(name)]
        skip = tag in SKIP or any(COMMENTS.search(name) for name in names)
        self.open.append((tag, skip))
        self.elements += 1
        self.numbers.append(self.elements)
        if tag == "form" or tag == "header" and not inside or any(FURNITURE.search(name) for name in names):
            self.flush()
            self.furniture.append(self.elements)
        self.skipped += skip
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if all(t != tag for t, _ in self.open):
            return
        if tag not in INLINE:
            self.flush()
        elif self.open[-1][0] != tag and any(t not in INLINE for t, _ in self.open[
                max(i for i, (t, _) in enumerate(self.open) if t == tag):]):
            return  # an inline end does not close the block around it
        while self.open[-1][0] != tag:
            self.pop()
        self.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data) * bool(self.links)


def _without_furniture(blocks: list[tuple], share: float) -> list[tuple]:
    """Blocks outside page furniture. If next to no text lies outside, the largest piece of furniture wraps the page
    and counts as none."""
    while True:
        clean = [block for block in blocks if not block[4]]
        inside: dict[int, int] = defaultdict(int)
        for _, text, linked, _, furniture in blocks:
            if furniture:
                inside[furniture[0]] += len(text) - linked
        largest = max(inside, key=inside.__getitem__, default=None)
        if (largest is None or any(tag in ("article", "main") for block in clean for _, tag in block[3])
                or sum(len(text) - linked for _, text, linked, _, _ in clean) >= share * inside[largest]):
            return clean
        blocks = [(*block[:4], [n for n in block[4] if n != largest]) for block in blocks]


def _article(texts: list[tuple[list[tuple[int, str]], int]], most: float) -> tuple[int, str]:
    """Number and tag of the innermost element with at least ``most`` of the given texts, (elements around it, length)
    each; of the article or main element instead, if there is one with as much."""
    held: dict[tuple[int, str], int] = defaultdict(int)
    for around, length in texts:
        for element in around:
            held[element] += length
    total = sum(length for _, length in texts)
    holders = sorted(element for element, length in held.items() if length >= most * total)
    for wanted in ("article", "main"):
        for element in holders:
            if element[1] == wanted:
                return element
    return holders[-1] if holders else (0, "html")


def main_blocks(html: str, threshold: float = 0.1, reach: int = 2, most: float = 0.8) -> list[str]:
    """Content blocks of one page, in page order.

    ``reach``: neighbours on each side that a block's ratios are smoothed with; ``threshold``: share
    of the page's best fused ratio that marks article text; ``most``: share of such text that the
    article's element holds. That element is kept whole. Only where it is the page's body do blocks
    made of links not count, as menus cannot be told apart there. A first-level headline up to
    ``reach`` blocks above the element belongs to it.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = _without_furniture(parser.blocks, threshold)
    number: dict[str, int] = defaultdict(int)
    length: dict[str, float] = defaultdict(float)
    marks: dict[str, float] = defaultdict(float)
    for path, text, linked, _, _ in blocks:
        number[path] += 1
        length[path] += max(0, len(text) - linked)
        marks[path] += 1 + len(PUNCTUATION.findall(text))
    for path, n in number.items():
        length[path] /= n
        marks[path] /= n

    def smooth(by: dict[str, float]) -> list[float]:
        out = []
        for i in range(len(blocks)):
            near = range(max(0, i - reach), min(len(blocks), i + reach + 1))
            out.append(sum(by[blocks[j][0]] / (1 + abs(i - j)) for j in near)
                       / sum(1 / (1 + abs(i - j)) for j in near))
        return out

    fused = [a * b for a, b in zip(smooth(length), smooth(marks))]
    if not any(fused):
        return []
    article = _article([(around or [(0, "html")], len(text) - linked) for (_, text, linked, around, _), score
                        in zip(blocks, fused) if score >= threshold * max(fused)], most)
    whole = article[1] in ("html", "body")
    kept = [(article in around or not article[0]) and (linked < len(text) or not whole)
            for _, text, linked, around, _ in blocks]
    first = kept.index(True) if True in kept else 0
    return [text for i, (path, text, _, _, _) in enumerate(blocks)
            if kept[i] or first - reach <= i < first and path.endswith("h1")]


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``: the main text, blocks joined by an empty line.

    Null, empty and text-free pages give ''. An existing column ``into`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(["\n\n".join(main_blocks(page)) if page else "" for page in batch], dtype=object)

    return pages.withColumn(into, extract.asNondeterministic()(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
