"""Main text of web pages by text-to-tag ratios.

A streaming parser turns a page into lines, one per block of text.  The ratio
of characters to tags in each line, smoothed with a Gaussian over its
neighbours, separates dense from sparse stretches at one standard deviation.
The smallest container (an article, a main part, or else a plain one) that
covers the dense lines is the content, and all its lines count, short ones too.
If articles hold most of the dense text, only their lines count.  Parts that
name themselves as menus, adverts, comments and the like don't, unless the
page's text lies in them: names also tell of layouts and topics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold main text.
APART = frozenset(
    "head title script style noscript template svg canvas iframe object nav footer aside form button select "
    "textarea dialog menu audio video".split()
)
# Words in class, id or role that mark a part as no main text.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice "
    "notices alert nav navbar navigation menu menus breadcrumb breadcrumbs sidebar aside footer comment comments "
    "disqus share sharing social related recommended newsletter subscribe signup login popup modal overlay toolbar "
    "pagination contentinfo complementary search form".split()
)
# These mark a part only outside an article, whose own header holds its headline.
OUTER_LABELS = frozenset({"header", "masthead", "topbar"})
# Blocks that are parts of a text; table cells may hold a whole one.
TEXT_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption address table caption thead tbody tfoot "
    "tr".split()
)
# Names that tell what a part has or is about, not what it is.
QUALIFIED = re.compile(r"(?<!\S)(?:has|with|without|no|category|tag|topic)[-_]\S*")
# Headings and tables are text whatever their names say.
NEVER_LABELLED = frozenset("html body article h1 h2 h3 h4 h5 h6 table".split())
# In an article an id often names a section's topic; these alone still mean the readers' comments.
COMMENT_IDS = frozenset({"comments", "disqus_thread"})
TAG_START = re.compile(r"<[a-zA-Z/!?]")
SPREAD = 1.0


@dataclass
class _Element:
    tag: str
    apart: bool
    article: bool
    region: int
    label: int


@dataclass
class _Line:
    region: int
    article: bool
    apart: bool
    label: int
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    text: str = ""


class _Lines(HTMLParser):
    """Collects the page's lines; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, 0, 0)]
        # For each region the one around it; region 0 is the page.
        self.regions = [0]
        # For each labelled part the one around it, and whether it counts; part 0 is the page.
        self.around = [0]
        self.counts = [False]
        self.lines: list[_Line] = []
        self._break()

    def _break(self) -> None:
        top = self.open[-1]
        self.lines.append(_Line(top.region, top.article, top.apart, top.label))

    def _close(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag == "br":
            self.lines[-1].parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self._break()
            return
        if tag not in INLINE and self.open[-1].tag != "":
            self._close_paragraph(tag)
        above = self.open[-1]
        names = " ".join(v.lower() for k, v in attrs if v and (
            k in ("class", "role") or k == "id" and (not above.article or v.lower() in COMMENT_IDS)))
        named = set(re.split(r"[^a-z]+", QUALIFIED.sub("", names))) if names else set()
        main = tag == "main" or ("role", "main") in attrs
        label = above.label
        if main:
            while label:
                self.counts[label], label = False, self.around[label]
            label = above.label
        elif tag not in NEVER_LABELLED and (named & LABELS or not above.article and named & OUTER_LABELS):
            self.around.append(label)
            self.counts.append(True)
            label = len(self.around) - 1
        article = above.article or main or tag == "article" or "main" in named and label == above.label
        region = above.region
        if tag not in INLINE and not above.article and tag not in TEXT_PARTS:
            self.regions.append(region)
            region = len(self.regions) - 1
        apart = above.apart or tag in APART or tag == "header" and not above.article
        self.open.append(_Element(tag, apart, article, region, label))
        if tag not in INLINE or (apart, label) != (above.apart, above.label):
            self._break()

    def _close_paragraph(self, tag: str) -> None:
        """A new block ends an open paragraph; a list item ends the one before."""
        for at in range(len(self.open) - 1, 0, -1):
            own = self.open[at].tag
            if own == "p" or own == tag == "li":
                del self.open[at:]
                return
            if own not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        before = self.open[-1]
        self._close(tag)
        if tag not in INLINE or (before.apart, before.label) != (self.open[-1].apart, self.open[-1].label):
            self._break()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)


def _dense(lines: list[_Line]) -> tuple[np.ndarray, np.ndarray]:
    """Lines whose smoothed text-to-tag ratio reaches one standard deviation, and those whose own does too."""
    ratio = np.array([len(line.text) / line.tags for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SPREAD**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    dense = smooth >= smooth.std()
    return dense, dense & (ratio >= smooth.std())


def _set_labelled_apart(page: _Lines, lines: list[_Line], solid: np.ndarray) -> None:
    """Set labelled parts apart, but for those around the page's text.

    That text is the longest of the articles' and dense lines with the fewest
    labelled parts around them.
    """
    depth = [0]
    for around, counts in zip(page.around[1:], page.counts[1:]):
        depth.append(depth[around] + counts)
    own = [k for k, line in enumerate(lines) if not line.apart]
    own = [k for k in own if solid[k] or lines[k].article] or own
    if not own:
        return
    label = min((lines[k] for k in own), key=lambda line: (depth[line.label], -len(line.text))).label
    while label:
        page.counts[label], label = False, page.around[label]
    apart = [False]
    for around, counts in zip(page.around[1:], page.counts[1:]):
        apart.append(apart[around] or counts)
    for line in lines:
        line.apart = line.apart or apart[line.label]


def _covered(around: list[int], found: set[int]) -> list[bool]:
    """For each region, whether it lies in the smallest one that covers all those found."""
    top = found.pop()
    for other in found:
        while top != other:
            top, other = (around[top], other) if top > other else (top, around[other])
    inside = [top == 0]
    for k in range(1, len(around)):
        inside.append(k == top or inside[around[k]])
    return inside


def finished(html: str) -> str:
    """The page up to its last unfinished tag, which would otherwise be read again and again."""
    cut = TAG_START.search(html, html.rfind(">") + 1)
    return html[: cut.start()] if cut else html


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by a space; empty if there is none."""
    parser = _Lines()
    parser.feed(finished(html or ""))
    parser.close()
    lines = []
    for line in parser.lines:
        line.text = " ".join("".join(line.parts).split())
        if line.text:
            lines.append(line)
    if not lines:
        return ""
    dense, solid = _dense(lines)
    _set_labelled_apart(parser, lines, solid)
    own = [k for k, line in enumerate(lines) if not line.apart]
    if not own:
        return ""
    in_articles = [k for k in own if lines[k].article]
    size = lambda some: sum(len(lines[k].text) for k in some if dense[k])
    if in_articles and 2 * size(in_articles) >= size(own):
        own = in_articles
    found = {lines[k].region for k in own if dense[k]}
    if not found:
        found = {max((lines[k] for k in own), key=lambda line: len(line.text)).region}
    inside = _covered(parser.regions, found)
    return " ".join(lines[k].text for k in own if inside[lines[k].region])


def page_texts(pages: DataFrame) -> DataFrame:
    """`pages` with main_text, the main text of column html.

    A null or empty page, and one without main text, give an empty text.  All
    columns stay; one named main_text is replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c != "main_text"]

    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.select(*kept, F.pandas_udf(extracted, "string")(F.col("html").cast("string")).alias("main_text"))
