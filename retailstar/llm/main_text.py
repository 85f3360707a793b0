"""The main text of web pages, without menus, notices, adverts and comments.

The standard library's parser reads a page as a stream of events. Text between the borders of two block
elements is a line. Elements that say by name, role or class that they are not part of the article are skipped.
Among the rest, lines with much text for each tag are told from lines with little: their ratios are
smoothed over neighbouring lines and parted by a threshold between two clusters. The section of the page
that holds nearly all text above the threshold is the article, and keeps its short lines too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices

#: Elements that part a page into sections.
SECTIONS = frozenset("html body main article section div table tbody tr td center".split())
ARTICLES = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: Elements with a line of their own.
BLOCKS = SECTIONS | HEADINGS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form header hr legend li nav ol option p pre summary th thead tfoot ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the article.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map nav aside footer form button select textarea dialog menu".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words in a class or id that name something beside the article.
SKIPPED_WORDS = frozenset(
    (
        "nav navbar navigation menu menus submenu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer colophon copyright "
        "sidebar sidebars aside widget widgets related recommended recommendations teaser teasers "
        "cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup login paywall "
        "ad ads advert adverts advertisement advertisements advertising adsense banner banners sponsor sponsored promo promos promotion "
        "comment comments commentlist respond disqus replies share sharing social"
    ).split()
)
#: Words that only say what the element stands beside, as in "with-sidebar".
_BESIDE = frozenset("with has no without hide".split())
_COMMENT_WORDS = frozenset("comment comments commentlist respond disqus replies".split())
_COMMENT_HEADINGS = frozenset(
    ("comments", "reader comments", "leave a comment", "leave a reply", "kommentare", "leserkommentare", "commentaires", "comentarios")
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Line:
    text: str
    tags: int
    linked: int  # characters inside links
    section: int
    heading: str | None


def names_something_else(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element's role, class or id says that it is not part of the article."""
    if "hidden" in attributes or (attributes.get("role") or "").lower() in SKIPPED_ROLES:
        return True
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    words = [w.lower() for w in _NAME_PARTS.findall(named)]
    told = {w for before, w in zip(["", *words], words, strict=False) if before not in _BESIDE}
    return not told.isdisjoint(_COMMENT_WORDS if tag in ARTICLES else SKIPPED_WORDS)


class PageLines(HTMLParser):
    """Lines of one page and the sections they stand in. Unclosed and stray tags are put up with."""

    def __init__(self, by_name: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.section_tags = [-1], ["html"]
        self._by_name = by_name
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._linked = self._links = 0
        self._heading: str | None = None
        self._skipped: str | None = None
        self._skipped_by_name = False
        self._inside: Counter[str] = Counter()
        self._comments: int | None = None  # section that has turned to comments

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            if self._heading and text.lower().strip(" :0123456789()") in _COMMENT_HEADINGS:
                self._comments = self._open[-1]
            if self._comments is None:
                self.lines.append(Line(text, max(1, self._tags), self._linked, self._open[-1], self._heading))
            self._tags = 0
        self._text.clear()
        self._linked, self._heading = 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped is not None:
            # An article ends a menu or header that was left open; any block ends a paragraph.
            if not (tag in ARTICLES and not self._skipped_by_name or tag in BLOCKS and self._skipped == "p"):
                self._inside[tag] += tag not in VOID
                return
            self._skipped = None
        if tag in BLOCKS:
            self._end_line()
            self._links = 0
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1
        named = self._by_name and tag not in ("html", "body") and names_something_else(tag, dict(attrs))
        page_header = tag == "header" and not any(self._open_tags[x] for x in ARTICLES)
        if tag not in VOID and (tag in SKIPPED or named or page_header):
            self._skipped, self._skipped_by_name, self._inside = tag, named, Counter({tag: 1})
        elif tag in SECTIONS:
            self.parents.append(self._open[-1])
            self.section_tags.append(tag)
            self._open.append(len(self.parents) - 1)
            self._open_tags[tag] += 1
        elif tag in HEADINGS:
            self._heading = tag
        elif tag == "a":
            self._links = 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipped is not None:
            if self._inside[tag]:
                self._inside[tag] -= 1
                if not self._inside[self._skipped]:
                    self._skipped = None
                return
            if not self._open_tags[tag]:
                return
            self._skipped = None  # the section around it ends
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
        elif tag == "a":
            self._links = 0
        while tag in SECTIONS and self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[self.section_tags[closed]] -= 1
            if closed == self._comments:
                self._comments = None
            if self.section_tags[closed] == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._skipped is None:
            self._text.append(data)
            self._linked += len(data) * self._links

    def close(self) -> None:
        super().close()
        self._end_line()


def smooth(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the nearest value goes on."""
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def cluster_threshold(values: np.ndarray) -> float:
    """The threshold halfway between the means of the values on its two sides."""
    threshold = float(values.mean())
    for _ in range(50):
        high = values > threshold
        if high.all() or not high.any():
            break
        moved = float(values[high].mean() + values[~high].mean()) / 2
        if abs(moved - threshold) < 1e-6:
            break
        threshold = moved
    return threshold


def article_lines(page: PageLines, most_elsewhere: float = 0.2) -> list[Line]:
    """Lines of the section that holds the text above the threshold, up to a share of ``most_elsewhere``.

    An element declared as the article may leave out more, up to 70%. Outside such elements, lines
    that are mostly links are left out with those below the threshold."""
    lines = page.lines
    if not lines:
        return []
    ratios = smooth(np.array([(len(x.text) - x.linked) / x.tags for x in lines], dtype=float))
    high = ratios >= cluster_threshold(ratios)
    weight, titles = [0.0] * len(page.parents), [0] * len(page.parents)
    for line, counted in zip(lines, high, strict=True):
        weight[line.section] += len(line.text) * bool(counted)
        titles[line.section] += line.heading == "h1"
    children: dict[int, list[int]] = {}
    for section in range(len(page.parents) - 1, 0, -1):  # children come after their parents
        parent = page.parents[section]
        weight[parent] += weight[section]
        titles[parent] += titles[section]
        children.setdefault(parent, []).append(section)
    chosen = 0
    while page.section_tags[chosen] != "article" and chosen in children:
        # An article outweighs a larger section that isn't declared as one.
        best = max(children[chosen], key=lambda s: (page.section_tags[s] in ARTICLES and weight[s] >= 0.3 * weight[chosen], weight[s]))
        declared = page.section_tags[best] in ARTICLES
        enough = weight[best] >= (0.3 if declared else 1 - most_elsewhere) * weight[chosen]
        if not weight[best] or not enough or (titles[chosen] > titles[best] and not declared):
            break
        chosen = best
    within = [False] * len(page.parents)
    for section, parent in enumerate(page.parents):
        within[section] = section == chosen or (section > 0 and within[parent])
    declared = page.section_tags[chosen] in ARTICLES
    return [x for x, h in zip(lines, high, strict=True) if within[x.section] and (declared or h or 2 * x.linked <= len(x.text))]


def main_text(html: str | None) -> str:
    """The article of one page, a line for each of its blocks."""
    for by_name in (True, False):
        page = PageLines(by_name)
        page.feed(html or "")
        page.close()
        if page.lines or not html:
            break
    return "\n".join(line.text for line in article_lines(page))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``id``, ``url`` and ``text``, one row per input row.

    Character references are decoded and white space inside a block becomes one space. Pages that are null, empty or hold
    only what is left out have an empty text. A page of plain text is its own main text. Where every element is named like
    something beside an article, names are ignored. Other columns are ignored, whatever their names.
    """
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html")
    )
    return map_batches(rows, _extract, "id bigint, url string, text string")
