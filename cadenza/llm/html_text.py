"""Main text of web pages, by the text-to-tag ratio of their lines.

The standard library's parser streams a page's events. Every block of the page is one line with
its text length per tag. The ratios are smoothed with a Gaussian, a threshold between the two
clusters of smoothed values is found, and the regions whose lines lie above it are the content.
Where the page has article elements, only these are regions. Elsewhere, regions are dropped only
where the clusters are clearly apart, and blocks between content blocks of the same ancestor are
content too. Runs of links are menus or suggestions wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.storage import table

#: Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "aside button dialog footer form head iframe math menu nav noscript object script select style svg template "
    "textarea title video audio canvas".split())
#: Elements that hold no text and have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind (or a paragraph) when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Names in an element's class, id or role that mark it as no part of an article.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside these in a name, as in "sidebar-left" or "comment-list".
BESIDE_MARKS = frozenset("area bar block bottom box inner item items left links list post posts primary right secondary section site top".split())
REGIONS = frozenset("div section td blockquote body".split())
#: Width of the Gaussian, in lines.
SIGMA = 1.5
#: How many times the text per tag of the lower cluster the upper one has, where they are clearly apart.
APART = 4

#: Why a line may be left out: it is in a form, in a marked element, or in one that never holds an article.
#: ``AGAIN`` is an article inside a form or marked element.
IN, AGAIN, FORM, MARKED, NEVER = range(5)

#: The share of a line's text inside links, and the links in the line, that make it a link bar.
#: Lines beside each other that are wholly links are a list of links.
LINKED, LINKS = 0.75, 3
#: How the closing lines of a page begin or end that state its rights.
RIGHTS = re.compile(r"\s*(©|\(c\)|copyright\b)|.*\ball rights reserved\W*$", re.I)

_WORD = re.compile(r"[a-z]+")


def _marked(names: str) -> bool:
    """Whether one of an element's names consists of marks, and not only contains one."""
    words = (set(_WORD.findall(name)) for name in names.lower().split())
    return any(w & MARKS and w <= MARKS | BESIDE_MARKS for w in words)


class _Lines(HTMLParser):
    """Collects (text, tags, region, why left out, linked share, links) for each block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, float, int]] = []
        self.open: list[tuple[str, int, int, bool, bool]] = []  # element, region, why left out, in an article, in a link
        self.names: Counter[str] = Counter()  # of the open elements
        self.pieces: list[str] = []
        self.tags = self.linked = self.links = 0
        self.parents = [0]  # the region around each region
        self.articles: set[int] = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, region, out, *_ = self.open[-1] if self.open else ("", 0, IN)
            self.lines.append((text, self.tags, region, out, self.linked / len(text), self.links))
            self.tags = 0
        self.linked = self.links = 0
        self.pieces.clear()

    def close_through(self, names: set[str] | frozenset[str]) -> None:
        """End the innermost open element of these names, and all inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                if any(x[0] in BLOCKS or x[2] for x in self.open[i:]):
                    self.end_line()
                self.names.subtract(x[0] for x in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in ("table", "ul", "ol", "dl") and "li" in names | {"td"} and self.open[i][0] not in names:
                return  # an inner list or table doesn't end the outer one's items

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.end_line()
            if any(x[0] == "p" for x in self.open[-4:]):
                self.close_through({"p"})
        if tag in ENDS and any(self.names[name] > 0 for name in ENDS[tag]):
            self.close_through(ENDS[tag])
        self.tags += 1
        if tag in VOID:
            return
        _, region, out, article, linked = self.open[-1] if self.open else ("", 0, IN, False, False)
        marked = any(v and k in ("class", "id", "role") and _marked(v) for k, v in attrs)
        before = out
        if tag in ("article", "main"):
            if out in (FORM, MARKED) and not article and not marked:
                out = AGAIN
        elif tag == "form" and not article:
            out = max(out, FORM)
        elif tag in LEFT_OUT or tag == "header" and not article:
            out = NEVER
        elif marked and tag not in ("body", "html"):
            out = max(out, MARKED)
        if out != before:
            self.end_line()
        if not article and (tag in REGIONS or tag in ("article", "main")):
            self.parents.append(region)
            region, article = len(self.parents) - 1, tag in ("article", "main")
            if article:
                self.articles.add(region)
        self.links += tag == "a"
        self.names[tag] += 1
        self.open.append((tag, region, out, article, tag == "a" or linked and tag not in BLOCKS))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in VOID and self.names[tag] > 0:
            self.close_through({tag})

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.open and self.open[-1][4]:
            self.linked += len(data.strip())


def _threshold(values: np.ndarray) -> float:
    """The middle between the means of the lower and the upper cluster."""
    cut = float(values.mean())
    for _ in range(20):
        low, high = values[values <= cut], values[values > cut]
        if not len(low) or not len(high):
            return cut
        moved = (low.mean() + high.mean()) / 2
        if abs(moved - cut) < 1e-9:
            break
        cut = float(moved)
    return cut


def _with_reasons_settled(parser: _Lines) -> list[tuple[str, int, int, bool]]:
    """(text, tags, region, left out) for each block.

    An article inside a form or marked element counts where the page has no other; elsewhere it may
    be a reader's comment. A form counts where it holds most of the page's text.
    """
    lengths = [0] * 5
    for text, _, _, why, *_ in parser.lines:
        lengths[why] += len(text)
    wanted = {IN}
    if not any(why == IN and region in parser.articles for _, _, region, why, *_ in parser.lines):
        wanted.add(AGAIN)
        if lengths[FORM] > lengths[IN] + lengths[AGAIN] and not lengths[AGAIN]:
            wanted.add(FORM)
    apart = _links_and_rights(parser)
    return [(text, tags, region, why not in wanted or i in apart) for i, (text, tags, region, why, *_) in enumerate(parser.lines)]


def _links_and_rights(parser: _Lines) -> set[int]:
    """Lines that are link bars or in lists of links, and what states the rights at the end of a page."""
    whole = [linked >= LINKED for *_, linked, _ in parser.lines]
    found = {i for i, (*_, links) in enumerate(parser.lines)
             if whole[i] and (links >= LINKS or i and whole[i - 1] or i + 1 < len(whole) and whole[i + 1])}
    for i in range(len(parser.lines) - 1, max(-1, len(parser.lines) - 4), -1):
        if parser.lines[i][2] not in parser.articles and RIGHTS.match(parser.lines[i][0]):
            found.add(i)
    return found


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, one per line, without markup and page furniture.

    Character references are decoded and white space within a block becomes one space. A null or
    empty page, and one without text, give an empty string.
    """
    parser, html = _Lines(), html or ""
    if html.rfind("<!--") > html.rfind("-->"):
        html += "-->"  # or the parser would search for the end of every open comment
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _with_reasons_settled(parser)
    if not any(not out for *_, out in lines):
        return ""
    ratio = np.array([0.0 if out else len(text) / (tags + 1) for text, tags, _, out in lines])
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.log1p(np.convolve(np.pad(ratio, 4, mode="edge"), kernel / kernel.sum(), mode="valid"))
    cut = _threshold(smooth)
    size, above = defaultdict(int), defaultdict(int)
    for (text, _, region, out), value in zip(lines, smooth):
        if not out:
            size[region] += len(text)
            above[region] += len(text) * (value >= cut)
    articles = parser.articles & size.keys()
    best = max(articles or size, key=lambda r: (above[r], size[r], -r))
    if articles:
        content = {r for r in articles if r == best or 2 * above[r] > size[r]}
        return "\n".join(text for text, _, region, out in lines if not out and region in content)
    inside = np.array([not out for *_, out in lines])
    low, high = smooth[inside & (smooth < cut)], smooth[inside & (smooth >= cut)]
    if not len(low) or not len(high) or high.mean() - low.mean() < np.log(APART):
        return "\n".join(text for text, *_, out in lines if not out)
    around = _shared_ancestors(parser.parents, [region for _, _, region, out in lines if not out])
    reach = {}
    for i, (_, _, region, out) in enumerate(lines):
        if not out and (region == best or 2 * above[region] > size[region]):
            reach[region] = reach.get(region, (i, i))[0], i
            reach[around[region]] = reach.get(around[region], (i, i))[0], i
    between = lambda i, r: r in reach and reach[r][0] <= i <= reach[r][1]
    return "\n".join(text for i, (text, _, region, out) in enumerate(lines) if not out and (between(i, region) or between(i, around[region])))


def _shared_ancestors(parents: list[int], regions: list[int]) -> list[int]:
    """For each region, the nearest one around it that holds other text too."""
    held = [0] * len(parents)
    for region in regions:
        held[region] += 1
    for region in range(len(parents) - 1, 0, -1):
        held[parents[region]] += held[region] > 0
    around = [0] * len(parents)
    for region in range(1, len(parents)):
        parent = parents[region]
        around[region] = around[parent] if held[parent] == 1 else parent
    return around


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, and ``text``: the main text of each row's page. All rows are kept."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([main_text(x.as_py()) for x in part.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[1:], texts], names=[*keep, "text"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(pages[html], *(pages[c] for c in keep)).mapInArrow(batches, f"{schema}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What does each crawled page say? One row per page with its main text and its length."""
    return extract(table(spark, folder, "pages")).selectExpr("*", "CAST(char_length(text) AS BIGINT) AS n_chars")
