"""Main text of web pages.

The standard library's parser turns a page into a stream of events, and those
into lines: blocks of text with the number of tags inside them. Prose has much
text for each tag; menus and lists of links have little. The text-to-tag ratio
of the lines is smoothed with a Gaussian kernel, so that a short paragraph
keeps the weight of its neighbours, and the lines above a threshold are the
content. What the markup says about a part (an article, an advert, reader
comments ...) only adds to the weight of its lines or takes from it. Elements
that never hold prose, such as scripts, menus and forms, are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.tables import ship_package

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold the main text.
OTHER = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object "
                  "svg canvas audio video menu dialog".split())
#: Words in class, id and role attributes of parts that mostly aren't the main text.
HINTS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies copyright disqus disclaimer dialog discussion feedback footer gdpr "
                  "masthead menu menubar modal nav navbar navigation newsletter notice notification outbrain pagination pager "
                  "popup promo promoted promotion recommended related reply replies respond search share sharing sidebar "
                  "signup social sponsor sponsored subscribe taboola tags toolbar widget".split())
#: Words before a hint that tell what surrounds or lacks such a part.
ABOUT = frozenset("has have with without no".split())
#: Elements that hold a main text by their meaning, and the weight of their lines.
MAIN, MAIN_WEIGHT = frozenset(("article", "main")), 2.0
#: Elements whose lines form a region.
REGION = MAIN | frozenset("body div section td".split())
#: Weight of text for each hinted element around it: to find how many such
#: elements surround the main text, and for lines with more of them than that.
HINT_WEIGHT, BEYOND_WEIGHT = 0.1, 0.01
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Line:
    """One block of text."""

    text: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    main: int = 0  # innermost main element, from 1
    hints: int = 0
    region: int = 0
    heading: bool = False


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines = [Line()]
        self.open: list[tuple[str, bool, int, int, int]] = []  # tag, left out, main element, hinted elements, region
        self.counts: Counter[str] = Counter()  # open elements of each tag
        self.regions = 0

    def _next(self, heading: bool = False) -> None:
        if self.lines[-1].text:
            self.lines.append(Line())
        line = self.lines[-1]
        line.main, line.hints, line.region = self.open[-1][2:] if self.open else (0, 0, 0)
        line.heading = heading

    def _close(self, at: int) -> None:
        self.counts.subtract(x[0] for x in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" and self.lines[-1].text:
                self.lines[-1].text.append(" ")
            elif tag not in INLINE:
                self._next()
            return
        if tag not in INLINE:  # a block ends the paragraph, or the item before it
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name == "p" or name == tag == "li":
                    self._close(i)
                    break
                if name not in INLINE:
                    break
        out, main, hints, region = self.open[-1][1:] if self.open else (False, 0, 0, 0)
        out = out or tag in OTHER or tag == "header" and not main or _is_hidden(attrs)
        hints += tag not in INLINE and tag not in ("html", "body") and _is_hinted(attrs)
        if tag in REGION:
            self.regions += 1
            region = self.regions
            main = region if tag in MAIN else main
        self.open.append((tag, out, main, hints, region))
        self.counts[tag] += 1
        if tag in INLINE:
            self.lines[-1].tags += 1
        else:
            self._next(heading=tag in ("h1", "h2", "h3", "h4", "h5", "h6"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:  # what the search passes gets closed, so it is linear over a page
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self._close(i)
        if tag not in INLINE:
            self._next()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            line = self.lines[-1]
            if line.text or not data.isspace():
                line.text.append(data)
                if self.counts["a"]:
                    line.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true"
               or name == "style" and value and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value) for name, value in attrs)


def _is_hinted(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for part in value.split():
                words = [x.lower() for x in _WORD.findall(part)]
                if not HINTS.isdisjoint(words) and ABOUT.isdisjoint(words):
                    return True
    return False


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach), kernel / kernel.sum(), "valid")


def main_text(html: str | None, sigma: float = 1.5, threshold: float = 0.5) -> str:
    """Main text of a page: white space inside a block becomes one space, and
    blocks are joined by one. Empty for null and for pages without any text.

    Content lines have a smoothed and weighted ratio of `threshold` times the
    mean or more, where the mean weighs lines by their text. A region whose
    text is content for the most part counts with its other lines, except for
    links; an article or main element also with links right under a heading, so
    that it keeps its lists of sources. Headings and short gaps between content count too.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(x, text) for x in parser.lines if (text := " ".join("".join(x.text).split()))]
    if not lines:
        return ""
    sizes = np.array([len(text) for _, text in lines], float)
    own = np.maximum(sizes - [x.linked for x, _ in lines], 0)
    main = np.array([x.main for x, _ in lines])
    hints = np.array([x.hints for x, _ in lines])
    weight = np.where(main > 0, MAIN_WEIGHT, 1.0)
    # The main text itself can be in a hinted element; only further ones count against a line.
    beyond = np.maximum(hints - np.bincount(hints, own * weight * HINT_WEIGHT ** hints).argmax(), 0)
    weight *= BEYOND_WEIGHT ** beyond
    ratio = _smooth(own / (1 + np.array([x.tags for x, _ in lines])), sigma) * weight
    content = ratio >= threshold * np.average(ratio, weights=sizes * weight)
    prose = own > 0.5 * sizes
    if (content & prose).any():  # links next to prose only fill gaps
        content &= prose
    regions = np.array([x.region for x, _ in lines])
    chosen = np.bincount(regions, sizes * content) > 0.5 * np.bincount(regions, sizes)
    plain = sizes * (beyond == 0)
    whole = np.bincount(main, plain * content) > 0.5 * np.bincount(main, plain)
    headed = np.zeros(len(lines), bool)  # links with only links between them and a heading
    for i in range(1, len(lines)):
        headed[i] = not prose[i] and main[i] == main[i - 1] and (lines[i - 1][0].heading or headed[i - 1])
    keep = content | chosen[regions] & prose | whole[main] & (main > 0) & (beyond == 0) & (prose | headed)
    at = np.flatnonzero(keep)
    for a, b in zip(at, at[1:]):
        if b - a <= 3:
            keep[a:b] |= beyond[a:b] <= max(beyond[a], beyond[b])
    for i in range(len(lines) - 2, -1, -1):
        keep[i] |= lines[i][0].heading and keep[i + 1] and beyond[i] <= beyond[i + 1]
    return " ".join(text for (_, text), kept in zip(lines, keep) if kept)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Adds text and n_chars (its code points) to the `keep` columns of `pages`.
    Every row is read whole and for itself; repeated rows give equal texts."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x) for x in batch["_html"]]
            yield batch.drop(columns="_html").assign(text=texts, n_chars=[len(x) for x in texts])

    rows = pages.select(*keep, F.col(html).alias("_html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_html")
    return rows.mapInPandas(extract, f"{schema}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
