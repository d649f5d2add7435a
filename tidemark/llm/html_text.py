"""Main text of web pages, by text-to-tag ratio.

The standard library's parser streams through a page and cuts it into lines, one
for each block of text.  Marked boilerplate (menus, forms, adverts, comments) is
left out on the way.  Each line's ratio of characters to tags is smoothed with a
Gaussian, and a threshold splits the ratios into two clusters.  The parts of the page
that reach the upper one are its main text: outermost `article` and `main` elements,
with all their lines, and single lines where most text stands outside such elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that never hold main text, and those that a next one of their kind closes.
LEFT_OUT = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe",
            "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template",
            "textarea", "title", "video"}
SELF_CLOSING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}
# Names in a class, id or role that mark boilerplate.
MARKED = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
          "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
          "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
          "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words after such a name that say nothing about the content.
PLAIN = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content",
         "form", "inner", "item", "items", "left", "link", "links", "list", "outer", "right",
         "section", "slot", "thread", "top", "unit", "wrap", "wrapper"}
REGIONS = {"article", "main"}
SPREAD = 1.0
# Clusters count as different only below this share of the page's highest ratio.
THIN = 0.25


def is_marked(names: str) -> bool:
    """Whether one of the names in a class, id or role marks boilerplate.

    The last word that says something decides: `cookie-notice` and `comment-list` are
    marked, `notice-period` is not.
    """
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
                 if w]
        while len(words) > 1 and words[-1] in PLAIN:
            words.pop()
        if words and words[-1] in MARKED:
            return True
    return False


class Lines(HTMLParser):
    """Collects (text, tags, region) of each line; region 0 is outside all regions.

    Only outermost regions count.  An `article` inside another is a reader's reply to it,
    as the HTML standard has it, and left out.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.skipped: list[str] = []
        self.regions: list[str] = []
        self.n_regions = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.n_regions if self.regions else 0))
            self.tags = 0
        self.parts.clear()

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not self.regions):
            return True
        if tag == "article" and "article" in self.regions:
            return True
        if tag in ("main", "html", "body") or (tag == "article" and not self.regions):
            return False
        return "hidden" in dict(attrs) or is_marked(
            " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if self.skipped == [tag] and tag in SELF_CLOSING:
                self.skipped.clear()
            else:
                if tag not in VOID:
                    self.skipped.append(tag)
                return
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
        if tag not in VOID and self.left_out(tag, attrs):
            self.skipped.append(tag)
        elif tag in REGIONS:
            self.n_regions += not self.regions
            self.regions.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if tag in INLINE or tag in VOID:
                return
            self.skipped.clear()  # an element around the skipped one ends
        if tag not in INLINE:
            self.flush()
        if tag in self.regions:
            while self.regions.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)


def smooth(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian smoothing; weights beyond the ends are left out."""
    reach = int(np.ceil(3 * spread))
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * spread ** 2))
    middle = slice(reach, reach + len(values))
    return (np.convolve(values, kernel)[middle]
            / np.convolve(np.ones(len(values)), kernel)[middle])


def split_threshold(values: np.ndarray) -> float:
    """The threshold between the means of the two clusters that it makes."""
    threshold = float(values.mean())
    for _ in range(50):
        above = values >= threshold
        if above.all():
            break
        new = float(values[above].mean() + values[~above].mean()) / 2
        if abs(new - threshold) < 1e-9:
            break
        threshold = new
    return threshold


def spans(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, first place and last place + 1 of each stretch of equal values."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for first, last in zip(cuts, cuts[1:]):
        yield int(values[first]), first, last


def main_text(html: str | None) -> str:
    """Lines of a page's main text, joined by a line break; empty if it has none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    if not parser.lines:
        return ""
    texts, tags, regions = zip(*parser.lines)
    region = np.array(regions)
    ratios = np.array([len(t) for t in texts]) / np.maximum(tags, 1)
    peaks = np.zeros(parser.n_regions + 1)
    for r, first, last in spans(region):
        ratios[first:last] = smooth(ratios[first:last])
        peaks[r] = max(peaks[r], ratios[first:last].max())
    # Lines outside all regions are main text only where they outweigh those inside.
    weight = np.bincount(region, ratios)
    if weight[0] <= weight[1:].sum():
        peaks[0] = 0
    least = min(split_threshold(ratios), THIN * peaks.max())
    keep = np.where(region == 0, (peaks[0] > 0) & (ratios >= least), peaks[region] >= least)
    return "\n".join(t for t, k in zip(texts, keep) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page.

    A null or empty page has an empty text.  Pages of any length are read whole, and
    repeated rows each get their text.  A column ``text`` is replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    return pages.mapInArrow(extract, StructType(pages.schema.fields
                                                + StructType.fromDDL("text string").fields))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "cast(length(text) AS bigint) AS n_chars")
