"""Main text of web pages, from parser events and smoothed text-to-tag ratios.

The standard library's parser streams a page as events, which become lines: one per block of text,
with the tags met in and before it. Characters per tag are high in running text and low in menus
and link lists. The ratios are smoothed with a Gaussian and cut at a threshold into clusters; the
sections that hold a cluster are the article, short lines of theirs included, and so are short sections
between two of them side by side.

Elements whose tag, role or class says that they are no article text never form lines.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.sources.tables import read_table

#: Elements that end the block before them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary
    table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is not part of an article.
OTHER = frozenset("""aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script
    search select style svg template textarea title video""".split())
SECTIONS = frozenset("article body div main section td".split())
ARTICLES = frozenset("article main".split())
#: Elements that end an open one of the same kind.
CLOSE_THEMSELVES = frozenset("dd dt li option p td th tr".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that name a part beside the article.
HINTS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
COMMENTS = frozenset("comment comments disqus reply".split())
#: Names of lists of further reading; other names with this word may belong to the article.
RELATED = re.compile(r"(?<![\w-])related(?:[-_](?:articles?|content|links|news|posts?|reading|stories))?(?![\w-])")
_WORDS = re.compile(r"(?:(?:has|no|with)[-_])?[a-z0-9]+")


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, and the section each belongs to."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.sections: list[int] = []
        self.parts: list[str] = []
        self.met = 0
        self.around = [0]  # for each section the one that it stands in
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, beside the article, in an article, section
        self.counts: Counter = Counter()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.texts.append(text)
            self.tags.append(max(1, self.met))
            self.sections.append(self.open[-1][3] if self.open else 0)
            self.met = 0

    def close_last(self) -> None:
        self.counts[self.open.pop()[0]] -= 1

    def is_other(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        if tag in OTHER or tag == "header" and not in_article:
            return True
        if tag in ("html", "body", "main"):
            return False
        values = {name: (value or "").lower() for name, value in attrs}
        if tag == "article":  # a page may name its article after anything; comments say so
            return any(w in COMMENTS for w in _WORDS.findall(f"{values.get('class', '')} {values.get('id', '')}"))
        return ("hidden" in values or values.get("aria-hidden") == "true" or values.get("role") in ROLES
                or bool(RELATED.search(f"{values.get('class', '')} {values.get('id', '')}"))
                or any(w in HINTS for w in _WORDS.findall(f"{values.get('class', '')} {values.get('id', '')}"))
                or "display:none" in values.get("style", "").replace(" ", ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.met += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS and tag not in OTHER:
            return
        if tag in BLOCKS:
            self.end_line()
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] == "head" and tag != "title"
                                 or self.open[-1][0] == tag and tag in CLOSE_THEMSELVES):
                self.close_last()
        if tag == "hr":
            return
        _, other, in_article, section = self.open[-1] if self.open else ("", False, False, 0)
        if tag in SECTIONS and not in_article:
            self.around.append(section)
            section = len(self.around) - 1
        self.open.append((tag, other or self.is_other(tag, attrs, in_article), in_article or tag in ARTICLES, section))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.met += 1
        if tag in BLOCKS:
            self.end_line()
        if self.counts[tag]:
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.parts.append(data)


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; at the ends over the lines that there are."""
    reach = max(1, round(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(values, kernel)[reach:-reach]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:-reach]


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 1.0) -> str:
    """The article's lines in page order, joined by spaces; empty where there are none.

    A line belongs to a cluster if its smoothed ratio is at least ``threshold`` standard deviations,
    or the mean where that is less.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.texts:
        return ""
    ratios = _smoothed(np.array([len(t) for t in page.texts]) / np.array(page.tags), sigma)
    chosen = ratios >= min(threshold * ratios.std(), ratios.mean())
    sections = np.array(page.sections)
    around = np.array(page.around)[sections]
    kept = np.isin(sections, sections[chosen])
    for outer in np.unique(around[kept & (sections > 0)]):
        beside = np.flatnonzero(kept & (around == outer))
        kept[beside[0]:beside[-1]] |= around[beside[0]:beside[-1]] == outer
    return " ".join(text for text, keep in zip(page.texts, kept) if keep)


@F.pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(html: Column) -> Column:
    """The main text of each page; a null page counts as empty and gives an empty text."""
    return extracted(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
