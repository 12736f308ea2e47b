"""Main text of web pages: the maximum-scoring run of words and tags.

A page is read as a sequence in which each word scores 1 and each block tag scores
less than 0; tags inside a line and the words of links score nothing. The run with the largest sum is the content region: long
stretches of words with few tags between them outweigh the costs, menus and link
lists do not. A tag costs more the more often it stands outside the article; this
is learned from the labelled pages, those that mark their article with an
``article`` or ``main`` element. On such pages the marked element is kept whole. Elements that never hold article text (menus,
forms, scripts, adverts, reader comments, ...) score nothing and are left out of
the region's text, unless they are wrapped around an article or most of the page.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import packed
from tessera.sources.tables import read_table

# Elements whose text belongs to the line around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Further elements that have a cost of their own; unknown ones share one.
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header html label li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold article text.
APART = set("aside audio button canvas dialog fieldset footer form iframe label nav noscript object option script select style svg template textarea title video".split())
# Those of them whose content is no running text at all.
WORDLESS = set("audio button canvas iframe label noscript object option script select style svg template textarea title video".split())
# Elements whose content is always read as tags and text.
PLAIN = BLOCKS | INLINE
# Elements that are counted by name.
KNOWN = BLOCKS | INLINE | VOID | APART
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Names of page parts in class, id and role attributes that say the same.
APART_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer login "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
COMMENT_NAMES = set("comment comments disqus replies".split())
# Nouns that say nothing of the content: the word before them names the part, as in "comment-list".
_HOLDERS = set(
    "area article articles bar block bottom box button buttons container content entry form inner item items left link links list main outer panel posts right section slot stories thread top unit wrap wrapper".split()
)
_PLAIN_TAG = re.compile("<([a-zA-Z][a-zA-Z0-9]*)>")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Marked elements with fewer words than one in so many of the page's best run are teasers.
_TEASER = 10


def named_part(name: str) -> str:
    """The word of a class, id or role name that says what the element is; empty if none does.

    That is its last word: "main-menu" is a menu, but "share-price" a price. A name such as
    "with-sidebar" tells of something inside the element.
    """
    words = [w.lower() for w in _WORD.findall(name)]
    if words and words[0] in ("has", "no", "with", "without"):
        return ""
    while len(words) > 1 and words[-1] in _HOLDERS:
        words.pop()
    return words[-1] if words else ""


@dataclass(frozen=True)
class PageWeights:
    """Cost of each tag in words; ``other`` for tags not listed."""

    costs: dict[str, float]
    other: float = 1.0

    def cost(self, tag: str) -> float:
        name = tag.removeprefix("/")
        return 0.0 if name in INLINE else self.costs.get(name, self.other)


class PageReader(HTMLParser):
    """Turns a page into ``items``: ``(tag, text)`` with the text None for a tag (``/p`` if it ends an element) and the tag empty for a text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.items: list[tuple[str, str | None]] = []
        self.article = 0  # open article elements
        self.inside: list[bool] = []  # for each item, whether it stands in an article
        self.marked: list[tuple[str, int, int]] = []  # article and main elements: tag, first item and the one after the last
        self.open: dict[str, list[int]] = {}  # first items of the open elements of each tag
        self.ends: dict[int, int] = {}  # last item of each element by its first
        self.apart: list[int] = []  # first items of elements that seem to hold no article text
        self.comments: list[int] = []  # first items of reader comments
        self.words: list[int] = []  # number of words in each item, once the parts that stand apart are left out
        self.feed(html)
        self.close()
        self.marked = [(tag, i, self.ends.get(i, len(self.items) - 1) + 1) for tag, i, _ in self.marked]
        self.leave_out_comments()

    def updatepos(self, i: int, j: int) -> int:
        """Saves counting the lines of the page, which nothing here asks for."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Tags without attributes are most of a page and need no search for them."""
        plain = _PLAIN_TAG.match(self.rawdata, i)
        if not plain or (tag := plain[1].lower()) not in PLAIN:
            return super().parse_starttag(i)
        self.lasttag = tag
        self.handle_starttag(tag, [])
        return plain.end()

    def add(self, tag: str, text: str | None) -> None:
        self.items.append((tag, text))
        self.inside.append(self.article > 0)

    def part_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        # ids of headings, and of all in an article, are made from its text
        named = ("class", "role") if self.article or tag in HEADINGS else ("class", "id", "role")
        return {named_part(name) for k, v in attrs if k in named and v for name in v.split()}

    def stands_apart(self, tag: str, names: set[str]) -> bool:
        if tag in VOID or tag in ("html", "body", "article", "main"):
            return False
        return tag in APART or (tag == "header" and not self.article) or not APART_NAMES.isdisjoint(names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        here = len(self.items)
        if tag in ("p", "li") and self.open.get(tag):  # their end tags may be missing
            self.ends[self.open[tag].pop()] = here - 1
        names = self.part_names(tag, attrs)
        if tag not in VOID and tag not in ("html", "body", "main") and not COMMENT_NAMES.isdisjoint(names):
            self.comments.append(here)
        elif self.stands_apart(tag, names):
            self.apart.append(here)
        if tag in ("article", "main"):
            self.article += 1
            self.marked.append((tag, here, here))
        if tag not in VOID:
            self.open.setdefault(tag, []).append(here)
        self.add(tag, None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("article", "main"):
            self.article = max(0, self.article - 1)
        if self.open.get(tag):
            self.ends[self.open[tag].pop()] = len(self.items)
        self.add("/" + tag, None)

    def handle_data(self, data: str) -> None:
        if data:
            self.add("", data)

    def leave_out_comments(self) -> None:
        """Empties reader comments, however long; articles inside them are comments too.

        An element around the main element is none.
        """
        mains = [i for tag, i, _ in self.marked if tag == "main"]
        starts = [i for i in self.comments if bisect(mains, self.ends.get(i, i)) == bisect(mains, i)]
        self.leave_out(starts)
        done = 0
        for i in starts:
            if done <= i <= (end := self.ends.get(i, -1)):
                self.inside[i:end] = [False] * (end - i)
                done = end
        self.marked = [m for m in self.marked if self.inside[m[1]]]

    def leave_out_apart(self) -> None:
        """Empties the elements that hold no article text, and counts the words of what is left."""
        self.leave_out([i for i in self.apart if self.items[i][0] in WORDLESS])
        self.words = [len(text.split()) if text else 0 for _, text in self.items]
        self.leave_out([i for i in self.apart if self.items[i][0] not in WORDLESS], wrappers=True)

    def leave_out(self, starts: list[int], wrappers: bool = False) -> None:
        """Empties the texts of elements; with ``wrappers``, not of those around an article or most words of the page.

        An element that never ends was no real part of the page and stays.
        """
        if not starts:
            return
        words = list(accumulate(self.words, initial=0)) if wrappers else []
        marks = [i for _, i, _ in self.marked]
        done = 0
        for i in starts:
            end = self.ends.get(i)
            if i < done or end is None:
                continue
            if wrappers and (2 * (words[end] - words[i]) > words[-1] or bisect(marks, end) > bisect(marks, i)):
                continue
            self.items[i:end] = [(tag, text and "") for tag, text in self.items[i:end]]
            if wrappers:
                self.words[i:end] = [0] * (end - i)
            done = end


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the largest sum; an empty run if none is above 0."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def item_scores(page: PageReader, weights: PageWeights) -> list[float]:
    """Words count 1 each, those of links nothing, and tags their cost."""
    costs = {tag: weights.cost(tag) for tag in {tag for tag, _ in page.items}}
    scores, link = [], None
    for i, ((tag, text), words) in enumerate(zip(page.items, page.words, strict=True)):
        scores.append(float(words) if text is not None else -costs[tag])
        if tag == "a":
            link = i
        elif tag == "/a" and link is not None:
            scores[link:i] = [min(s, 0.0) for s in scores[link:i]]
            link = None
    return scores


def content_region(page: PageReader, weights: PageWeights) -> tuple[int, int, bool]:
    """First item of the content, the one after its last, and whether only marked elements count.

    The best run is widened to whole lines. Where a page marks its content, the run is
    sought there and each article it touches is kept whole, or the main element if it touches none.
    Marked elements that the rest of the page outweighs by far are teasers, not the content.
    """
    items, scores = page.items, item_scores(page, weights)
    start, end = best_run(scores)
    if page.marked:
        first, last = best_run([s if inside else min(s, 0.0) for s, inside in zip(scores, page.inside, strict=True)])
        touched = [m for m in page.marked if m[1] < last and first < m[2]] or page.marked
        kept = [m for m in touched if m[0] == "article"] or touched
        first, last = min([m[1] for m in kept] + [first] * (first < last)), max([m[2] for m in kept] + [last])
        words = sum(n for n, inside in zip(page.words[first:last], page.inside[first:last], strict=True) if inside)
        if words and _TEASER * words >= sum(scores[start:end]):
            return first, last, True
    if start < end:
        while start and in_line(items[start - 1]):
            start -= 1
        while end < len(items) and in_line(items[end]):
            end += 1
    return start, end, False


def in_line(item: tuple[str, str | None]) -> bool:
    """Whether an item continues the line around it."""
    return item[1] is not None or item[0].removeprefix("/") in INLINE


def main_text(html: str, weights: PageWeights) -> str:
    """The blocks of the content region, one on each line."""
    page = PageReader(html)
    page.leave_out_apart()
    start, end, marked = content_region(page, weights)
    blocks, line = [], []
    for item, inside in [*zip(page.items[start:end], page.inside[start:end], strict=True), (("/p", None), True)]:
        if not in_line(item):
            blocks.append(" ".join("".join(line).split()))
            line = []
        elif item[1] and (inside or not marked):
            line.append(item[1])
    return "\n".join(b for b in blocks if b)


def tag_counts(html: str) -> Counter[tuple[str, bool]]:
    """Opening tags of a labelled page by whether they stand in its article; empty for other pages."""
    page = PageReader(html)
    if not any(page.inside):
        return Counter()
    return Counter((tag if tag in KNOWN else "other", i) for (tag, text), i in zip(page.items, page.inside, strict=True) if text is None and not tag.startswith("/"))


def learn_weights(pages: DataFrame, least_cost: float = 0.1, most_cost: float = 3.0) -> PageWeights:
    """Tag costs from all labelled pages of ``pages`` (column ``html``).

    A tag costs twice the log-odds of its element standing outside the article, within the
    two limits. The upper one is low, since pages of one layout may have no list or table in
    their articles where others do.
    The counts have one row for each known tag and side.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = sum((tag_counts(html) for html in batch.column(0).to_pylist() if html), Counter())
            rows = [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"tag": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    counts = pages.select("html").mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n"))
    found: dict[str, list[int]] = {}
    for r in counts.collect():
        found.setdefault(r["tag"], [1, 1])[r["inside"]] += r["n"]
    costs = {tag: min(most_cost, max(least_cost, 2 * math.log(outside / inside))) for tag, (outside, inside) in found.items()}
    return PageWeights(costs, costs.get("other", 1.0))


def extract_text(html: Column, weights: PageWeights) -> Column:
    """Main text of an html column; empty for null, for an empty page and where nothing scores above 0."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extracted(html)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Each page as ``page`` (the input row as a struct) with its main ``text``.

    Weights are learned from the labelled pages among them. Repeated rows are all
    returned; an empty table gives no rows.
    """
    return packed(pages).withColumn("text", extract_text(F.col("doc.html"), learn_weights(pages))).withColumnRenamed("doc", "page")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extracted_pages(pages).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
