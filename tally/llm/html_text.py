"""The main text of web pages, with site templates recognised across pages.

A page is cut into blocks of text, each inside an element of its tree. Elements
that name their own role (navigation, footers, adverts, forms, comments) are left
out. If a page marks its article, only the article counts. A compound name that
holds such a word, as in ``ad-slot``, counts only if its element holds a small
share of the text, since ``has-sidebar`` may stand around everything.

The site decides what else to leave out: the trees of all pages of a host are
merged, and each branch gets an importance from two entropies, of how it is
built and of what it says. A branch that is built alike and says the same on page
after page has an importance near zero and is removed. Headings alone are no such
branch, as many articles have a summary. Inside an article, only elements with a
class or id of their own are judged.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>
    |<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
MAIN = frozenset(("article", "main"))
# Elements, roles and whole names in class or id that name something other than the text.
OTHER_TAGS = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer cookie cookies consent popup modal comment comments disqus replies related share "
    "sharing social newsletter subscribe site-footer main-navigation site-navigation cookie-banner cookie-notice "
    "comments-area comment-list disqus_thread related-posts share-buttons social-share".split())
# Words that say so as parts of a name too, and the share of the text that such an element holds at most.
# Readers may write more than the author.
PART_SHARES = dict.fromkeys(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice notices newsletter "
    "subscribe share sharing social related breadcrumb breadcrumbs sidebar popup modal".split(), 0.3)
PART_SHARES |= dict.fromkeys("comment comments replies disqus".split(), 0.9)
# These belong to the text inside an article, where they hold its heading.
HEADERS = frozenset(("header", "masthead", "banner"))

MIN_PAGES = 3
CONTENT_WEIGHT = 0.9
MIN_IMPORTANCE = 0.3


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset("li tr td th dt dd".split())
_LISTS = frozenset("ul ol table dl".split())
_NOT_P = BLOCKS - {"p"}


class Element(NamedTuple):
    """An element of a page's tree: its parent's place, and what its start tag says."""

    parent: int
    path: int  # checksum of the labels from the root
    heading: bool
    judged: bool  # whether its site may leave it out
    share: float  # left out if it holds less than this share of the text


class Block(NamedTuple):
    element: int
    in_main: bool
    text: str


class StartTag(NamedTuple):
    label: bytes
    other: bool  # holds something other than the text
    named: bool
    share: float


@lru_cache(20_000)
def _start_tag(tag: str, attributes: str, in_main: bool) -> StartTag:
    other, words, names, parts = tag in OTHER_TAGS, set(), set(), set()
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "role":
            other |= value.strip("\"'").lower() in OTHER_ROLES
        elif name.lower() == "hidden":
            other = True
        else:
            words.update(_NAME_WORD.findall(value.lower()))
            names.update(value.strip("\"'").lower().split())
            parts.update(x.lower() for x in _NAME_PART.findall(value))
    share = 0.0
    if tag not in MAIN and tag not in ("body", "html"):
        other |= not names.isdisjoint(OTHER_NAMES)
        other |= not in_main and (tag in HEADERS or not names.isdisjoint(HEADERS))
        share = max((PART_SHARES.get(x, 0.0) for x in parts), default=0.0)
    return StartTag(".".join(("/" + tag, *sorted(words))).encode(), other, bool(words), share)


def _read_start_tag(tag: str, attributes: str, in_main: bool) -> StartTag:
    names_itself = attributes and _ATTRIBUTE.search(attributes)
    return _start_tag(tag, attributes if names_itself else "", in_main)


def page_blocks(html: str | None) -> tuple[list[Element], list[Block]]:
    """The tree, and the blocks of text outside elements that name another role, in page order.

    If such an element holds the page's only article, the article counts all the same.
    """
    html = html or ""
    elements = [Element(-1, 0, False, False, 0.0)]
    open_tags: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, element, other, article
    opened: Counter[str] = Counter()
    found: list[tuple[int, Block]] = []
    held = 0  # articles inside elements that name another role, numbered from 1; -1 is any other article
    text: list[str] = []
    at = 0

    def close_block() -> None:
        if text:
            if joined := " ".join(unescape("".join(text)).split()):
                _, element, _, article = open_tags[-1]
                found.append((article, Block(element, article != 0, joined)))
            text.clear()

    def close_to(tags, within) -> None:
        """Close the innermost of ``tags``, unless one of ``within`` is open inside it."""
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth][0] in tags:
                opened.subtract(x[0] for x in open_tags[depth:])
                del open_tags[depth:]
                return
            if open_tags[depth][0] in within:
                return

    for mark in _MARKUP.finditer(html):
        if mark.start() > at and not open_tags[-1][2]:
            text.append(html[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            text.append(" ")
        if not tag or tag in VOID:
            continue
        if mark["end"]:
            close_to((tag,), () if tag in BLOCKS else BLOCKS)
            continue
        if tag in BLOCKS:
            close_to(("p",), _NOT_P)
        if tag in _CELLS:
            close_to((tag,), _LISTS)
        _, parent, other, article = open_tags[-1]
        start = _read_start_tag(tag, mark["attributes"], article != 0)
        if start.other and not other:
            close_block()
        elements.append(Element(parent, zlib.crc32(start.label, elements[parent].path),
                                tag in HEADINGS or elements[parent].heading, start.named or article == 0, start.share))
        if tag in MAIN and not article:
            held += other
            other, article = False, held if other else -1
        open_tags.append((tag, len(elements) - 1, other or start.other, article))
        opened[tag] += 1
    if not open_tags[-1][2]:
        text.append(html[at:])
    close_block()
    only = held == 1 and all(article >= 0 for article, _ in found)
    return elements, [block for article, block in found if article <= 0 or only]


def _without(elements: list[Element], blocks: list[Block], left_out: Callable[[int], bool]) -> list[Block]:
    """The blocks outside all elements that are ``left_out``."""
    out = [False] * len(elements)
    for i, element in enumerate(elements):
        out[i] = i > 0 and (out[element.parent] or left_out(i))
    return [block for block in blocks if not out[block.element]]


def _sums(elements: list[Element], values: list[int]) -> list[int]:
    """For each element, the values of itself and all elements inside it."""
    for i in range(len(elements) - 1, 0, -1):
        values[elements[i].parent] += values[i]
    return values


def _candidates(html: str | None) -> tuple[list[Element], list[Block]]:
    """The tree and the blocks of the article, or else all, without small elements that name another role."""
    elements, blocks = page_blocks(html)
    blocks = [block for block in blocks if block.in_main] or blocks
    if any(element.share for element in elements):
        sizes = [0] * len(elements)
        for block in blocks:
            sizes[block.element] += len(block.text)
        sizes = _sums(elements, sizes)
        blocks = _without(elements, blocks, lambda i: sizes[i] < elements[i].share * sizes[0])
    return elements, blocks


def branches(html: str | None) -> list[tuple[int, int, int]]:
    """Path, build and content of each branch that the site judges, as checksums."""
    elements, blocks = _candidates(html)
    content, build, plain = ([0] * len(elements) for _ in range(3))
    for block in blocks:
        content[block.element] += zlib.crc32(block.text.encode())
        build[block.element] += elements[block.element].path
        plain[block.element] += not elements[block.element].heading
    found: dict[int, list[int]] = {}
    for element, *sums in zip(elements, *(_sums(elements, x) for x in (content, build, plain))):
        if sums[2] and element.judged:
            total = found.setdefault(element.path, [0, 0])
            total[0] += sums[1]
            total[1] += sums[0]
    return [(path, *total) for path, total in found.items()]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article, or else all blocks, without those that lie in a branch of ``template``.

    An article of which nothing would be left is kept: the site then has it on several pages.
    """
    elements, blocks = _candidates(html)
    kept = blocks
    if template:
        kept = _without(elements, blocks, lambda i: elements[i].judged and elements[i].path in template)
    return "\n".join(block.text for block in kept or blocks if kept or block.in_main)


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the paths of its unimportant branches, from ``host, html``.

    A branch must stand on three different pages of the host. Copies of a page
    count once. Counts are summed per build and content before they meet by
    branch, so a host with very many pages is spread over tasks.
    """
    kind = pa.list_(pa.struct([("path", pa.int64()), ("build", pa.int64()), ("content", pa.int64())]))

    @F.arrow_udf("array<struct<path:bigint,build:bigint,content:bigint>>")
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield pa.array([[dict(zip(("path", "build", "content"), x)) for x in branches(page)]
                            for page in html.to_pylist()], kind)

    nodes = (pages.select("host", F.xxhash64("html").alias("page"), parsed.asNondeterministic()("html").alias("nodes"))
             .filter(F.size("nodes") > 0).select("host", "page", F.explode("nodes").alias("node"))
             .select("host", "page", "node.*").distinct())

    def entropy(signature: str) -> DataFrame:
        """Entropy over pages to the base of their number: 0 if all are alike, 1 if all differ."""
        counts = nodes.groupBy("host", "path", signature).agg(F.count("*").alias("n"))
        total = F.sum("n")
        return counts.groupBy("host", "path").agg(total.alias("pages"), F.when(
            total > 1, (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)).alias(signature))

    importance = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("build")
    return (entropy("content").join(entropy("build").drop("pages"), ["host", "path"])
            .filter((F.col("pages") >= MIN_PAGES) & (importance < MIN_IMPORTANCE))
            .groupBy("host").agg(F.collect_list("path").alias("template")))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``page_id, url, html``; empty if there is none.

    White space inside a block becomes one space, and blocks are joined by line
    breaks. A null html is an empty page. Pages without a host are judged alone.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    # Stored, so that the join knows its size and need not move the pages if it is small.
    templates = stored(site_templates(pages.filter("host is not null")), "site-templates")

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, template in batches:
            yield pa.array([main_text(page, frozenset(paths or ()))
                            for page, paths in zip(html.to_pylist(), template.to_pylist())], pa.string())

    found = pages.join(templates, "host", "left").select(
        "page_id", "url", text.asNondeterministic()("html", "template").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
