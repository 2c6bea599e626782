"""Main text of web pages, found by the container paths that a host's pages agree on.

A container's path names the tags from the root down to it, each with its
first class; digits count as ``#``.  Every page shares out one vote among its
containers by how much running text each holds.  Votes are added up for each
host, and the winning path says where the host keeps its articles.  Every page
is then read again: the text below the winning path is its main text.  A page
without that path, or without a host, falls back to its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from liftpulse.functions.joins import join_dimension
from liftpulse.llm.store import saved, with_workers

BATCH_ROWS = 256
BALLOTS = 3
DEEPEST = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr img br""".split())
# elements that never hold article text
SKIPPED_TAGS = frozenset("""head title script style template noscript nav header footer aside form button select option
    textarea input iframe object svg canvas audio video map dialog menu""".split())
# words in an element's class, id or role that mark page furniture, notices, adverts and reader comments
SKIPPED_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb
    breadcrumbs pagination pager share sharing social related recommended newsletter subscribe subscription signup login
    header masthead footer copyright comment comments disqus respond replies widget toolbar complementary contentinfo
    search hidden""".split())
# a class that starts so only tells what an element has beside it
LAYOUT_WORDS = frozenset("has with without no".split())
KEPT_TAGS = frozenset("html body main article".split())
MARKUP = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)
    ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|/[^>]*+>?)""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in (
    "script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}
WORD = re.compile(r"[a-z]+")
DIGITS = re.compile(r"\d+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# an opening tag that ends an open element of the same kind
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("body article section main div table td th ul ol dl blockquote figure".split())


def _is_furniture(named: dict[str, str]) -> bool:
    if "hidden" in named or named.get("aria-hidden") == "true" or HIDDEN.search(named.get("style", "").lower()):
        return True
    marks = " ".join(named[k] for k in ("class", "id", "role") if k in named).lower().split()
    words = (WORD.findall(mark) for mark in marks)
    return any(w and w[0] not in LAYOUT_WORDS and not SKIPPED_WORDS.isdisjoint(w) for w in words)


@lru_cache(maxsize=256)
def _tags_of(name: str) -> re.Pattern:
    return re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])", re.IGNORECASE)


def _matching_end(html: str, at: int, tag: str) -> int | None:
    """Where the end tag of an element stands whose content starts at ``at``."""
    depth = 1
    for mark in _tags_of(tag).finditer(html, at):
        depth += -1 if mark[1] else 1
        if not depth:
            return mark.start()
    return None


class _Element:
    __slots__ = ("tag", "path", "parent", "skipped", "worth")

    def __init__(self, tag: str, path: str, parent: _Element | None, skipped: bool):
        self.tag, self.path, self.parent, self.skipped, self.worth = tag, path, parent, skipped, 0.0


class Page:
    """The text blocks of a page in order, each with the element that holds it.

    Reads markup in time linear in its length, however broken: an unclosed
    comment or tag ends with the page, and other stray signs are text.
    """

    def __init__(self, html: str):
        self.open = [_Element("", "", None, False)]
        self.opened: dict[str, int] = defaultdict(int)
        self.elements = [self.open[0]]
        self.blocks: list[tuple[_Element, str]] = []
        self.words: list[str] = []
        self.linked = 0
        at, unbalanced = 0, set(ENDS) | {"p"}  # elements whose end can't be looked up
        while mark := MARKUP.search(html, at):
            if mark.start() > at:
                self._text(html[at:mark.start()])
            at = mark.end()
            close, tag, attributes = mark.groups()
            if not tag:
                continue
            tag = tag.lower()
            if close:
                self._end(tag)
                continue
            inside = self.open[-1].skipped
            self._start(tag, attributes)
            if tag in RAW:
                closing = RAW[tag].search(html, at)
                at = closing.start() if closing else len(html)
            elif self.open[-1].skipped and not inside and tag not in VOID and tag not in unbalanced:
                end = _matching_end(html, at, tag)
                if end is None:
                    unbalanced.add(tag)
                else:
                    at = end
        self._text(html[at:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS:
                self._close_until(ENDS[tag])
            if self.opened["p"]:
                self._close_until(("p",))
        above = self.open[-1]
        skipped, kind = above.skipped or tag in SKIPPED_TAGS, ""
        if attributes and not skipped:
            named = {m[1].lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(attributes)}
            skipped = tag not in KEPT_TAGS and _is_furniture(named)
            kind = named.get("class", "").split(None, 1)[0].lower() if named.get("class", "").strip() else ""
        path = above.path
        if tag not in INLINE and len(self.open) < DEEPEST:
            path = f"{path}/{tag}" + (f".{DIGITS.sub('#', kind)[:60]}" if kind else "")
        element = _Element(tag, path, above, skipped)
        self.opened[tag] += 1
        self.open.append(element)
        if tag not in INLINE:
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.opened[tag]:
            while self._pop() != tag:
                pass

    def _text(self, data: str) -> None:
        if data and not self.open[-1].skipped:
            self.words.append(unescape(data) if "&" in data else data)
            if self.opened["a"]:
                self.linked += len(data)

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.opened[tag] -= 1
        return tag

    def _close_until(self, tags: Iterable[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                while len(self.open) > i:
                    self._pop()
                return
            if tag in SCOPES:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            holder = self.open[-1]
            while holder.tag in INLINE:
                holder = holder.parent
            self.blocks.append((holder, text))
            # running text speaks for the container around it, and half as much for the next
            share = max(0.0, len(text) - 2.0 * self.linked)
            around = holder.parent if holder.tag in ("p", "pre", "blockquote", "li", "dd") and holder.parent else holder
            around.worth += share
            if around.parent:
                around.parent.worth += share / 2
        self.words, self.linked = [], 0

    def votes(self) -> list[tuple[str, float]]:
        """The best containers' paths with their shares of the page's vote."""
        worth: dict[str, float] = {}
        for e in self.elements:
            if e.worth:
                worth[e.path] = worth.get(e.path, 0.0) + e.worth
        total = sum(worth.values())
        return [(path, w / total) for path, w in sorted(worth.items(), key=lambda item: (-item[1], item[0]))[:BALLOTS]]

    def text(self, path: str | None) -> str:
        """The blocks below ``path``, or below the page's best container if none are."""
        found = [text for holder, text in self.blocks if _within(holder.path, path)] if path is not None else []
        if not found and self.blocks:
            best = self.votes()
            found = [text for holder, text in self.blocks if not best or _within(holder.path, best[0][0])]
        return "\n".join(found)


def _within(path: str, container: str) -> bool:
    return path.startswith(container) and path[len(container):len(container) + 1] in ("", "/")


def _ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            rows = [(host, path, share) for host, html in zip(part.column("host").to_pylist(), part.column("html"))
                    for path, share in Page(html.as_py()).votes()]
            hosts, paths, shares = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()),
                                   "share": pa.array(shares, pa.float64())})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            texts = [Page(html.as_py()).text(path) for path, html in
                     zip(part.column("path").to_pylist(), part.column("html"))]
            yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"),
                                   "text": pa.array(texts, pa.string())})


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path with the most votes of each host's ``pages (host, html)``.

    Ties go to the first path in alphabetical order.  Pages without a host
    don't vote.
    """
    with_workers(pages.sparkSession)
    votes = (pages.where("host is not null").select("host", "html")
             .mapInArrow(_ballots, "host string, path string, share double")
             .groupBy("host", "path").agg(F.sum(F.round(F.col("share") * 1_000_000).cast("long")).alias("votes")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", -F.length("path"), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages (page_id, url, html)``.

    The text holds the article's blocks in page order, one to a line, with
    character references decoded and white space made single spaces.  Left out
    are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments.  A NULL or empty page, or one that holds
    nothing else, gives an empty text; text without markup is kept whole.
    Repeated rows stay repeated; NULL ids and addresses are kept.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]+)", 1))
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.nullif(host, F.lit("")).alias("host"))
    paths = saved(host_paths(named), "host-paths")
    read = join_dimension(named, paths, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return read.withColumn("n_chars", F.char_length("text").cast("long"))
