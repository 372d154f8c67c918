"""Main text of web pages by the consensus of their host.

Every page scores its containers and votes for the path of the best one. A
path is the chain of container tags with their classes, numbers taken out, so
that pages from one template agree. The path with most votes on a host is then
used to extract all of its pages; a page on which that path holds little text,
or only part of the page's own choice, keeps its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.session import cut_lineage

# Elements whose content is no text, read up to their end tag.
RAW = "script style noscript template textarea iframe svg object title select button"
# Containers that make up a path.
CONTAINERS = set("html body main article section div table tbody tr td center figure blockquote "
                 "nav header footer aside form ul ol dl dialog menu fieldset details".split())
# Elements that start and end a block of text without being part of a path.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr th caption thead tfoot figcaption address "
             "summary legend option".split())
CLUTTER_TAGS = set("nav footer aside form menu dialog head fieldset".split())
# Of these, the ones that some sites put around the whole page.
FRAME_TAGS = {"form", "fieldset"}
# Names of parts beside the article, in a class, id or role.
CLUTTER_WORDS = set("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice notices notification outbrain pagination pager popup promo promotion recommended related
    replies respond share sharing sidebar social sponsor sponsored subscribe taboola toolbar
    complementary contentinfo
""".split())
# Words that may stand next to them in one name. Any other, as in "no-sidebar" or
# "market-share", makes it the name of something else.
BESIDE_WORDS = set("""
    area bar block bottom box buttons column container content form global group inner item items left
    link links list main post posts primary right secondary section site slot top widget wrap wrapper
""".split())
MAIN_WORDS = set("article body content entry main post story text".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    rf"|<({RAW.replace(' ', '|')})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


class Place:
    """A place in the template of a page: a chain of container tags with their classes.

    Containers with the same chain share one place.
    """

    __slots__ = ("tag", "label", "parent", "depth", "inner")

    def __init__(self, tag: str, label: str, parent: Place | None):
        self.tag, self.label, self.parent = tag, label, parent
        self.depth = parent.depth + 1 if parent else 0
        self.inner: dict[str, Place] = {}

    def below(self, tag: str, label: str) -> Place:
        found = self.inner.get(label)
        if found is None:
            found = self.inner[label] = Place(tag, label, self)
        return found

    def and_outer(self) -> Iterator[Place]:
        place = self
        while place:
            yield place
            place = place.parent

    def path(self) -> str:
        return "/".join([p.label for p in self.and_outer()][::-1])


def is_clutter_name(words: set[str]) -> bool:
    return bool(words & CLUTTER_WORDS) and words <= CLUTTER_WORDS | BESIDE_WORDS


class Container:
    """An open container: its place, and whether it is beside the article.

    ``mark`` is the innermost container around the text, itself included, that
    looks like clutter, and ``outer`` the next one around that. ``fixed`` says
    that one of them is clutter by its tag, whatever it holds. ``main`` tells
    that something within the mark announces an article.
    """

    __slots__ = ("tag", "place", "mark", "outer", "fixed", "main")

    def __init__(self, tag: str, attributes: str, parent: Container | None):
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} \
            if attributes else {}
        named = [set(_WORDS.findall(n)) for n in " ".join(names.values()).lower().split()]
        clutter_name = any(map(is_clutter_name, named))
        # A header within an article holds its title; any other is the site's.
        beside = tag in CLUTTER_TAGS or tag == "header" and not (parent and parent.main)
        marked = beside or clutter_name and tag not in ("html", "body", "main", "article")
        self.outer = parent.mark if parent else None
        self.mark = self if marked else self.outer
        self.fixed = parent is not None and parent.fixed or beside and tag not in FRAME_TAGS
        self.main = (not marked and parent is not None and parent.main) or tag == "main" or (
            tag == "article" and not clutter_name) or tag not in ("html", "body") and any(
            n & MAIN_WORDS and not is_clutter_name(n) for n in named)
        classes = re.sub(r"\d+", "#", ".".join(names.get("class", "").split())).replace("/", "|")
        self.tag = tag
        self.place = parent.place.below(tag, f"{tag}.{classes}" if classes else tag) if parent \
            else Place(tag, tag, None)


def outside_clutter(blocks: list[tuple[Container, str, int]]) -> list[tuple[Container, str, int]]:
    """The blocks that are not in clutter.

    A class such as "no-sidebar" or a form may also stand around the whole
    page. So if no article is left, the marked container that holds one counts
    as part of the page, with all around it; clutter inside it stays clutter.
    On pages where nothing announces an article, that is the container with
    nearly all of the text.
    """
    kept = [b for b in blocks if b[0].mark is None]
    if any(c.main and len(text) > 2 * linked for c, text, linked in kept):
        return kept
    worth: Counter[Container] = Counter()
    articles = set()
    for container, text, linked in blocks:
        if container.mark and not container.fixed:
            worth[container.mark] += len(text) - 2 * linked
            if container.main:
                articles.add(container.mark)
    if not worth:
        return kept
    frame = max(worth, key=lambda mark: (mark in articles and worth[mark] > 0, worth[mark]))
    least = max(0, sum(len(text) - 2 * linked for _, text, linked in kept))
    if frame not in articles:
        least = max(9 * least, sum(len(text) - linked for _, text, linked in blocks) / 2)
    if worth[frame] <= least:
        return kept
    page = {None}
    while frame:
        page.add(frame)
        frame = frame.outer
    return [b for b in blocks if b[0].mark in page]


def text_blocks(html: str) -> list[tuple[Place, str, int]]:
    """(place of the container, text, characters inside links) of every block outside clutter.

    End tags without a start are ignored; missing ones end with their parent. A tag
    that is not finished ends with the page.
    """
    root = Container("root", "", None)
    stack, blocks, parts = [root], [], []
    linked, in_link, at = 0, False, 0
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        if parts and stack[-1].tag != "head":
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((stack[-1], text, linked))
        parts.clear()
        linked = 0

    for match in _TOKEN.finditer(html + ">"):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
        elif tag in CONTAINERS or tag == "head":
            close_block()
            if match[2]:
                while opened[tag]:
                    ended = stack.pop().tag
                    opened[ended] -= 1
                    if ended == tag:
                        break
            else:
                if tag == "body":
                    del stack[1 + (len(stack) > 1 and stack[1].tag == "html"):]
                    opened = Counter(c.tag for c in stack[1:])
                stack.append(Container(tag, match[4], stack[-1]))
                opened[tag] += 1
    parts.append(html[at:])
    close_block()
    return [(container.place, text, linked) for container, text, linked in outside_clutter(blocks)]


def best_place(blocks: list[tuple[Place, str, int]]) -> tuple[Place | None, float]:
    """The place with the highest score, and the score.

    A place scores the text below it, links counting against it. Of
    places with the same score the innermost wins, so an inner one is
    chosen only if nothing but links lies around it. If it is part of an article
    or main element, that element is chosen, with its headings.
    """
    scores: dict[Place, int] = {}
    for place, text, linked in blocks:
        for outer in place.and_outer():
            if outer in scores:
                break
            scores[outer] = 0
        scores[place] += len(text) - 2 * linked
    for place in sorted(scores, key=lambda p: -p.depth):
        if place.parent:
            scores[place.parent] += scores[place]
    best = max(((score, place.depth) for place, score in scores.items()), default=(0, 0))
    if best[0] <= 0:
        return None, 0.0
    place = max((p for p, score in scores.items() if (score, p.depth) == best), key=Place.path)
    return next((p for p in place.and_outer() if p.tag in ("article", "main")), place), float(best[0])


def best_path(blocks: list[tuple[Place, str, int]]) -> tuple[str, float]:
    """The path of the best place, '' without one, and its score."""
    place, score = best_place(blocks)
    return place.path() if place else "", score


def place_at(blocks: list[tuple[Place, str, int]], path: str) -> Place | None:
    """The place that a path names on this page."""
    place = None
    if blocks:
        *_, place = blocks[0][0].and_outer()
        for label in path.split("/")[1:]:
            place = place.inner.get(label)
            if place is None:
                break
    return place


def text_below(blocks: list[tuple[Place, str, int]], place: Place | None) -> str:
    """The text of all blocks at or below a place; '' without one."""
    inside = {place: place is not None, None: False}
    texts = []
    for at, text, _ in blocks:
        outer, passed = at, []
        while outer not in inside:
            passed.append(outer)
            outer = outer.parent
        inside.update(dict.fromkeys(passed, inside[outer]))
        if inside[at]:
            texts.append(text)
    return "\n".join(texts)


def main_text(html: str, host_path: str | None) -> str:
    """Text of the host's path, or of the page's own best path.

    The page's own is used if it encloses the host's, which would drop part of
    the article, or if it holds over twice as much text.
    """
    blocks = text_blocks(html)
    own_place = best_place(blocks)[0]
    own = text_below(blocks, own_place)
    agreed_place = place_at(blocks, host_path) if host_path else None
    if agreed_place is None or own_place in tuple(agreed_place.and_outer())[1:]:
        return own
    agreed = text_below(blocks, agreed_place)
    return agreed if 2 * len(agreed) >= len(own) else own


def page_host(url: str = "url") -> F.Column:
    """Lower-case host of a URL without port; '' for null or none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1),
                              F.lit("")))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): the container path most pages of each host vote for.

    Ties go to the path with the higher total score, then to the later in
    code-point order. Pages without text have no vote.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [best_path(text_blocks(h or "")) for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes], pa.string()),
                 pa.array([v[1] for v in votes], pa.float64())], ["host", "path", "score"])

    votes = pages.select(page_host(url_col).alias("host"), html_col).mapInArrow(
        vote, "host string, path string, score double").where("path != ''")
    return (votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
            .groupBy("host").agg(F.max(F.struct("votes", "score", "path")).alias("best"))
            .select("host", "best.path"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      text: str = "text") -> DataFrame:
    """The pages with their main text in column ``text`` instead of the markup.

    Null and empty pages have the empty text. Pages without a URL form one
    host. Other columns are kept, but for one already called ``text``.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_col, text)]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, path = (batch.column(len(kept) + i).to_pylist() for i in (0, 1))
            found = [main_text(h or "", p) for h, p in zip(html, path, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, pa.string())],
                                             schema.names)

    # Stored first, the table's size is known when the join is planned. A small one is
    # broadcast, so that pages stay where they are however many a host has.
    paths = cut_lineage(host_paths(pages, url_col, html_col).toDF("_host", "_path"), "host-paths")
    return (pages.withColumn("_page_host", page_host(url_col))
            .join(paths, F.col("_page_host") == F.col("_host"), "left")
            .select(*[F.col(f.name) for f in kept], html_col, "_path").mapInArrow(extract, schema))
