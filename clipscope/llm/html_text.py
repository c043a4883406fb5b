"""Main text of web pages, found by differencing pages with their nearest URL.

Within a host, the different pages are sorted by URL path and each is paired with
the nearer of its two neighbours.  The text lines of every pair are aligned by a longest
common subsequence: lines that both pages share are the site's template and go.
Two corrections by markup follow: shared lines inside the article element stay
(syndicated text is no template), and unshared lines in menus, headers, footers,
sidebars, notices, adverts, forms or reader comments go.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Container, Hashable, Iterator
from functools import lru_cache
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.llm.files import settled
from clipscope.shipping import ship_package

_SILENT = "script|style|title|template|noscript|svg|iframe|object|canvas|select|textarea|button|math"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside dialog menu".split())
#: Words in class, id and role that name what is not the article.
_FURNITURE_WORDS = frozenset(
    "ad ads adbox advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget widgets".split())
_HEAD_WORDS = frozenset(("header", "topbar"))
_BODY_WORDS = frozenset(("article", "main"))
#: Words that say nothing about the content: "comment-list" names comments, "related-work" is a topic.
_BOX_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons container count group holder icon icons inner item items js left "
    "link links list module outer panel post posts primary right row secondary section site slot stories top unit wp wrap wrapper".split())
#: Names with these words describe how a wrapper arranges its parts: "has-sidebar".
_LAYOUT_WORDS = frozenset("content has layout no with without".split())
#: Furniture words that, on a section or heading of an article, are its topic.
_TOPIC_WORDS = frozenset("advertising banner consent cookie cookies copyright dialog discussion form login menu navigation notice "
                         "promotion reply search social sponsor subscription".split())
_TOPIC_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())


_HASH_BYTES = 8


class Line(NamedTuple):
    text: str
    furniture: bool
    article: bool


class _Open(NamedTuple):
    tag: str
    furniture: bool  # by an element or a whole name
    wrapper: bool  # by a part of a name, which an article inside disproves
    inner: bool  # furniture within the article, whatever is around it
    article: bool
    begun: bool  # within an element that is an article, not only named after one
    form: int  # number of the form around, or 0


def text_lines(html: str) -> list[Line]:
    """The page's lines in order, one per block, with what the markup around each says.

    A form with most of the page's text is no furniture: some sites wrap whole pages in one.
    If all of a page seems to be furniture, what is around its article does not count.
    """
    found: list[tuple[str, _Open]] = []
    stack = [_Open("", False, False, False, False, False, 0)]
    words: list[str] = []
    forms = 0

    def end_line() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            found.append((text, stack[-1]))

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            words.append(html[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
        elif tag in _INLINE and not m[4]:
            continue
        elif m[2]:
            end_line()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if tag not in _INLINE:
                end_line()
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].tag in (tag, "p"):
                    stack.pop()  # their end tags may be left out
            if tag not in _VOID and tag not in _INLINE:
                forms += tag == "form"
                stack.append(_inside(stack[-1], tag, m[4], forms))
    words.append(html[at:])
    end_line()

    sizes: Counter[int] = Counter()
    for text, x in found:
        if not (x.furniture or x.wrapper):
            sizes[x.form] += len(text)
    pages = {0} | {form for form, size in sizes.items() if 2 * size > sizes.total()}
    lines = [Line(text, x.furniture or x.wrapper or x.form not in pages, x.article) for text, x in found]
    if all(x.furniture for x in lines):
        lines = [Line(text, x.inner or not x.article, x.article) for text, x in found]
    return lines


@lru_cache(1 << 14)
def _names(attributes: str) -> frozenset[frozenset[str]]:
    """The words of each name in class, id and role."""
    return frozenset(frozenset(w.lower() for w in _WORD.findall(name))
                     for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


def _inside(outer: _Open, tag: str, attributes: str, forms: int) -> _Open:
    names = _names(attributes) if "=" in attributes else frozenset()
    begins = tag in ("article", "main") or any(len(n) == 1 and n <= _BODY_WORDS for n in names)
    article = outer.article or begins or any(n & _BODY_WORDS for n in names)
    within = outer.article or begins
    words = _FURNITURE_WORDS if within else _FURNITURE_WORDS | _HEAD_WORDS
    if within and (tag in _TOPIC_TAGS or frozenset(("section",)) in names):
        words -= _TOPIC_WORDS
    if tag == "form":
        words -= {"form"}
    plain = tag not in ("html", "body")
    own = tag in _FURNITURE or plain and (
        not within and tag == "header" or bool(_HIDDEN.search(attributes))
        or any(n & words and all(w in words or w in _BOX_WORDS or w.isdigit() for w in n) for n in names))
    part = plain and not within and any(n & words and not n & _LAYOUT_WORDS for n in names)
    return _Open(tag, outer.furniture or own, part or outer.wrapper and not begins, own or outer.inner and (outer.begun or not begins),
                 article, outer.begun or begins, forms if tag == "form" else 0 if begins else outer.form)


def common_lines(a: list[Hashable], b: list[Hashable], step: int = 256) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists.

    The table of lengths is kept as one bit vector per line of ``b``, of which
    every ``step``-th is stored and the others are worked out again going back.
    """
    both = set(a) & set(b)
    places = [i for i, x in enumerate(a) if x in both]
    b = [x for x in b if x in both]
    where: dict[Hashable, int] = {}
    for bit, i in enumerate(places):
        where[a[i]] = where.get(a[i], 0) | 1 << bit
    full = (1 << len(places)) - 1

    def rows(v: int, part: list[Hashable]) -> list[int]:
        out = [v]
        for x in part:
            u = v & where[x]
            v = ((v + u) | (v - u)) & full
            out.append(v)
        return out

    stored = [full]
    for k in range(0, len(b), step):
        stored.append(rows(stored[-1], b[k: k + step])[-1])
    found, i = set(), len(places)
    for k in range((len(b) - 1) // step, -1, -1):
        block = rows(stored[k], b[k * step: (k + 1) * step])
        j = len(block) - 1
        while i and j:
            bit = 1 << (i - 1)
            if block[j] & bit:
                i -= 1
            elif not block[j - 1] & bit:
                j -= 1
            else:
                found.add(places[i - 1])
                i, j = i - 1, j - 1
    return found


def main_text(lines: list[Line], shared: Container[int] | None) -> str:
    """The lines that are neither template nor furniture, joined by one space.

    ``shared`` holds the places of the lines that the page with the nearest URL has
    too; of these only lines of the article stay.  Without such a page (None) the
    markup alone decides: if it marks an article, only its lines count.
    """
    if shared is None:
        marked = any(x.article and not x.furniture for x in lines)
        return " ".join(x.text for x in lines if not x.furniture and (x.article or not marked))
    return " ".join(x.text for i, x in enumerate(lines) if not x.furniture and (x.article or i not in shared))


def _packed(lines: list[Line]) -> str:
    """One line each, after a digit for its marks; texts hold no line feed."""
    return "\n".join(f"{2 * x.article + x.furniture}{x.text}" for x in lines)


def _unpacked(packed: str) -> list[Line]:
    return [Line(x[1:], x[0] in "13", x[0] in "23") for x in packed.split("\n")] if packed else []


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a page's packed lines, a hash of each line's text, and a digest of these hashes."""
    for batch in batches:
        packed, hashes, digests = [], [], []
        for html in batch.column("html").to_pylist():
            lines = text_lines(html or "")
            packed.append(_packed(lines))
            hashes.append(b"".join(hashlib.blake2b(x.text.encode("utf-8", "replace"), digest_size=_HASH_BYTES).digest() for x in lines))
            digests.append(hashlib.blake2b(hashes[-1], digest_size=16).digest())
        kept = [batch.column(name) for name in ("page_id", "url", "host", "path")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(digests, pa.binary()), pa.array(hashes, pa.binary()), pa.array(packed, pa.string())],
            ["page_id", "url", "host", "path", "digest", "hashes", "lines"])


class _Page(NamedTuple):
    part: int
    host: str
    path: str
    digest: bytes
    hashes: bytes
    guest: bool

    def lines(self) -> list[int]:
        return np.frombuffer(self.hashes, np.uint64).tolist()


def _shared(page: _Page, others: list[_Page | None]) -> bytes | None:
    """One bit per line of the page: whether the nearer neighbour on its host has it too; None without a neighbour."""
    near = [o for o in others if o and (o.part, o.host) == (page.part, page.host)]
    if not near:
        return None
    nearest = max(near, key=lambda o: len(os.path.commonprefix([o.path, page.path])))
    bits = np.zeros(len(page.hashes) // _HASH_BYTES, bool)
    bits[list(common_lines(page.lines(), nearest.lines()))] = True
    return np.packbits(bits).tobytes()


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligns each page with its nearest one; pages come in order, and only three are looked at at a time."""
    before: _Page | None = None
    page: _Page | None = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        hosts, digests, shared = zip(*done, strict=True) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.binary()), pa.array(shared, pa.binary())],
                                          ["host", "digest", "shared"])

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            after = _Page(**r)
            if page and not page.guest:
                done.append((page.host, page.digest, _shared(page, [before, after])))
            before, page = page, after
        yield rows(done)
    if page and not page.guest:
        yield rows([(page.host, page.digest, _shared(page, [before]))])


def _texts(lines: pa.Array, shared: pa.Array) -> pa.Array:
    out = []
    for packed, bits in zip(lines.to_pylist(), shared.to_pylist(), strict=True):
        places = None if bits is None else set(np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))).tolist())
        out.append(main_text(_unpacked(packed), places))
    return pa.array(out, pa.string())


def extract_main_text(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, from its whole ``html``.

    A null or empty html gives an empty text.  Pages of a host with the same lines
    are aligned once, at the first of their paths.  The different pages are
    sorted over the cluster by host and path, so a large host is spread over many
    tasks; each task also gets the pages next to its own.  A host's only page is
    judged by markup alone.

    Pages are parsed twice rather than stored: for the alignment a page is a list of
    hashes, one per line, and what comes back is one bit per line.  Only these are
    written below ``folder``.
    """
    ship_package(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html",
        F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "").alias("path"),
    ).mapInArrow(_parse, "page_id long, url string, host string, path string, digest binary, hashes binary, lines string")

    order, key = ["host", "path", "digest"], ["host", "digest"]
    distinct = parsed.groupBy(key).agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"))
    parts = settled(distinct.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{folder}/parts")
    place = F.struct(*order)
    edges = parts.groupBy("part").agg(F.min(place).alias("low"), F.max(place).alias("high")).orderBy("part").collect()
    beside = [(b.part, a.high.host, a.high.digest) for a, b in pairwise(edges)] + [(a.part, b.low.host, b.low.digest) for a, b in pairwise(edges)]
    beside = pages.sparkSession.createDataFrame(beside, "part int, host string, digest binary")
    guests = parts.drop("part").join(F.broadcast(beside), key).withColumn("guest", F.lit(True))  # two per part
    columns = ["part", *order, "hashes", "guest"]
    shared = settled(parts.withColumn("guest", F.lit(False)).select(columns).union(guests.select(columns))
                     .repartition("part").sortWithinPartitions("part", *order)
                     .mapInArrow(_align, "host string, digest binary, shared binary"), f"{folder}/shared")
    text = F.arrow_udf(_texts, "string")("lines", "shared")
    return parsed.join(shared, key, "left").select("page_id", "url", text.alias("text"))
