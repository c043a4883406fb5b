"""Finding benchmark items inside documents by SimHash windows and exact checks.

An item's size decides its window: as long as a part of the item that must be
unchanged if a document's passage is still similar enough.  Windows of that size
slide over every document, in steps small enough to meet that part, and each gets a
64-bit SimHash.  An index over four blocks of 16 bits finds all item
windows within a Hamming distance of 3: of four blocks at least one is equal.
The passage around a hit is then compared by its weighted five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.shipping import ship_package
from clipscope.llm.words import Words, shingles, split_words, text_slices

SHINGLE, RADIUS = 5, 3
_SIZES = (5, 8, 12, 16, 24, 32, 48, 64, 96)
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 50_000


def unchanged_words(n: int, similarity: float) -> int:
    """The longest run of words that an item of ``n`` words still has in any passage of at least this similarity.

    A changed word inside costs five shingles on both sides, one at the edge costs fewer.
    """
    lost = int((n - SHINGLE + 1) * (1 - similarity) / (1 + similarity))
    inside = lost // SHINGLE
    return max(SHINGLE, (n - lost - inside) // (inside + 1))


def simhashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each place on: the majority of their hashes, bit by bit."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.uint8)  # modulo 256, which the difference of two undoes
    np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
    return _majority(sums, at, size)


def _majority(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return np.packbits((sums[at + size] - sums[at]) > size // 2, axis=1).view(np.uint64).ravel()


class _Class(NamedTuple):
    """Items that share a window size."""

    size: int
    step: int
    prints: np.ndarray  # SimHash of every window of every item
    item: np.ndarray
    offset: np.ndarray
    order: list[np.ndarray]  # per block: windows sorted by the block's value
    begin: list[np.ndarray]  # per block and value: where its windows begin in that order


class ItemIndex:
    def __init__(self, ids: list[int], texts: list[str], similarity: float):
        self.similarity = similarity
        words = split_words(pa.array(texts, pa.string()))
        own, first = shingles(words, SHINGLE)
        counts = words.counts()
        self.ids, self.words = ids, counts
        self.shingles = [np.sort(own[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        groups: dict[int, list[int]] = {}
        for i, n in enumerate(counts.tolist()):
            if n >= SHINGLE:
                whole = unchanged_words(n, similarity)
                groups.setdefault(max(s for s in _SIZES if s <= max(SHINGLE, 0.7 * whole)), []).append(i)
        self.classes = [self._class(size, items, words) for size, items in sorted(groups.items())]

    def _class(self, size: int, items: list[int], words: Words) -> _Class:
        step = min(unchanged_words(int(self.words[i]), self.similarity) - size + 1 for i in items)
        at = np.concatenate([np.arange(words.first[i], words.first[i + 1] - size + 1) for i in items])
        item = np.repeat(items, [words.first[i + 1] - words.first[i] - size + 1 for i in items])
        prints = simhashes(words.hash, at, size)
        blocks = prints.view(np.uint16).reshape(-1, RADIUS + 1)
        order = [np.argsort(blocks[:, b], kind="stable") for b in range(RADIUS + 1)]
        begin = [np.searchsorted(blocks[o, b], np.arange((1 << 16) + 1)) for b, o in enumerate(order)]
        return _Class(size, step, prints, item, at - words.first[item], order, begin)

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first word, number of words and similarity of every passage found."""
        bits = np.unpackbits(words.hash.view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.zeros((len(bits) + 1, 64), np.uint8)
        np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
        seen = set()
        for c in self.classes:
            n = np.maximum(0, (words.counts() - c.size) // c.step + 1)
            text = np.repeat(np.arange(len(n)), n)
            at = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * c.step
            prints = _majority(sums, at, c.size)
            blocks = prints.view(np.uint16).reshape(-1, RADIUS + 1)
            for b in range(RADIUS + 1):
                lo = c.begin[b][blocks[:, b]]
                many = c.begin[b][blocks[:, b].astype(np.int64) + 1] - lo
                hit = np.flatnonzero(many)
                many = many[hit]
                window = np.repeat(hit, many)
                found = c.order[b][np.repeat(lo[hit], many) + np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)]
                close = np.bitwise_count(prints[window] ^ c.prints[found]) <= RADIUS
                for w, f in zip(window[close].tolist(), found[close].tolist(), strict=True):
                    key = (int(text[w]), int(c.item[f]), int(at[w] - c.offset[f]))
                    if key not in seen:
                        seen.add(key)
                        yield from self._verify(words, *key)

    def _verify(self, words: Words, text: int, item: int, start: int) -> Iterator[tuple[int, int, int, int, float]]:
        """The passage of the item's size at ``start``, or beside it if words were added or left out before."""
        n, low, high = int(self.words[item]), int(words.first[text]), int(words.first[text + 1])
        slips = int((n - SHINGLE + 1) * (1 - self.similarity) / (1 + self.similarity)) // SHINGLE + 1
        best = (0.0, 0, 0)
        for begin in range(start - slips, start + slips + 1):
            a, b = max(low, begin), min(high, begin + n)
            if b - a >= SHINGLE:
                own = Words(words.start[a:b], words.end[a:b], words.hash[a:b], np.array([0, b - a]))
                best = max(best, (weighted_similarity(np.sort(shingles(own, SHINGLE)[0]), self.shingles[item]), low - a, b - a))  # the earliest of equals
        if best[0] >= self.similarity:
            yield text, item, -best[1], best[2], best[0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller over sum of larger weights; a shingle weighs as often as it occurs."""
    values, counts = np.unique(a, return_counts=True)
    others, more = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    both = int(np.minimum(counts[i], more[j]).sum())
    return both / max(1, len(a) + len(b) - both)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The benchmark items (``item_id``, ``text``) that whole documents (``doc_id``, ``text``) hold.

    One row per document and item with the most similar passage: ``first_word``,
    ``n_words`` and ``similarity``.  Letter case and white space do not count.  Null
    and empty texts hold nothing.  Items of under five words have no shingle that
    could tell a leak from chance and are not looked for.  Documents are not shuffled; the items travel
    to them in passes of bounded size.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.lower("text").alias("text"))
    known = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    passes = max(1, -(-known.count() // ITEMS_PER_PASS))
    parts = [known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.union, [_search(rows, part, similarity) for part in parts])
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity")


def _search(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    wanted = [(r["item_id"], r["text"]) for r in items.collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex([i for i, _ in wanted], [t for _, t in wanted], similarity)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for a, b in text_slices(texts):
                hits = list(index.search(split_words(texts[a:b])))
                text, item, first, n, alike = zip(*hits, strict=True) if hits else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([t + a for t in text], pa.int64())), pa.array([index.ids[i] for i in item], pa.int64()),
                     pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(alike, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, item_id long, first_word int, n_words int, similarity double")
