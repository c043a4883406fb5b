"""Whole texts as arrays of word hashes, computed over Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return in the UTF-8 text, with A-Z lower-cased.  Each word
becomes one 64-bit hash, so shingles, windows and runs of words are plain array
arithmetic and no Python object is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_LONG_WORD = 2048
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit, and no two inputs collide."""
    h = (h ^ (h >> np.uint64(33))) * _M1
    h = (h ^ (h >> np.uint64(33))) * _M2
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of several texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray  # byte offsets within the text's own bytes
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer text makes a range of its own."""
    ends = np.cumsum(_lengths(texts))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield at, to
        at = to


def _lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def split_words(texts: pa.Array) -> Words:
    """The words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    lo, hi = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    bounds = offsets - lo
    raw = np.zeros(hi - lo + 8, dtype=np.uint8)
    if hi > lo:
        np.take(_LOWER, np.frombuffer(texts.buffers()[2], np.uint8)[lo:hi], out=raw[: hi - lo])
    solid = np.zeros(hi - lo + 1, dtype=bool)
    solid[:-1] = ~_SPACE[raw[: hi - lo]]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    edges = bounds[1:-1]
    opens[edges] = solid[edges]  # a text's first word starts anew
    start = np.flatnonzero(opens)
    closes = np.zeros(hi - lo + 2, dtype=bool)
    closes[1:-1] = solid[:-1] & ~solid[1:]
    closes[edges[edges > 0]] |= solid[edges[edges > 0] - 1]
    end = np.flatnonzero(closes)
    first = np.searchsorted(start, bounds)
    hashes = _hash_words(raw, start, end)
    base = np.repeat(bounds[:-1], np.diff(first))
    return Words(start - base, end - base, hashes, first)


def _hash_words(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    lanes = np.ndarray(shape=(len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * _M2
    left = np.arange(len(start))
    at = 0
    while len(left):
        rest = length[left] - at
        lane = lanes[start[left] + at] & _KEEP[np.minimum(rest, 8)]
        h[left] = mix(h[left] ^ lane) + _M1
        at += 8
        left = left[rest > 8]
        if at >= _LONG_WORD:
            for i in left:  # very long words: one digest each instead of many short steps
                digest = hashlib.blake2b(raw[start[i]: end[i]].tobytes(), digest_size=8).digest()
                h[i] = int.from_bytes(digest, "little")
            break
    return h


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and where each text's begin.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = words.counts()
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    width = np.repeat(np.minimum(n, size), count)
    h = width.astype(np.uint64)
    for k in range(size):
        if k and (width <= k).any():
            more = width > k
            h[more] = mix(h[more] * _M1 + words.hash[at[more] + k])
        else:
            h = mix(h * _M1 + words.hash[at + k])
    return h, first
