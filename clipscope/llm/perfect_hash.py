"""A minimal perfect hash over distinct 64-bit keys, with stored fingerprints.

Keys are thrown into a bit table twice their number; those alone in their place
stay, the others go on to a smaller table, until none is left.  A key's slot is
the number of set bits before its own, so n keys fill slots 0 to n - 1 and a
lookup takes a constant expected number of steps.
"""

from __future__ import annotations

import numpy as np

from clipscope.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(_STEP * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(_STEP)) >> np.uint64(48)).astype(np.uint16)


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray, values: np.ndarray, prints: np.ndarray):
        self.sizes, self.bits, self.values, self.prints = sizes, bits, values, prints
        self._set = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self._before = np.cumsum(self._set) - 1

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> PerfectHash:
        """``values[i]`` is found under ``keys[i]``; the keys are distinct."""
        left, sizes, tables = keys.astype(np.uint64), [], []
        while len(left):
            size = 2 * len(left)
            at = _place(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            tables.append(alone)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate(tables)) if tables else np.zeros(0, np.uint8)
        out = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint16))
        slots = out.slots(keys.astype(np.uint64))
        out.values[slots], out.prints[slots] = values, _fingerprints(keys.astype(np.uint64))
        return out

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where every table has its place empty."""
        out = np.full(len(keys), -1, np.int64)
        left, begin = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = begin + _place(keys[left], level, size)
            hit = self._set[at]
            out[left[hit]] = self._before[at[hit]]
            left, begin = left[~hit], begin + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; -1 for keys that the stored fingerprints reject."""
        keys = keys.astype(np.uint64)
        slots = self.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _fingerprints(keys[known])
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.values[slots[known]]
        return out
