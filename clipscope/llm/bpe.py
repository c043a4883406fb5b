"""Byte-pair encoding and decoding with a pair occurrence index.

Reads a tokenizer file (JSON; a BPE model with an end-of-word suffix, whose
pretokenizer keeps the matches of one pattern and drops white space).  Texts are
cut at white space; each distinct chunk is encoded once per Python worker and
its ids are kept, within a bound.  The new chunks of a batch are encoded
together: an index maps each mergeable pair to all its positions in the batch,
the active merge ranks are applied in ascending order, and every merge updates
the position lists of the pairs beside it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipscope.shipping import ship_package
from clipscope.llm.words import text_slices

#: Distinct chunks whose ids one Python worker keeps; beyond that it forgets.
KEPT_CHUNKS = 250_000
_AT_ONCE = 20_000

_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(text: str) -> list[str]:
    """The text cut at Unicode white space (``str.split`` also cuts at four separators that are not)."""
    if _SEPARATORS.search(text):
        return [c for c in _WHITE.split(text) if c]
    return text.split()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairIndexBpe:
    """The encoder of one tokenizer file."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._steps = [self._normalizer(n) for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        self._words = regex.compile(splitter["pattern"]["Regex"])
        shown = byte_symbols()
        self._inner = [self.vocab[c] for c in shown]
        self._last = [self.vocab[c + self.suffix] for c in shown]
        self.rules: list[tuple[int, int, int]] = []
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, int] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = (self.vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            new = self.vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)]
            if new in made:
                raise ValueError("two merges make the same token, so ranks cannot be applied in ascending order")
            made[new] = r
            self.rules.append((a, b, new))
            self.rank[a, b] = r
        if any(made.get(x, -1) > r for r, (a, b, _) in enumerate(self.rules) for x in (a, b)):
            raise ValueError("a merge uses a token that a later merge makes")
        base = max(*self._inner, *self._last) + 2  # the last row and column stand for every other symbol
        self._first_ranks = np.full((base, base), -1, dtype=np.int32)
        for (a, b), r in self.rank.items():
            if a < base - 1 and b < base - 1:
                self._first_ranks[a, b] = r

    @staticmethod
    def _normalizer(step: dict) -> Callable[[str], str]:
        if step["type"] == "NFC":
            return lambda s: unicodedata.normalize("NFC", s)
        if step["type"] == "Lowercase":  # letter by letter: no final form of sigma
            return lambda s: s.replace("Σ", "σ").lower()
        if step["type"] == "Replace" and step["pattern"] == {"Regex": "\\s+"}:
            return lambda s: s  # chunks hold no white space
        raise ValueError(f"unknown normalizer {step}")

    def _pieces(self, chunk: str) -> Iterator[int | str]:
        """Ids of special tokens as they stand, and the normalized words between them."""
        for part in self._special.split(chunk) if self._special else [chunk]:
            if part in self.special:
                yield self.special[part]
            elif part:
                for step in self._steps:
                    part = step(part)
                yield from self._words.findall(part)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, as little-endian 32-bit integers."""
        symbols: list[int] = []
        ends: list[int] = []  # where each word ends
        cuts = [0]
        for chunk in chunks:
            for piece in self._pieces(chunk):
                if isinstance(piece, int):
                    symbols.append(piece)
                else:
                    raw = piece.encode("utf-8", "replace")
                    symbols += map(self._inner.__getitem__, raw)
                    symbols[-1] = self._last[raw[-1]]
                ends.append(len(symbols))
            cuts.append(len(symbols))
        self._merge(symbols, ends)
        ids = np.array(symbols, dtype="<i4")
        alive = ids >= 0
        kept = np.concatenate([[0], np.cumsum(alive)])[cuts] * 4
        flat = ids[alive].tobytes()
        return [flat[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)]

    def _pair_index(self, symbols: np.ndarray, after: np.ndarray) -> dict[int, list[int]]:
        """Rank of each mergeable pair of bytes -> all its positions, ascending."""
        at = np.flatnonzero(after[:-1] >= 0)
        ranks = self._first_ranks[np.minimum(symbols[at], len(self._first_ranks) - 1),
                                  np.minimum(symbols[at + 1], len(self._first_ranks) - 1)]
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        found, begin = np.unique(ranks, return_index=True)
        return {r: p.tolist() for r, p in zip(found.tolist(), np.split(at, begin[1:]), strict=False)}

    def _merge(self, symbols: list[int], ends: list[int]) -> None:
        """Apply all merges in place; a symbol merged into the one before it becomes -1."""
        if not symbols:
            return
        rank = self.rank
        following = np.arange(1, len(symbols) + 1)
        following[np.array(ends) - 1] = -1
        preceding = np.arange(-1, len(symbols) - 1)
        preceding[[0, *ends[:-1]]] = -1
        positions = self._pair_index(np.array(symbols), following)
        after, before = following.tolist(), preceding.tolist()
        active = list(positions)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            a, b, new = self.rules[r]
            where = positions.pop(r)
            if a == b:
                where.sort()  # of overlapping pairs the leftmost is merged
            for i in where:
                j = after[i]
                if symbols[i] != a or j < 0 or symbols[j] != b:
                    continue
                symbols[i], symbols[j] = new, -1
                after[i] = k = after[j]
                h = before[i]
                if k >= 0:
                    before[k] = i
                    if (s := rank.get((new, symbols[k]))) is not None:
                        if s not in positions:
                            positions[s] = []
                            heapq.heappush(active, s)
                        positions[s].append(i)
                if h >= 0 and (s := rank.get((symbols[h], new))) is not None:
                    if s not in positions:
                        positions[s] = []
                        heapq.heappush(active, s)
                    positions[s].append(h)


class Kept:
    """Ids of strings, worked out once and kept.

    When ``most`` strings are kept, they become the older half; of these, only
    strings that are met again stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = KEPT_CHUNKS // 2):
        self._encode, self._most = encode, most
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def ids(self, strings: set[str]) -> dict[str, bytes]:
        """The ids of these strings, among others."""
        if len(self._known) > self._most:
            self._known, self._older = {}, self._known
        wanted = strings.difference(self._known)
        again = wanted.intersection(self._older)
        self._known.update((c, self._older[c]) for c in again)
        new = sorted(wanted.difference(again))
        for at in range(0, len(new), _AT_ONCE):
            part = new[at: at + _AT_ONCE]
            self._known.update(zip(part, self._encode(part), strict=True))
        return self._known


class ChunkIds:
    """Ids of whole texts from the ids of their chunks, which are worked out once and kept."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], most: int = KEPT_CHUNKS // 2):
        self._chunks = Kept(encode_chunks, most)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [split_chunks(t) if t else [] for t in texts]
        known = self._chunks.ids(set().union(*split)).__getitem__
        return [b"".join(map(known, chunks)) for chunks in split]


_PER_WORKER: dict[tuple[str, int], object] = {}


def per_worker(make: Callable[[str], object], definition: str) -> object:
    """One object per Python worker, tokenizer definition and kind, so that tasks share what it keeps.

    Workers serve one stage after another, so only the two used last stay: no task needs more.
    """
    key = (make.__qualname__, hash(definition))
    found = _PER_WORKER.pop(key, None)
    while found is None and len(_PER_WORKER) > 1:
        del _PER_WORKER[next(iter(_PER_WORKER))]
    _PER_WORKER[key] = make(definition) if found is None else found
    return _PER_WORKER[key]


def drop_kept() -> None:
    """Free what earlier stages kept in this Python worker; for stages that keep nothing there."""
    if _PER_WORKER:
        _PER_WORKER.clear()
        pa.default_memory_pool().release_unused()


def pair_index_ids(definition: str) -> ChunkIds:
    return ChunkIds(PairIndexBpe(definition).encode_chunks)


def token_strings(definition: str) -> pa.Array:
    """The vocabulary by id, special tokens included."""
    spec = json.loads(definition)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    out = [""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        out[i] = token
    return pa.array(out, pa.string())


def id_lists(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode_column(text: str | Column, path: str) -> Column:
    """Token ids of a text column, without added special tokens; a null or empty text has none.

    ``path`` names a tokenizer file that the driver can read; its content
    travels with the job.
    """
    ship_package()
    definition = _read(path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = per_worker(pair_index_ids, definition)
        for texts in batches:
            yield pa.concat_arrays(
                [id_lists(ids.encode(texts[a:b].to_pylist())) for a, b in text_slices(texts)]
                or [pa.array([], pa.list_(pa.int32()))])

    return encode(text)


def decode_column(ids: str | Column, path: str) -> Column:
    """The tokens of an id column joined by one space, special tokens and word ends included.

    That is what a tokenizer file without a decoder defines.  A null or empty
    list gives an empty text.
    """
    ship_package()
    definition = _read(path)
    if json.loads(definition).get("decoder"):
        raise ValueError("this tokenizer file defines a decoder of its own")

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = per_worker(token_strings, definition)
        for lists in batches:
            lists = lists.fill_null([])
            yield join_tokens(token, lists)

    return decode(ids)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def join_tokens(token: pa.Array, lists: pa.Array) -> pa.Array:
    """The tokens of each id list, joined by one space."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, token.take(lists.values)), " ")


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text`` for every whole text.

    Columns of these names in ``docs`` are replaced.  Rows stay where they are:
    there is no shuffle, and a lost task encodes its own rows again.  The ids are
    decoded where they are made, as ``decode_column`` does it.
    """
    ship_package(docs.sparkSession)
    definition = _read(path)
    if json.loads(definition).get("decoder"):
        raise ValueError("this tokenizer file defines a decoder of its own")
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "decoded_text")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, token = per_worker(pair_index_ids, definition), per_worker(token_strings, definition)
        for batch in batches:
            texts = batch.column(text)
            for a, b in text_slices(texts, 1 << 20):
                lists = id_lists(ids.encode(texts[a:b].to_pylist()))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, join_tokens(token, lists)],
                                                 [*part.schema.names, "token_ids", "decoded_text"])

    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded_text", T.StringType())])
    return kept.mapInArrow(code, schema)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: token count, and SHA-256 of the ids and of the decoded text."""
    coded = encode_and_decode(docs.select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
