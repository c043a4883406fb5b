"""Token ids in binary shard files with constant-time access by document id.

A shard file holds, little-endian:

    ids      the ids of its documents one after another, 16 or 32 bits each
    doc_ids  one 64-bit integer per document, ascending (0 where the id is null)
    ends     64-bit: number of ids up to each document's end
    sizes, bits, values, prints   a minimal perfect hash from document id to the
             first document with it, with 16-bit fingerprints
    footer   JSON: type and offset of each part, then its length (64 bits) and ``TOKENIDX``

Documents lie in ascending order of id over all files (null ids first, repeated
ids by a hash of their text).  The table of files says where each begins.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array as packed
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipscope.llm.bpe import Kept, byte_symbols, id_lists, per_worker
from clipscope.llm.files import fresh_name, settled, storage
from clipscope.llm.perfect_hash import PerfectHash
from clipscope.shipping import ship_package
from clipscope.llm.words import text_slices

_MAGIC = b"TOKENIDX"
FILES_SCHEMA = "part int, piece int, file string, nulls long, first_id long, last_id long, n_docs long, n_ids long"


class LibraryIds:
    """Whole texts encoded by the tokenizers library, whose model gets each distinct word once.

    Arrow cuts many texts together into words, by the definition's own pattern.
    Texts with a special token, or with a character that the library sorts or
    lower-cases in another way than Arrow, go through the library as they are.  So
    does every text if the definition has other steps than these.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        spec = json.loads(definition)
        self._by_words = _only_cuts_words(spec)
        if self._by_words:
            pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self._pattern = pattern.replace(r"\s", r"\s\x0b\x{85}\p{Z}")  # Arrow's \s knows ASCII only
            self._symbols = dict(enumerate(byte_symbols()))
            self._words = Kept(self._encode_words)
            self._apart = [t["content"] for t in spec["added_tokens"]]
            self._seen: set[str] = set()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        texts = [t or "" for t in texts]
        if not self._by_words:
            return self._encode_whole(texts)
        self._compare_characters(set().union(*texts))
        apart = re.compile("|".join(map(re.escape, self._apart)) or "(?!)")
        whole = [i for i, t in enumerate(texts) if apart.search(t)]
        rows = self._encode_by_words(["" if apart.search(t) else t for t in texts] if whole else texts)
        for i, ids in zip(whole, self._encode_whole([texts[i] for i in whole]), strict=True):
            rows[i] = ids
        return rows

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self._library.encode_batch(texts, add_special_tokens=False)]

    def _cut(self, texts: list[str]) -> pa.Array:
        """The words of each text, normalized."""
        lower = pc.utf8_lower(pa.array([unicodedata.normalize("NFC", t) for t in texts], pa.string()))
        return pc.utf8_split_whitespace(pc.replace_substring_regex(lower, self._pattern, r"\0 "))

    def _encode_by_words(self, texts: list[str]) -> list[bytes]:
        words = self._cut(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._words.ids({w for w in distinct if w})
        lists = id_lists([known[w] if w else b"" for w in distinct]).take(coded.indices)
        ends = lists.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()] * 4
        flat = lists.values.to_numpy().tobytes()
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize = self._library.model.tokenize
        return [packed("i", [t.id for t in tokenize(self._as_symbols(w))]).tobytes() for w in words]

    def _as_symbols(self, word: str) -> str:
        """The printable characters that stand for the word's bytes."""
        return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self._symbols)

    def _compare_characters(self, characters: set[str]) -> None:
        """Find those new characters that the library treats in another way."""
        new = sorted(characters - self._seen)
        texts = [f"a{c}{c}.{c}'s" for c in new]
        for c, text, words in zip(new, texts, self._cut(texts).to_pylist(), strict=True):
            cut = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
            ours = [self._as_symbols(w) for w in words if w]
            if ours != [w for w, _ in cut] or unicodedata.category(c) == "Cn":
                self._apart.append(c)
        self._seen.update(new)


def _only_cuts_words(spec: dict) -> bool:
    """Whether a definition only normalizes letters, keeps the matches of a pattern and merges the bytes of each."""
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
        and r"[^\s" in split["pattern"].get("Regex", "")
        and [(r["type"], r.get("add_prefix_space"), r.get("use_regex")) for r in rest] == [("ByteLevel", False, False)]
        and spec["model"]["type"] == "BPE" and not spec["post_processor"]
        and not any(t["normalized"] for t in spec["added_tokens"])
    )


class ShardWriter:
    """One shard file, written as its documents arrive; only ids and ends of documents stay in memory."""

    def __init__(self, folder: str, dtype: str):
        self.file, self.dtype = fresh_name(folder, ".ids"), np.dtype(dtype)
        system, path = storage(self.file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path, compression=None)
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.n_ids = 0

    def add(self, doc_ids: list[int | None], rows: list[bytes]) -> None:
        ids = np.frombuffer(b"".join(rows), "<i4")
        self._out.write(ids.astype(self.dtype).tobytes())
        self.doc_ids += doc_ids
        self.lengths += [len(r) // 4 for r in rows]
        self.n_ids += len(ids)

    def close(self) -> dict:
        nulls = sum(d is None for d in self.doc_ids)
        ids = np.array([d or 0 for d in self.doc_ids], "<i8")
        keys, first = np.unique(ids[nulls:], return_index=True)
        index = PerfectHash.build(keys.view(np.uint64), first + nulls)
        parts, at = {"ids": [self.dtype.str, 0, self.n_ids]}, self.n_ids * self.dtype.itemsize
        for name, array in (("doc_ids", ids), ("ends", np.cumsum(self.lengths, dtype="<i8")),
                            ("sizes", index.sizes), ("bits", index.bits),
                            ("values", index.values), ("prints", index.prints)):
            self._out.write(array.tobytes())
            parts[name] = [array.dtype.str, at, len(array)]
            at += array.nbytes
        footer = json.dumps({"nulls": nulls, "parts": parts}).encode()
        self._out.write(footer + len(footer).to_bytes(8, "little") + _MAGIC)
        self._out.close()
        known = ids[nulls:]
        return {"file": self.file, "nulls": nulls, "first_id": int(known[0]) if len(known) else None,
                "last_id": int(known[-1]) if len(known) else None, "n_docs": len(ids), "n_ids": self.n_ids}


class Shard:
    """A shard file opened for reading."""

    def __init__(self, file: str):
        system, path = storage(file)
        self._in = system.open_input_file(path)
        size = self._in.size()
        tail = self._in.read_at(16, size - 16)
        if tail[8:] != _MAGIC:
            raise ValueError(f"{file} is not a token file")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self._in.read_at(length, size - 16 - length))
        self.nulls, self._parts = footer["nulls"], footer["parts"]
        self.doc_ids, self.ends = self._part("doc_ids"), self._part("ends")
        self.index = PerfectHash(*(self._part(n) for n in ("sizes", "bits", "values", "prints")))

    def _part(self, name: str, begin: int = 0, end: int | None = None) -> np.ndarray:
        dtype, at, n = self._parts[name]
        width = np.dtype(dtype).itemsize
        end = n if end is None else end
        return np.frombuffer(self._in.read_at((end - begin) * width, at + begin * width), dtype)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first document with each id, by the perfect hash; -1 if the file has none."""
        first = self.index.find(keys.astype(np.int64).view(np.uint64))
        first[first >= 0] = np.where(self.doc_ids[first[first >= 0]] == keys[first >= 0], first[first >= 0], -1)
        return first

    def lists(self, places: np.ndarray) -> pa.Array:
        """The id lists of the documents at these ascending places; what lies between them is read along."""
        if not len(places):
            return pa.array([], pa.list_(pa.int32()))
        low, high = int(places[0]), int(places[-1]) + 1
        ends = np.concatenate([self.ends[low - 1: low] if low else [0], self.ends[low:high]])
        ids = pa.array(self._part("ids", int(ends[0]), int(ends[-1])).astype("<i4"))
        return pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), ids).take(pa.array(places - low))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
                      ids_per_file: int = 1 << 25) -> DataFrame:
    """Encode every document's ``text`` and write the ids, in ascending ``doc_id`` order, below ``folder``.

    ``end_id`` is appended to each document.  Returns the written table of
    files with ``start``, the number of ids in all files before each.  A null
    text is empty; a null id comes first and is not in the index.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spec = json.loads(definition)
    top = max(*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), end_id or 0)
    dtype = "<u2" if top < 1 << 16 else "<u4"
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()
    target = f"{folder.rstrip('/')}/ids"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, files = per_worker(LibraryIds, definition), None, []
        for batch in batches:
            keys, texts = batch.column("doc_id"), batch.column("text")
            for a, b in text_slices(texts, 1 << 20):
                shard = shard or ShardWriter(target, dtype)
                shard.add(keys[a:b].to_pylist(), [r + end for r in encoder.encode(texts[a:b].to_pylist())])
                if shard.n_ids >= ids_per_file:
                    files.append(shard.close())
                    shard = None
        if shard:
            files.append(shard.close())
        part = TaskContext.get().partitionId()
        rows = [{"part": part, "piece": i} | f for i, f in enumerate(files)]
        yield pa.RecordBatch.from_pylist(rows, schema=_FILES_ARROW)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    files = settled(ordered.mapInArrow(write, FILES_SCHEMA), f"{folder.rstrip('/')}/files")
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


_FILES_ARROW = pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("file", pa.string()), ("nulls", pa.int64()),
                          ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
_READ_IDS = 1 << 20


def read_documents(files: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``.

    Each document is looked up by its id in its file's perfect hash; those without an id come by their place.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["file"])
                keys = shard.doc_ids[shard.nulls:]
                found = shard.places(keys)
                if (found < 0).any():
                    raise ValueError(f"the index of {row['file']} does not know all its documents")
                again = np.arange(len(keys)) - np.searchsorted(keys, keys)  # the how-manieth document with its id
                places = np.concatenate([np.arange(shard.nulls), found + again])
                starts = np.concatenate([[0], shard.ends])
                at = 0
                while at < len(places):
                    to = max(at + 1, int(np.searchsorted(shard.ends, starts[at] + _READ_IDS, "right")))
                    part = places[at:to]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[part], mask=part < shard.nulls), pa.array(starts[part] + row["start"]), shard.lists(part)],
                        ["doc_id", "start", "token_ids"])
                    at = to

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, token_ids array<int>")


def find_documents(files: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``token_ids`` of the documents that ``keys`` names, by the files' perfect hashes.

    The driver holds one row per file (their number is bounded by the ids
    written over ``ids_per_file``); each task opens only the files that its keys
    fall into.  Unknown and null keys give no row, repeated keys count once.
    """
    ship_package(files.sparkSession)
    rows = files.where("first_id is not null").orderBy("part", "piece").select("first_id", "last_id", "file").collect()
    first, last = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
    names = pa.array([r.file for r in rows], pa.string())

    def candidates(ids: pa.Array) -> pa.Array:
        """The files whose range of ids holds each id: one, or several if it is repeated where they meet."""
        low = np.searchsorted(last, ids.to_numpy())
        n = np.maximum(0, np.searchsorted(first, ids.to_numpy(), "right") - low)
        cuts = np.concatenate([[0], np.cumsum(n)])
        which = np.repeat(low - cuts[:-1], n) + np.arange(cuts[-1])
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), names.take(pa.array(which)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            ids, lists = [pa.array([], pa.int64())], [pa.array([], pa.list_(pa.int32()))]
            for file in batch.column("file").unique().to_pylist():
                if file != name:
                    name, shard = file, Shard(file)
                keys = batch.filter(pc.equal(batch.column("file"), file)).column("doc_id").to_numpy()
                begin = shard.places(keys)
                keys, begin = keys[begin >= 0], begin[begin >= 0]
                end = np.searchsorted(shard.doc_ids[shard.nulls:], keys, "right") + shard.nulls
                ids.append(pa.array(np.repeat(keys, end - begin)))
                lists += [shard.lists(np.arange(a, b)) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(lists)], ["doc_id", "token_ids"])

    wanted = keys.select(F.col(key).cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    placed = wanted.select("doc_id", F.explode(F.arrow_udf(candidates, "array<string>")("doc_id")).alias("file"))
    return (placed.repartitionByRange("file", "doc_id").sortWithinPartitions("file", "doc_id")
            .mapInArrow(read, "doc_id long, token_ids array<int>"))


def crc32_of(lists: pa.Array) -> pa.Array:
    lists = lists.fill_null([])
    cuts, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4").view(np.uint8)
    return pa.array([zlib.crc32(flat[4 * a: 4 * b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64())


def ids_crc32(ids: str | Column) -> Column:
    """Unsigned CRC-32 of an id list as little-endian unsigned 32-bit integers."""
    ship_package()
    return F.arrow_udf(crc32_of, "long")(ids)
