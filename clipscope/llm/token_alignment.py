"""Aligning the tokens of two tokenizers over the same texts.

Every text is tokenized whole by a byte-level BPE (A, a tokenizer file in JSON)
and a SentencePiece model (B).  Where both have a token boundary before tokens that begin with a
space, the document is cut into windows.  Most windows are single words that come
again and again, so a window's alignment is kept under its two tuples of ids.

Inside a window, tokens are linked where their byte ranges overlap, and both
tokenizations are cut into groups where tokens of A and B end together.
"""

from __future__ import annotations

import functools
import hashlib
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipscope.llm.bpe import byte_symbols, per_worker
from clipscope.llm.files import settled, storage
from clipscope.shipping import ship_package
from clipscope.llm.words import text_slices

#: Contractions, letters, digits or other signs with a space before them, and white space: the words of byte-level BPE.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Window alignments that one Python worker keeps; beyond that it forgets those not met again.
KEPT_WINDOWS = 400_000
_SLICE = 1 << 20
_PAIRS_PER_FILE = 1 << 16


@dataclass
class Alignment:
    """One document: token counts, groups as text (``a1,a2|b1;a3|b2``), and each link as ``a << 16 | b``."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: bytes = b""


class Aligner:
    """Both tokenizers, and the window alignments met so far."""

    def __init__(self, models: tuple[str, bytes]):
        import sentencepiece
        import tiktoken

        spec = json.loads(models[0])
        if spec.get("normalizer") or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the first tokenizer file is no plain byte-level BPE")
        byte = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
        pieces = [self._piece(i) for i in range(self._b.get_piece_size())]
        if max(max(ranks.values()), len(pieces)) >= 1 << 16:
            raise ValueError("vocabularies of more than 65,536 tokens are not supported")
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self._pieces = pieces
        self._lengths = [np.array([len(t) for t in v]) for v in (tokens, pieces)]
        self._names = [str(i) for i in range(max(len(tokens), len(pieces)))]
        self._length_lists = [n.tolist() for n in self._lengths]
        self._spaced = [np.array([t.startswith(b" ") for t in v]) for v in (tokens, pieces)]
        self._known: dict[tuple[bytes, bytes], tuple[str, int, bytes]] = {}
        self._older: dict[tuple[bytes, bytes], tuple[str, int, bytes]] = {}

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Every text's alignment; an empty one where a tokenizer does not keep the text's bytes."""
        out = [Alignment() for _ in texts]
        filled = [i for i, t in enumerate(texts) if t]
        pairs = zip(filled, self._a.encode_ordinary_batch([" " + texts[i] for i in filled], num_threads=1),
                    self._b.encode([texts[i] for i in filled], num_threads=1), strict=True)
        kept = [(i, a, b) for i, a, b in pairs if self._same_bytes(" " + texts[i], a, b)]
        if not kept:
            return out
        a, b = (np.concatenate([np.array(k[side], "<i4") for k in kept]) for side in (1, 2))
        cuts_a, cuts_b = self._windows(a, b)
        windows = self._aligned(a.tobytes(), b.tobytes(), (cuts_a * 4).tolist(), (cuts_b * 4).tolist())
        firsts = np.searchsorted(cuts_a, np.cumsum([0, *(len(k[1]) for k in kept)])).tolist()
        for (i, own_a, own_b), begin, end in zip(kept, firsts[:-1], firsts[1:], strict=True):
            texts_of, counts, links = zip(*windows[begin:end], strict=True)
            out[i] = Alignment(len(own_a), len(own_b), sum(counts), ";".join(texts_of), b"".join(links))
        return out

    def _same_bytes(self, text: str, a: list[int], b: list[int]) -> bool:
        raw = text.encode()
        return b"".join(map(self._pieces.__getitem__, b)) == raw and self._a.decode_bytes(a) == raw

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in both id arrays, and the arrays' ends.

        Both arrays spell the same bytes, and each document begins with a space.
        """
        starts = [np.cumsum(length[ids]) - length[ids] for length, ids in zip(self._lengths, (a, b), strict=True)]
        at = [np.flatnonzero(spaced[ids]) for spaced, ids in zip(self._spaced, (a, b), strict=True)]
        mark = np.zeros(int(starts[0][-1]) + int(self._lengths[0][a[-1]]) + 1, np.int8)
        for start, here in zip(starts, at, strict=True):
            mark[start[here]] += 1
        return tuple(np.append(here[mark[start[here]] == 2], len(ids)) for start, here, ids in zip(starts, at, (a, b), strict=True))

    def _aligned(self, a: bytes, b: bytes, cuts_a: list[int], cuts_b: list[int]) -> list[tuple[str, int, bytes]]:
        if len(self._known) > KEPT_WINDOWS // 2:
            self._known, self._older = {}, self._known
        known, out = self._known, []
        for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False):
            key = a[i:j], b[k:m]
            found = known.get(key)
            if found is None:
                found = known[key] = self._older.get(key) or self._align_window(*key)
            out.append(found)
        return out

    def _align_window(self, a: bytes, b: bytes) -> tuple[str, int, bytes]:
        """Groups as text, their number, and the links of one window."""
        own_a, own_b = memoryview(a).cast("i").tolist(), memoryview(b).cast("i").tolist()
        length_a, length_b = self._length_lists
        name = self._names
        links, groups, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        ahead = length_a[own_a[0]] - length_b[own_b[0]]  # by how many bytes the token of A ends after that of B
        while True:
            links.append(own_a[i] << 16 | own_b[j])
            if ahead > 0:
                j += 1
                ahead -= length_b[own_b[j]]
            elif ahead < 0:
                i += 1
                ahead += length_a[own_a[i]]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{','.join([name[x] for x in own_a[first_i:i]])}|{','.join([name[x] for x in own_b[first_j:j]])}")
                if i == len(own_a):
                    return ";".join(groups), len(groups), array("I", links).tobytes()
                first_i, first_j = i, j
                ahead = length_a[own_a[i]] - length_b[own_b[j]]


def _models(byte_bpe: str, pieces: str) -> tuple[str, bytes]:
    with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
        return a.read(), b.read()


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_groups``: ids of both tokenizers, cut where they end together (``a1,a2|b1;a3|b2``).

    Null and empty texts, and those whose bytes a tokenizer changes, have an
    empty one.  A column of this name in ``docs`` is replaced.
    """
    ship_package(docs.sparkSession)
    models = _models(byte_bpe, pieces)

    @F.arrow_udf("string")
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = per_worker(Aligner, models)
        for texts in batches:
            yield pa.array([x.groups for a, b in text_slices(texts, _SLICE) for x in aligner.align(texts[a:b].to_pylist())],
                           pa.string())

    return docs.withColumn("token_groups", groups(text))


_LINKED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                     ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def _distinct_links(found: list[Alignment]) -> list[pa.Array]:
    """Per document its distinct links, ascending, and how often it holds each."""
    sizes = [len(x.links) // 4 for x in found]
    codes = np.frombuffer(b"".join(x.links for x in found), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(found), dtype=np.uint64), sizes)
    keys, times = np.unique(owner << np.uint64(32) | codes, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(found) + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (keys.astype(np.uint32).view(np.int32), times.astype(np.int32))]


def token_link_counts(docs: DataFrame, byte_bpe: str, pieces: str, folder: str) -> DataFrame:
    """How well the links of each document agree with those of the whole corpus.

    The count of an id pair is the number of documents that hold it linked.  Per
    row of ``docs`` (``doc_id``, ``text``): ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    count is the highest of their A id), ``count_sum`` (counts over all links) and ``groups_sha256``
    (digest of the groups as ``align_tokens`` writes them).  Documents without groups have zeros and an
    empty digest.  Each text is tokenized once; its distinct links are written
    below ``folder``, as are the counts, which tasks look up part by part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    models = _models(byte_bpe, pieces)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_worker(Aligner, models)
        for batch in batches:
            for a, b in text_slices(batch.column("text"), _SLICE):
                found = aligner.align(batch.column("text")[a:b].to_pylist())
                digests = [hashlib.sha256(x.groups.encode()).hexdigest() if x.groups else "" for x in found]
                numbers = [[x.n_a for x in found], [x.n_b for x in found], [x.n_groups for x in found],
                           [len(x.links) // 4 for x in found]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string()),
                     *_distinct_links(found)], schema=_LINKED)

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "links array<int>, times array<int>")
    linked = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, schema), f"{folder}/links")

    counts = settled(linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), f"{folder}/counts")
    of_one_id = Window.partitionBy(F.shiftrightunsigned("link", 16))
    ranked = counts.withColumn("best", F.col("n") == F.max("n").over(of_one_id))
    parts = ranked.repartitionByRange(1 + counts.count() // _PAIRS_PER_FILE, "link").sortWithinPartitions("link")
    written = settled(parts, f"{folder}/ranked").select("link", F.input_file_name().alias("file"))
    files = [tuple(r) for r in written.groupBy("file").agg(F.min("link"), F.max("link")).orderBy(F.min("link")).collect()]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            n, best = _counts_of(links.flatten().to_numpy(), files)
            ends = np.append(0, links.offsets.to_numpy()[1:] - links.offsets[0].as_py())
            sums = [np.diff(np.append(0, np.cumsum(times * x))[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *(pa.array(s, pa.int64()) for s in sums), batch.columns[5]],
                                             [*batch.schema.names[:5], "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                      "n_best long, count_sum long, groups_sha256 string")


@functools.lru_cache(maxsize=128)
def _part(file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    system, path = storage(file)
    table = pq.read_table(path, filesystem=system, columns=["link", "n", "best"])
    return tuple(table[c].to_numpy() for c in ("link", "n", "best"))


def _counts_of(links: np.ndarray, files: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Document count of each link, and whether it is its A id's highest; one file is open at a time."""
    asked, place = np.unique(links, return_inverse=True)
    n, best = np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    for file, low, high in files:
        begin, end = np.searchsorted(asked, low), np.searchsorted(asked, high, "right")
        if begin < end:
            known, counts, tops = _part(file)
            at = np.searchsorted(known, asked[begin:end])
            n[begin:end], best[begin:end] = counts[at], tops[at]
    return n[place], best[place]
