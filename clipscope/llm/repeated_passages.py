"""Deleting passages that repeat earlier text, found by winnowing over line hashes.

A line here is any ``LINE`` consecutive words, wherever it begins, because
repeated passages start and end within the lines that a text is printed in.  The
line with the smallest hash among ``WINDOW`` neighbouring ones is the fingerprint
of the passage of ``LINE + WINDOW - 1`` words that they make up, so equal passages
have equal fingerprints.  Neighbouring passages with one fingerprint form a stretch.

Stretches are compared as a whole first.  Where a fingerprint stands in different
stretches, such as a passage and a short excerpt of it, their passages are compared
one by one.  So each passage is held against every earlier one, wherever it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipscope.llm.bpe import drop_kept
from clipscope.llm.files import settled
from clipscope.shipping import ship_package
from clipscope.llm.words import mix, shingles, split_words, text_slices

LINE, WINDOW = 26, 25
#: Words of a passage.  Repeated runs of fewer words stay.
LEAST_WORDS = LINE + WINDOW - 1


def passage_hashes(lines: np.ndarray) -> np.ndarray:
    """The hash of the passage from each line on, made of its first and its last line, which overlap."""
    return mix(mix(lines[: 1 - WINDOW]) + lines[WINDOW - 1:])


def stretches(lines: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and fingerprint of the stretches in several texts, given all line hashes.

    A stretch has at most ``LEAST_WORDS`` passages (more would share a fingerprint in
    periodic text), so that all of them overlap.
    """
    if len(lines) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = lines
    for shift in (1, 2, 4, 8, WINDOW - 16):
        low = np.minimum(low[:-shift], low[shift:])  # low[i]: minimum from i on
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[: len(low)] == text[WINDOW - 1:]
    new = np.flatnonzero((low[1:] != low[:-1]) | (whole[1:] != whole[:-1])) + 1
    begin, end = np.concatenate([[0], new]), np.concatenate([new, [len(low)]])
    begin, end = begin[whole[begin]], end[whole[begin]]
    pieces = -(-(end - begin) // LEAST_WORDS)
    begin = np.repeat(begin, pieces) + LEAST_WORDS * _counted(pieces)
    end = np.minimum(begin + LEAST_WORDS, np.repeat(end, pieces))
    return begin, end, low[begin]


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_stretches(docs: DataFrame) -> DataFrame:
    """The stretches of every text: ``line`` (fingerprint), ``stretch`` (hash of all its words), ``doc_id``, ``version``,
    ``place`` (its first word) and ``size`` (its number of passages)."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_slices(texts):
                lines, first = shingles(split_words(texts[a:b]), LINE)
                begin, end, line = stretches(lines, first)
                if not len(begin):
                    continue
                passages = passage_hashes(lines)
                stretch = mix(mix(passages[begin] + (end - begin).astype(np.uint64)) + passages[end - 1])
                text = np.searchsorted(first, begin, "right") - 1
                rows = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column("doc_id").take(rows),
                     batch.column("version").take(rows), pa.array((begin - first[text]).astype(np.int32)),
                     pa.array((end - begin).astype(np.int32))], ["line", "stretch", "doc_id", "version", "place", "size"])

    return docs.mapInArrow(select, "line long, stretch long, doc_id long, version long, place int, size int")


def _runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many runs each text has, and the place and size of all."""
    flat = runs.flatten()
    count = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False)
    return count.astype(np.int64), *(flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("place", "size"))


def find_passages(docs: DataFrame) -> DataFrame:
    """Every passage of the stretches ``runs`` (place and size) of each text: ``passage`` (hash), ``doc_id``, ``version``, ``place``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_slices(texts, 1 << 20):
                lines, first = shingles(split_words(texts[a:b]), LINE)
                count, place, size = _runs(batch.column("runs")[a:b])
                text = np.repeat(np.repeat(np.arange(b - a), count), size)
                place = np.repeat(place, size) + _counted(size)
                rows = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passage_hashes(lines)[first[text] + place].view(np.int64)), batch.column("doc_id").take(rows),
                     batch.column("version").take(rows), pa.array(place.astype(np.int32))], ["passage", "doc_id", "version", "place"])

    return docs.mapInArrow(select, "passage long, doc_id long, version long, place int")


def repeated_spans(n_words: int, place: np.ndarray, size: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Word ranges to delete: those of the repeated passages, joined where they touch, if long enough."""
    change = np.bincount(place, minlength=n_words + 1) - np.bincount(place + size + LEAST_WORDS - 1, minlength=n_words + 1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= least]


def _without_runs(texts: pa.Array, runs: pa.Array, least: int) -> pa.Array:
    out: list[str | None] = []
    gone: list[int] = []
    for a, b in text_slices(texts, 1 << 20):
        words = split_words(texts[a:b])
        count, place, size = _runs(runs[a:b])
        last = np.cumsum(count)
        for i, text in enumerate(texts[a:b].to_pylist()):
            lo, hi = words.first[i], words.first[i + 1]
            own = slice(last[i] - count[i], last[i])
            spans = repeated_spans(hi - lo, place[own], size[own], least) if count[i] else []
            if spans:
                raw, start, kept, at = text.encode(), words.start[lo:hi], [], 0
                for begin, end in spans:
                    kept.append(raw[at: start[begin]])
                    at = start[end] if end < len(start) else len(raw)
                text = b"".join([*kept, raw[at:]]).decode().strip()
            out.append(text)
            gone.append(sum(end - begin for begin, end in spans))
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(gone, pa.int32())], ["text", "cut_words"])


def _repeats_first() -> Column:
    """Whether a row's place is a copy of the place ``first``: in another text, or further on without overlap."""
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    return ~same_text | (F.col("place") >= F.col("first.place") + LEAST_WORDS)


def delete_repeated_passages(docs: DataFrame, folder: str, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every run of at least ``least`` words that repeats earlier text cut out of ``text``.

    ``cut_words`` says how many words went; a column of this name in ``docs`` is replaced.

    Earlier means a smaller ``doc_id`` (null ids first), or further up in the same text without
    overlap.  Words are compared without regard to letter case and white space.  The first occurrence
    stays, and so do all other rows, columns and texts; a copy of a whole document is left
    with an empty text.  Rows that repeat both id and text are treated alike: none
    counts as a copy of the other.  The found passages are written below ``folder``.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs of under {LEAST_WORDS} words may share no fingerprint")
    ship_package(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    place = F.struct("doc_id", "version", "place")
    ends = F.min(place).alias("first"), F.max(place).alias("last")

    found = settled(find_stretches(named), f"{folder}/stretches")  # used twice
    lines = found.groupBy("line").agg(*ends, (F.min("stretch") != F.max("stretch")).alias("differs")).where("first <> last")
    shared = settled(found.join(lines.select("line", "differs"), "line"), f"{folder}/shared")
    firsts = shared.groupBy("line", "stretch").agg(*ends).where("first <> last").drop("last")
    copied = F.coalesce(F.col("first").isNotNull() & _repeats_first(), F.lit(False)).alias("copied")
    shared = settled(shared.join(firsts, ["line", "stretch"], "left").select("doc_id", "version", "place", "size", "differs", copied),
                     f"{folder}/compared")

    # the first of equal stretches stands for the others
    open_ = _by_text(shared.where("differs and not copied"))
    passages = settled(find_passages(named.join(open_, _same_text(named["doc_id"], named["version"])).drop("_id", "_version")),
                       f"{folder}/passages")
    firsts = passages.groupBy("passage").agg(*ends).where("first <> last").drop("last")
    single = passages.join(firsts, "passage").where(_repeats_first()).select("doc_id", "version", "place", F.lit(1).alias("size"))

    copies = _by_text(shared.where("copied").select("doc_id", "version", "place", "size").union(single))
    cut = F.arrow_udf(lambda t, r: _without_runs(t, r, least), "struct<text:string,cut_words:int>")
    joined = docs.join(copies.withColumnRenamed("runs", "_runs"), _same_text(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])), "left")
    return joined.withColumn("_cut", cut(docs["text"], F.col("_runs"))).select(
        *(F.col("_cut.text") if c == "text" else docs[c] for c in docs.columns if c != "cut_words"), "_cut.cut_words")


def _by_text(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("place", "size")).alias("runs"))


def _same_text(doc_id: Column, version: Column) -> Column:
    return doc_id.eqNullSafe(F.col("_id")) & (version == F.col("_version"))
