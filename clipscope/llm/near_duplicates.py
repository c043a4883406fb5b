"""Near-duplicate documents by SetSketch registers, banding and exact checks.

A document is the set of its word shingles.  Its sketch has registers that each
hold, on an exponentially spaced and truncated scale, the smallest hash over the
set; registers of parts merge by their maximum, and two documents agree in a register about
as often as their sets overlap.  Documents that agree in a whole band of
registers are candidates.  A joint likelihood of the registers and both set
sizes sorts out most of them, and every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.llm.blocks import compare_blocks
from clipscope.llm.bpe import drop_kept
from clipscope.llm.components import connected_components
from clipscope.llm.files import settled
from clipscope.shipping import ship_package
from clipscope.llm.words import shingles, split_words, text_slices

#: 25 bands of 4 registers: a pair of similarity 0.8 shares no band in 2 of a million cases.
REGISTERS, BAND = 100, 4
_BASE, _RATE, _TOP = 1.001, 20.0, (1 << 16) - 2
_FACTORS = np.random.default_rng(20_240_501).integers(1 << 62, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def smallest_hashes(distinct: np.ndarray, step: int = 4096) -> np.ndarray:
    """The smallest value of each of the sketch's hash functions over a set."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(distinct), step):
        np.minimum(low, (distinct[at: at + step, None] * _FACTORS).min(axis=0), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """Smallest hashes as exponential variates on the sketch's scale: 0 to 2**16 - 1, larger for larger sets."""
    waits = -np.log1p(-np.minimum((low.astype(np.float64) + 0.5) / 2.0**64, 1 - 2.0**-53)) / _RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(_BASE)), 0, _TOP + 1).astype("<u2")


def may_reach(similarity: float, above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity is at least the one given.

    ``above`` and ``below`` count registers where the first sketch is larger or
    smaller.  The joint likelihood has one peak, so its slope tells on which side
    the peak lies.  Sets whose sizes rule the similarity out never reach it.
    """
    u = n_a / (n_a + n_b)
    v = 1 - u
    only_a, only_b = u - v * similarity, v - u * similarity
    possible = (only_a >= 0) & (only_b >= 0)
    scale = (_BASE - 1) / _BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.maximum(x, 1e-9)
        return -np.log1p(-x * scale) / np.log(_BASE), scale / (np.log(_BASE) * (1 - x * scale))

    (p, dp), (q, dq) = chance(only_a), chance(only_b)
    slope = (REGISTERS - above - below) * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) - above * v * dp / p - below * u * dq / q
    return possible & (slope >= 0)


def _slack(similarity: float) -> float:
    """Six standard deviations below the threshold: fewer pairs are lost here than share no band."""
    return max(0.0, similarity - 6 * (similarity * (1 - similarity) / REGISTERS) ** 0.5)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the set, and the registers."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for a, b in text_slices(texts):
                hashes, first = shingles(split_words(texts[a:b]), words)
                sizes, names, low = [], [], []
                for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own = np.unique(hashes[i:j])
                    sizes.append(len(own))
                    names.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    low.append(smallest_hashes(own))
                rows = registers(np.array(low))
                yield pa.RecordBatch.from_arrays(
                    [ids[a:b], pa.array(sizes, pa.int64()), pa.array(names), pa.array([r.tobytes() for r in rows])],
                    ["doc_id", "n_shingles", "set_name", "registers"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_name binary, registers binary")


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets have 100 * intersection >= percent * union."""

    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for i, j in text_slices(a):
            (x, fx), (y, fy) = (shingles(split_words(t[i:j]), words) for t in (a, b))
            for k in range(j - i):
                one, two = np.unique(x[fx[k]: fx[k + 1]]), np.unique(y[fy[k]: fy[k + 1]])
                out.append(_alike(one, two, percent))
        return pa.array(out, pa.bool_())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    joined = (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
              .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"))
    return joined.where(F.arrow_udf(alike, "boolean")("text_a", "text_b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``, the smallest id linked to it.

    Documents are linked when their sets of ``words``-word shingles have a
    similarity of at least ``percent`` %; with fewer words the whole text is one
    shingle, and without words nothing is linked.  Rows that share an id count as
    one document; a row without id is linked with nothing and has no component.
    Intermediate tables are written below ``folder``.
    """
    least = _slack(percent / 100)
    sketches = settled(sketch_documents(docs, words), f"{folder}/sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("set_name").agg(F.min("doc_id").alias("doc_id"))  # equal sets need no comparison
    sets = named.join(first, ["set_name", "doc_id"]).dropDuplicates(["set_name", "doc_id"])
    sets = settled(sets.select(F.col("doc_id").alias("id"), "n_shingles", "registers"), f"{folder}/sets")

    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                       lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND))))
    banded = sets.select("id", F.posexplode(keys).alias("part", "band"))
    order = F.struct(F.xxhash64("id"), "id")
    buckets = banded.groupBy("band").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low.id <> high.id")
    buckets = buckets.select("band", F.array("low.id", "high.id").alias("centres"))
    stars = banded.join(buckets, "band").select(F.explode("centres").alias("b"), F.col("id").alias("a")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def likely(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        x, y = _matrix(a), _matrix(b)
        return pa.array(may_reach(least, (x > y).sum(axis=1), (x < y).sum(axis=1), n_a.to_numpy(), n_b.to_numpy()))

    sides = [sets.withColumnsRenamed({"id": s, "n_shingles": f"n_{s}", "registers": f"registers_{s}"}) for s in "ab"]
    candidates = (stars.join(sides[0], "a").join(sides[1], "b")
                  .where(F.arrow_udf(likely, "boolean")("registers_a", "registers_b", "n_a", "n_b")).select("a", "b"))
    links = settled(_confirm(candidates, docs, words, percent), f"{folder}/links-to-centres")
    groups = connected_components(links, f"{folder}/groups")

    more = _links_between_groups(docs, sets, banded, groups, words, percent, folder)
    if not more.isEmpty():
        groups = connected_components(links.union(more), f"{folder}/all-groups")

    component = F.coalesce("component", "first_id")
    by_set = first.withColumnRenamed("doc_id", "first_id").join(groups, F.col("first_id") == F.col("id"), "left")
    labelled = sketches.join(by_set.select("set_name", component.alias("component")), "set_name", "left")
    empty_or_unnamed = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return labelled.select("doc_id", "n_shingles", F.when(empty_or_unnamed, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def _links_between_groups(docs: DataFrame, sets: DataFrame, banded: DataFrame, groups: DataFrame,
                          words: int, percent: int, folder: str) -> DataFrame:
    """Links between documents that share a band but no group yet.

    In each bucket the members outside its largest group are compared with all
    others, in blocks.  A pair is looked at in its first common band only, and one
    link from a document to a group is enough.
    """
    least = _slack(percent / 100)
    labelled = banded.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    shares = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = (shares.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
             .where("groups > 1").select("band", F.col("top.component").alias("largest")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = settled(labelled.join(mixed, "band").join(sets, "id"), f"{folder}/mixed-buckets")
    rows = rows.join(texts, "id")

    def compare(outside: pa.Table, every: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        if outside.num_rows and every.num_rows:
            x, y = _matrix(outside["registers"]), _matrix(every["registers"])
            bands_x, bands_y = x.view(np.uint64), y.view(np.uint64)
            ids, groups_y, n_y = (every[c].to_numpy() for c in ("id", "component", "n_shingles"))
            part = outside["part"][0].as_py()
            one, two = _SetsOf(outside["text"], words), _SetsOf(every["text"], words)
            for i, (own, group, n) in enumerate(zip(*(outside[c].to_pylist() for c in ("id", "component", "n_shingles")), strict=True)):
                likely = may_reach(least, (x[i] > y).sum(axis=1), (x[i] < y).sum(axis=1), np.float64(n), n_y) & (groups_y != group)
                likely &= ~(bands_x[i, :part] == bands_y[:, :part]).any(axis=1)
                hits, linked = np.flatnonzero(likely), set()
                for j in hits[np.argsort(-(x[i] == y[hits]).sum(axis=1), kind="stable")].tolist():
                    if groups_y[j] not in linked and _alike(one[i], two[j], percent):
                        linked.add(groups_y[j])
                        found_a.append(own)
                        found_b.append(int(ids[j]))
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    found = compare_blocks(rows.where("component <> largest"), rows, "band", "id", compare, "a long, b long", 256, 1024)
    return settled(found, f"{folder}/links-between-groups")


class _SetsOf:
    """Shingle sets of a column's texts, made when first asked for."""

    def __init__(self, texts: pa.ChunkedArray, words: int):
        self._texts, self._words, self._made = texts.combine_chunks(), words, {}

    def __getitem__(self, i: int) -> np.ndarray:
        if i not in self._made:
            self._made[i] = np.unique(shingles(split_words(self._texts[i: i + 1]), self._words)[0])
        return self._made[i]


def _alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(one) + len(two) - both)
