"""Hard negatives for contrastive training: near rows with another label.

Vectors are whole numbers, so every score is exact.  Anchors and candidates meet
in tiles of bounded size; a tile's scores come from Strassen's multiplication.
Each tile gives the best rows of every anchor, and the best of several tiles
are merged by rank, first the positives, then the negatives within each positive's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipscope.llm.blocks import compare_blocks
from clipscope.llm.files import settled
from clipscope.shipping import ship_package

#: Matrices with a side of at most this length are multiplied directly.
_LEAF = 16
_ANCHORS, _CANDIDATES = 4096, 2048


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters.

    Odd sides are padded with zeros.  Additions wrap around at 64 bits like the
    result itself, so the product is exact whenever it fits into 64 bits.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= _LEAF:
        return a @ b
    if n % 2 or k % 2:
        a = np.pad(a, ((0, n % 2), (0, k % 2)))
    if k % 2 or m % 2:
        b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.empty((2 * i, 2 * l), np.int64)
    p = strassen(a11 + a22, b11 + b22)
    out[:i, :l] = p
    out[i:, l:] = p
    p = strassen(a21 + a22, b11)
    out[i:, :l] = p
    out[i:, l:] -= p
    p = strassen(a11, b12 - b22)
    out[:i, l:] = p
    out[i:, l:] += p
    p = strassen(a22, b21 - b11)
    out[:i, :l] += p
    out[i:, :l] += p
    p = strassen(a11 + a12, b22)
    out[:i, :l] -= p
    out[:i, l:] += p
    out[i:, l:] += strassen(a21 - a11, b11 + b12)
    out[:i, :l] += strassen(a12 - a22, b21 + b22)
    return out[:n, :m]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _tile(anchors: pa.Table, others: pa.Table) -> Iterator[tuple[dict, np.ndarray, pa.Table]]:
    """Each anchor with its scores against the other rows, which come in ascending order of id."""
    others = others.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    width = max(max(map(len, t["vector"]), default=0) for t in (anchors, others))
    scores = strassen(_matrix(anchors["vector"], width), _matrix(others["vector"], width).T)
    for anchor, own in zip(anchors.drop(["vector"]).to_pylist(), scores, strict=True):
        yield anchor, own, others


def _best(scores: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores among these places, of equal ones the first."""
    if len(among) > most:
        among = among[scores[among] >= np.partition(scores[among], len(among) - most)[len(among) - most]]
    return among[np.argsort(-scores[among], kind="stable")][:most]


def _positives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, rows in _tile(anchors, others):
            ids, row, label = (rows[c].to_numpy() for c in ("vec_id", "row", "label"))
            same = np.flatnonzero((label == anchor["label"]) & (row != anchor["row"]))
            found += [(anchor["row"], int(ids[i]), int(row[i]), int(scores[i])) for i in _best(scores, same, most)]
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive_id", "positive", "positive_score"])

    return compare


def _negatives(most: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, rows in _tile(anchors, others):
            ids, row = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
            differ = np.flatnonzero(rows["label"].to_numpy() != anchor["label"])
            own = scores[differ]
            for p in anchor["positives"]:
                score = p["positive_score"]
                inside = differ[(own >= -(-low * score // 100)) & (own <= high * score // 100)]
                found += [(anchor["row"], p["positive"], int(ids[i]), int(row[i]), int(scores[i]))
                          for i in _best(scores, inside, most)]
        columns = list(zip(*found, strict=True)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        ["anchor", "positive", "negative_id", "negative", "negative_score"])

    return compare


def _first(rows: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
    """The best rows of each key over all tiles; Spark keeps only ``most`` per task before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id", kind)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Per anchor and positive, the nearest rows of another label within a window below the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them.  Components become ``floor(scale * x)``; a score is the inner product
    of two such vectors and must fit into 64 bits.  An anchor's positives are its
    ``positives`` nearest other rows of its label; a negative scores between ``low`` and ``high``
    percent of the positive, so a positive below zero has none.  Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part.  Rows that share an id are rows of their own.  Shorter vectors count
    as ending in zeros.  ``folder`` takes the prepared rows and the positives.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = settled(vectors.where("vec_id is not null and label is not null").where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("row"),
        F.lit(0).alias("all")), f"{folder}/rows")
    others, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    near = compare_blocks(anchors, others, "all", "row", _positives(positives),
                          "anchor long, positive_id long, positive long, positive_score long", _ANCHORS, _CANDIDATES)
    near = settled(_first(near, ["anchor"], "positive", positives).drop("rank"), f"{folder}/positives")
    listed = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    hard = compare_blocks(anchors.join(listed, "row"), others, "all", "row", _negatives(negatives, low, high),
                          "anchor long, positive long, negative_id long, negative long, negative_score long",
                          _ANCHORS, _CANDIDATES)
    named = near.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return (_first(hard, ["anchor", "positive"], "negative", negatives).join(named, ["anchor", "positive"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
