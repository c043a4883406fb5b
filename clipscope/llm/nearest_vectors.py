"""Nearest vectors by inner product through an inverted multi-index.

Both halves of the vectors are quantised separately, so a few centroids per half
make a fine grid of cells.  A query visits cells in descending order of its summed
inner products with the two centroids, which a heap yields one by one, until they
hold enough vectors.  Those are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipscope.llm.blocks import compare_blocks
from clipscope.shipping import ship_package

#: The codebooks are fitted on at most so many vectors, picked by a hash of their id; all vectors are indexed.
SAMPLE = 20_000
#: Centroids for each half; their pairs are the cells.
CENTROIDS = 8
#: The part of all vectors that a query looks at.  Vectors that form no clusters need most of
#: them for a recall above 0.9; clustered ones are found with far fewer.
SHARE = 0.8


def fit_codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, from evenly spread starting points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(7).permutation(len(distinct))[:k]].astype(np.float64)
    for _ in range(rounds):
        nearest = assign(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def best_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in descending order of ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, cells, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(first[a[x]] + second[b[y]]), x, y))
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products in double precision, summed in order, so that equal vectors score the same wherever they stand."""
    out = np.zeros((len(a), len(b)))
    for d in range(a.shape[1]):
        out += np.multiply.outer(a[:, d], b[:, d])
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One finite, non-zero vector per id; of different vectors under one id, the one with the smallest hash."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine)
    return rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min_by("embedding", F.xxhash64("embedding")).alias("vector"))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, centroids: int = CENTROIDS,
            share: float = SHARE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` (SQL over ``id``) selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.  Each query looks at its
    most promising cells until they hold ``share`` of all vectors, and ``k`` others at least.  Vectors that are null, zero, not finite or of another length than most take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    found = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], found)
    usable = usable.where(F.size("vector") == lengths["d"])
    half = max(1, lengths["d"] // 2)
    sample = usable.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
    points = np.array([r["vector"] for r in sample], np.float64)
    one, two = fit_codebook(points[:, :half], centroids), fit_codebook(points[:, half:], centroids)
    wanted = max(k + 1, int(np.ceil(share * lengths["count"])))

    def cell(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        return pa.array(assign(x[:, :half], one) * len(two) + assign(x[:, half:], two), pa.int64())

    placed = usable.withColumn("cell", F.arrow_udf(cell, "long")("vector"))
    sizes = np.zeros(len(one) * len(two), np.int64)
    for r in placed.groupBy("cell").count().collect():  # one row per pair of centroids
        sizes[r["cell"]] = r["count"]

    def visit(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        return pa.array([best_cells(a, b, sizes, wanted) for a, b in zip(x[:, :half] @ one.T, x[:, half:] @ two.T, strict=True)],
                        pa.list_(pa.int64()))

    queries = usable.where(is_query).withColumn("cell", F.explode(F.arrow_udf(visit, "array<long>")("vector")))

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return _pairs([], [], [])
        ids, others = asked["id"].to_numpy(), held["id"].to_numpy()
        by_id = np.argsort(others, kind="stable")
        others = others[by_id]
        scores = inner_products(_matrix(asked["vector"]), _matrix(held["vector"])[by_id])
        scores[ids[:, None] == others[None, :]] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best = np.take_along_axis(scores, top, axis=1)
        real = best > -np.inf
        return _pairs(np.repeat(ids, real.sum(axis=1)), others[top][real], best[real])

    near = compare_blocks(queries, placed, "cell", "id", rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pairs(query: object, vector: object, score: object) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.float64())})
