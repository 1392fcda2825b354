"""Exact top-k search by inner product over blocks of vectors.

Vectors are split by hash into ranges of bounded size, and queries into chunks. Each pair of range and chunk is one task. In a task
the range is sorted so that like vectors lie together, and cut into blocks. A block keeps the greatest and least value of each
component, whose products with a query bound every score in the block. Each query takes its blocks in order of that bound, scores them
through the block's own vectors, and stops when the next bound is below its kth score. The best of all
ranges are merged by a window whose groups hold k rows for each range.

Components are integers, so scores are exact and ties are real; they go to the smaller id.

Defined results: vectors that are null, or hold null or non-finite components, take no part. Only vectors of the same length are
compared. Rows with equal id and vector count once. A query with fewer than k candidates returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barometer.llm.columns import table

RANGE, BLOCK = 8192, 128


def whole(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and its vector with each component as floor(scale * x), where all components are finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).distinct())


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return pa.concat_arrays([chunk.flatten() for chunk in vectors.chunks]).to_numpy().reshape(-1, size)


def best(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, asked: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and ids and scores of its k best vectors with another id than its own."""
    exact = np.abs(vectors).max(initial=0) * np.abs(asked).max(initial=0) * max(1, vectors.shape[1]) < 2**53
    kind = np.float64 if exact else object  # doubles add such products without error; else numbers of any size
    like = np.packbits(vectors[:, : 64] > np.median(vectors, axis=0)[:64], axis=1)
    order = np.lexsort(like.T[::-1]) if like.shape[1] else np.arange(len(ids))
    ids, vectors, asked = ids[order], vectors[order].astype(kind), asked.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T
    for number, (query, bound) in enumerate(zip(asked, bounds, strict=True)):
        found, scores = np.zeros(0, np.int64), np.zeros(0, kind)
        for block in np.argsort(-bound, kind="stable"):
            if len(found) == k and bound[block] < scores[-1]:
                break
            rows = slice(starts[block], starts[block] + BLOCK)
            found, scores = np.append(found, ids[rows]), np.append(scores, vectors[rows] @ query)
            other = found != queries[number]
            found, scores = found[other], scores[other]
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
        yield number, found, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the greatest inner product with each query: query_id, rank, vec_id, score.

    Both frames have vec_id and vector (integers). A query's own id is no candidate.
    """
    parts = lambda frame: frame.count() // RANGE + 1
    ranges, chunks = parts(vectors), parts(queries)
    part = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("vector").alias("size")
    left = vectors.select("vec_id", "vector", size, part(ranges).alias("range"), every(chunks).alias("chunk"))
    right = queries.select("vec_id", "vector", size, part(chunks).alias("chunk"), every(ranges).alias("range"))

    def searched(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if own.num_rows and asked.num_rows:
            width = own["size"][0].as_py()
            names = asked["vec_id"].to_numpy()
            for number, found, scores in best(own["vec_id"].to_numpy(), _matrix(own["vector"], width), names, _matrix(asked["vector"], width), k):
                rows += [(int(names[number]), int(a), int(b)) for a, b in zip(found, scores, strict=True)]
        columns = list(zip(*rows, strict=True)) if rows else [()] * 3
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    keys = ["size", "range", "chunk"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(searched, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, among all vectors, of each vector whose id is divisible by 50."""
    vectors = whole(table(spark, folder, "embeddings").filter("vec_id is not null"))
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
