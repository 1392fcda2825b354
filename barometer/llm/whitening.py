"""Whitening of embeddings: uncorrelated components of variance one, by a bidiagonal singular value solver.

Nothing is squared before it has to be. Centred rows are reduced to a triangle R, one orthogonal factorisation for each block of
rows; triangles of many blocks are reduced alike, in groups, and only few reach the Spark driver. There R is brought to
bidiagonal form, whose singular values the quotient-difference algorithm with shifts (dqds) finds with small
relative error, and twisted factorisations give the vectors.

Entries are counted in whole steps of 1/64, so sums over all rows are exact and do not depend on their order.

Defined results: vectors that are null, that hold an entry that is null, not finite or over ``LARGEST`` in size, or whose length
differs from that of most vectors take no part. Equal vectors weigh as one in the fit. Directions without variance cannot be
whitened and are left out, so there may be fewer components than asked for, or none. Repeated rows are returned each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer.llm.columns import stored, table

STEPS, ORIGIN = 64, 1_000_000
#: Greatest size of an entry; keeps all sums of steps within 64 bits.
LARGEST = 1 << 20
#: Variance, as a share of the greatest one, under which a direction counts as constant.
CONSTANT = 1e-12
#: Triangles that one task of a reduction takes in before it hands on its own.
TRIANGLES = 256
EPS = np.finfo(float).eps


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps from an origin, of all rows that take part."""
    sound = "embedding is not null and forall(embedding, c -> c is not null and abs(c) <= {0})"  # NaN exceeds all numbers
    rows = (embeddings.where(sound.format(LARGEST))
            .select("vec_id", F.expr(f"transform(embedding, c -> int(floor({STEPS} * double(c))) + {ORIGIN})").alias("x")))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths["length"] if lengths else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list array whose rows have one length, as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def triangle(rows: np.ndarray) -> np.ndarray:
    """The upper triangle R with the same R'R as ``rows``, with a row for each column."""
    short = rows.shape[1] - len(rows)
    return np.linalg.qr(np.vstack([rows, np.zeros((short, rows.shape[1]))]) if short > 0 else rows, mode="r")


def reduced(rows: DataFrame, column: str, centre: tuple[int, np.ndarray] | None = None) -> DataFrame:
    """One triangle, as an array ``r``, for each partition of ``rows``, which may hold vectors or triangles."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                block = matrix(batch.column(0))
                if centre is None:
                    block = block.reshape(-1, int(np.sqrt(block.shape[1])))
                else:
                    block = centred(block, *centre)
                held = triangle(block if held is None else np.vstack([held, block]))
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel()])], names=["r"])

    return rows.select(column).mapInArrow(reduce, "r array<double>")


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """x less the mean of n vectors with this sum; the difference is taken in whole numbers."""
    mean, rest = np.divmod(total, n)
    return (x - mean) - rest / n


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor P of a bidiagonal B with R = QBP', by Householder reflections."""
    b, right = r.copy(), np.eye(len(r))

    def mirror(vector: np.ndarray) -> np.ndarray:
        normal = vector.copy()
        normal[0] += np.copysign(np.linalg.norm(vector), vector[0])
        size = np.linalg.norm(normal)
        return normal / size if size else normal

    for k in range(len(b)):
        normal = mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(normal, normal @ b[k:, k:])
        if k + 2 < len(b):
            normal = mirror(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ normal, normal)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ normal, normal)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, greatest first, by dqds."""
    q, e = diagonal**2, upper**2
    found, moved = [], 0.0
    while len(q):
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        # An eigenvalue lies within the last off-diagonal entry of the last diagonal one; a shift under all of them is safe.
        shift = max(0.0, q[-1] - np.sqrt(q[-2] * e[-1]))
        while (step := shifted(q, e, shift)) is None:
            shift = shift / 4 if shift > EPS * q[-1] else 0.0
        q, e = step
        moved += shift
    return np.sort(found)[::-1]


def shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform; None if the shift exceeds the least eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] else 1.0
        new_e[k] = e[k] * ratio
        d = d * ratio - shift if new_q[k] else q[k + 1] - shift
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """An eigenvector of B'B for an eigenvalue: factored from both ends, which meet where the remainder is least."""
    size, tiny = len(diagonal), EPS * EPS * max(value, np.finfo(float).tiny)
    a2, b2, ab = diagonal**2, upper**2, diagonal[:-1] * upper
    down, up = np.empty(size), np.empty(size)
    down[0], up[-1] = -value, a2[-1] - value
    pivots_down, pivots_up = np.empty(size - 1), np.empty(size - 1)
    for k in range(size - 1):
        pivots_down[k] = (a2[k] + down[k]) or tiny
        down[k + 1] = down[k] * (b2[k] / pivots_down[k]) - value
    for k in reversed(range(size - 1)):
        pivots_up[k] = (b2[k] + up[k + 1]) or tiny
        up[k] = up[k + 1] * (a2[k] / pivots_up[k]) - value
    meet = int(np.abs(down + up + value).argmin())
    vector = np.zeros(size)
    vector[meet] = 1
    for k in reversed(range(meet)):
        vector[k] = -ab[k] / pivots_down[k] * vector[k + 1]
    for k in range(meet, size - 1):
        vector[k + 1] = -ab[k] / pivots_up[k] * vector[k]
    return vector / np.linalg.norm(vector)


def principal(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` greatest eigenvalues of R'R, their unit vectors as columns, and the sum of all eigenvalues."""
    scale = np.abs(r).max()
    if not scale:
        return np.zeros(0), np.zeros((len(r), 0)), 0.0
    diagonal, upper, right = bidiagonal(r / scale)
    values = squared_singular_values(diagonal, upper)
    kept = values[:most][values[:most] > CONSTANT * values[0]]
    square = np.diag(diagonal) + np.diag(upper, 1)
    square = square.T @ square
    vectors = np.zeros((len(r), 0))
    for value in kept:
        found = twisted_vector(diagonal, upper, value)
        for _ in range(3):
            rest = found - vectors @ (vectors.T @ found)
            if np.linalg.norm(rest) > 0.5:
                break
            # An equal eigenvalue has given this vector before: iterate from one that stands upright on all vectors found.
            start = np.random.default_rng(len(vectors.T)).standard_normal(len(r))
            start -= vectors @ (vectors.T @ start)
            found = np.linalg.solve(square - value * (1 + 8 * EPS) * np.eye(len(r)), start)
            found /= np.linalg.norm(found)
        rest = found - vectors @ (vectors.T @ found)
        vectors = np.column_stack([vectors, rest / np.linalg.norm(rest)])
    return kept * scale**2, right @ vectors, float(values.sum()) * scale**2


def one_triangle(blocks: DataFrame) -> np.ndarray:
    """The triangle of all ``blocks``: reduced in groups until few are left, whatever their number."""
    parts = blocks.rdd.getNumPartitions()
    while parts > TRIANGLES:
        parts = -(-parts // TRIANGLES)
        blocks = reduced(blocks.repartition(parts), "r")
    held = [np.array(row["r"]) for row in blocks.collect()]  # at most TRIANGLES small matrices
    return triangle(np.vstack([r.reshape(-1, int(np.sqrt(len(r)))) for r in held]))


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Each vector of ``embeddings`` (vec_id, embedding) on each principal component, scaled to variance one.

    Also returned, alike in many rows: ``n`` vectors of the fit, ``explained`` variance of the component, and
    ``identity_error``, the greatest entry of the whitened vectors' covariance less the identity. ``deviation`` is the exact
    square distance from the mean, times n squared; null where that exceeds 64 bits.
    """
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_steps(embeddings)
    fit = stored(rows.select("x").distinct(), "whitening-fit")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return embeddings.sparkSession.createDataFrame([], result)
    n, total = sums[0]["n"], np.array([row["total"] for row in sums])
    values, vectors, trace = principal(one_triangle(reduced(fit, "x", (n, total))), components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], result)
    scaled = vectors / np.sqrt(values / n)

    def whitened_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(centred(matrix(batch.column(0)), n, total) @ scaled))], names=["w"])

    check = one_triangle(reduced(fit.mapInArrow(whitened_fit, "w array<double>"), "w", (1, np.zeros(len(values)))))
    error = float(np.abs(check.T @ check / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            x = matrix(batch.column(1)).astype(np.int64) if batch.num_rows else np.zeros((0, len(total)), np.int64)
            away = n * x - total
            fits = (away.astype(float) ** 2).sum(1) < 2.0**62
            deviation = pa.array((away * away).sum(1), mask=~fits)
            each = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array((centred(x, n, total) @ scaled).ravel()),
                 pa.array(np.tile(values / trace, batch.num_rows)), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(project, result)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector of the table ``embeddings``."""
    return whiten(table(spark, folder, "embeddings"))
