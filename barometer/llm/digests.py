"""Locality-sensitive document digests: bucket quartiles of hashed byte triplets.

Triplets from windows of four bytes are hashed to 256 buckets. Each bucket is written as the quartile that its
count falls in (two bits), after one byte for the logarithm of the text's length. Texts that share most of
their content differ in few buckets. The difference of two digests is bounded, so a likeness from 0 to 1 follows.

Defined results: null and empty texts have the digest of no triplets, all zeros. Equal texts have equal digests. A
missing digest has no likeness (null).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import utf8_buffer

BUCKETS = 256
#: Positions of the triplets in a window.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
PIECE = 1 << 20
#: Most that a step in length counts, and the weight of opposite quartiles.
LENGTH_LIMIT, FAR = 48, 6
#: Points that independent digests differ by on average (13/8 a bucket); the difference is bounded there.
UNRELATED = BUCKETS * 13 // 8


def digest(data: np.ndarray) -> str:
    """Digest of one text's UTF-8 bytes: 2 + 128 hex digits."""
    size_of_text, counts = len(data), np.zeros(BUCKETS, np.int64)
    if 0 < size_of_text < 4:  # one window all the same
        data = np.pad(data, (0, 4 - size_of_text))
    for start in range(0, max(0, len(data) - 3), PIECE):
        part = data[start : start + PIECE + 3].astype(np.uint32)
        size = len(part) - 3
        for salt, places in enumerate(TRIPLETS, 1):
            code = np.full(size, salt, np.uint32)
            for place in places:
                code *= np.uint32(0x01000193)
                code ^= part[place : place + size]
            code *= np.uint32(0x9E3779B1)
            counts += np.bincount(code >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = (counts[:, None] > quartiles).sum(1).reshape(-1, 4)
    body = (level @ (64, 16, 4, 1)).astype(np.uint8).tobytes()
    return (bytes([min(255, int(10 * np.log(size_of_text + 1)))]) + body).hex()


def digested(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with each text column named in ``columns`` replaced by its digest under the new name."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, column in zip(names, batch.columns, strict=True):
                if name in columns:
                    data, bounds = utf8_buffer(column)
                    column = pa.array([digest(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())
                out.append(column)
            yield pa.RecordBatch.from_arrays(out, names=[columns.get(name, name) for name in names])

    names = texts.columns
    return texts.mapInArrow(marked, T.StructType([
        T.StructField(columns[field.name], T.StringType()) if field.name in columns else field for field in texts.schema]))


def _levels(digests: pa.Array) -> np.ndarray:
    """Digests as rows of a length byte and the quartile of each bucket."""
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    quartiles = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.hstack([raw[:, :1], quartiles.reshape(len(digests), BUCKETS)]).astype(np.int16)


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """Likeness of two digests: 1 for equal ones, 0 for those as far apart as unrelated texts.

    Buckets a quartile or two apart add as many points, opposite ones ``FAR``; lengths add up to ``LENGTH_LIMIT``.
    """
    empty = "00" * (1 + BUCKETS // 4)
    apart = np.abs(_levels(one.fill_null(empty)) - _levels(two.fill_null(empty)))
    points = np.array([0, 1, 2, FAR])[apart[:, 1:]].sum(1) + np.minimum(apart[:, 0], LENGTH_LIMIT)
    return pa.array(1 - np.minimum(points, UNRELATED) / UNRELATED, mask=np.asarray(one.is_null()) | np.asarray(two.is_null()))
