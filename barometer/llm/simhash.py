"""Near-duplicate texts by SimHash fingerprints, compared as bit planes.

A text is lower-cased (A-Z only) and cut into words at ASCII white space. Each run of
``shingle`` words is hashed with XXH64; a bit of the fingerprint is set if more than half of the
hashes set it. Texts link when their fingerprints differ in at most ``radius`` bits, and linked texts
form components.

Fingerprints within the radius agree in at least two of ``radius + 2`` groups of bits, so each pair
of groups gives a key, and only rows that share a key are compared. The rows of a task are sorted by key and kept as 64 vertical
bit planes. One exclusive-or of a plane with itself, shifted by some rows, gives that bit's difference for 64
pairs of rows at once. Carry-save counters add these bits, and words whose pairs all exceed the
radius are left out of the remaining planes. Keys with many rows are split into tiles, and each pair of
tiles is a task of its own. A task returns a spanning forest of its links, never all pairs.

Defined results: a null text is empty. A text without words has the fingerprint zero and links like any other.
Repeated rows share a component. A null id never names a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import fresh, stored, table
from barometer.llm.graph import components

SEED = 42
TILE = 2048
WORD = np.uint64(64)
BLOCK = 1 << 17


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of one text, as a signed number."""
    words = (text or "").encode().lower().split()
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    else:
        parts = [b" ".join(words)] if words else []
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(part, SEED) for part in parts], np.uint64)
    if not len(hashes):
        return 0
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        total += bits.sum(0, dtype=np.int32)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(texts: DataFrame, text: str = "text", into: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """All rows and columns of ``texts`` plus the fingerprint of column ``text``; ``into`` must be a new name."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(value.as_py(), shingle) for value in batch.column(place)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, marks], names=[*batch.schema.names, into])

    place = texts.columns.index(text)
    return texts.mapInArrow(marked, T.StructType([*texts.schema.fields, T.StructField(into, T.LongType())]))


def _planes(marks: np.ndarray) -> np.ndarray:
    """Bit b of row r of ``marks`` as bit r of plane b, with two words of room at the end."""
    room = -len(marks) % 64 + 128
    bits = np.unpackbits(np.append(marks, np.zeros(room, np.uint64)).view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _ahead(plane: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """For the rows in ``words`` of a plane, the bits of the rows ``shift`` further on."""
    at, by = words + shift // 64, np.uint64(shift % 64)
    at = np.minimum(at, len(plane) - 2)
    return plane[at] >> by | (plane[at + 1] << (WORD - by) if by else np.uint64(0))


def near_pairs(marks: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs within ``radius`` bits of each other and in the same group; groups lie together."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(np.append(starts, len(groups)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(groups))  # rows to the end of the group, this one included
    planes = _planes(marks)
    for shift in range(1, int(sizes.max())):
        paired = np.packbits(np.append(left > shift, np.zeros(-len(left) % 64, bool)), bitorder="little").view(np.uint64)
        words = np.flatnonzero(paired)
        within = paired[words]
        counts = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
        for number, plane in enumerate(planes):
            carry = (plane[words] ^ _ahead(plane, words, shift)) & within
            for place, count in enumerate(counts):
                counts[place], carry = count ^ carry, count & carry
            within &= ~carry
            if radius & (radius + 1):  # the counters can hold more than the radius
                above, equal = np.zeros_like(within), within.copy()
                for place in reversed(range(len(counts))):
                    if radius >> place & 1:
                        equal &= counts[place]
                    else:
                        above |= equal & counts[place]
                        equal &= ~counts[place]
                within &= ~above
            if number % 8 == 7 and not within.all():
                alive = within != 0
                if not alive.any():
                    words = words[:0]
                    break
                words, within, counts = words[alive], within[alive], [count[alive] for count in counts]
        if len(words):
            bits = np.unpackbits(within.view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(bits)
            rows = words[word] * 64 + bit
            yield rows, rows + shift


def forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The least row linked with each of ``count`` rows, directly or not."""
    root = np.arange(count)
    for one, two in pairs:
        while True:
            low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
            apart = low != high
            if not apart.any():
                break
            one, two = one[apart], two[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def _keys(mark: str, radius: int) -> Column:
    """One key for each pair of the ``radius + 2`` groups of bits, with the pair's number in front."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    part = [F.shiftrightunsigned(F.col(mark), low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:], strict=False)]
    return F.array(*[F.xxhash64(F.lit(number), part[a], part[b])
                     for number, (a, b) in enumerate(combinations(range(radius + 2), 2))])


def linked(marks: DataFrame, radius: int = 3) -> DataFrame:
    """Links between the distinct values of ``mark`` within ``radius`` bits: node, root, enough to join each component."""
    keyed = marks.select("mark", F.explode(_keys("mark", radius)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("tiles")).filter("tiles > 1")
    tile = F.pmod(F.xxhash64("mark", F.lit(1)), F.col("tiles"))
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.when(
        other != F.col("tile"), F.xxhash64(F.col("key"), F.least(other, F.col("tile")), F.greatest(other, F.col("tile")))))
    cells = (keyed.join(sizes, "key", "left").withColumn("tile", tile)
             .select("mark", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(F.array_compact(others))).alias("cell")))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, mark = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _ended(batches):
            last = batch is None
            if not last:
                cell = np.append(cell, batch.column(0).to_numpy())
                mark = np.append(mark, batch.column(1).to_numpy())
            whole = len(cell) if last else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if whole:
                root = forest(whole, near_pairs(mark[:whole].view(np.uint64), cell[:whole], radius))
                hung = np.flatnonzero(root != np.arange(whole))
                ends = mark[hung], mark[root[hung]]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(*ends)), pa.array(np.minimum(*ends))], names=["node", "root"])
                cell, mark = cell[whole:], mark[whole:]

    return (cells.select("cell", "mark").repartition("cell").sortWithinPartitions("cell", "mark")
            .mapInArrow(links, "node long, root long"))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def with_component(marked: DataFrame, key: str, mark: str, into: str, radius: int = 3) -> DataFrame:
    """``marked`` plus the least ``key`` of each row's component, as ``into``."""
    marks = stored(marked.groupBy(F.col(mark).alias("mark")).agg(F.min(key).alias("first")), "marks")
    roots = components(linked(marks, radius)).select(F.col("node").alias("mark"), "root")
    rooted = marks.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(least, "root").select(F.col("mark").alias(mark), F.col("least").alias(into))
    return marked.join(named, mark)


def without_near_copies(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each component, that with the least ``doc_id``; columns stay as they are.

    Rows are numbered and written once, so that repeated and missing ids cannot mix up rows.
    """
    row, mark, order, first = (fresh(documents, name) for name in ("row", "mark", "order", "first"))
    rows = stored(with_fingerprint(documents.withColumn(row, F.monotonically_increasing_id()), into=mark, shingle=shingle), "rows")
    order_of = F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), F.col(row).alias("c"))
    narrow = rows.select(row, mark, order_of.alias(order))
    kept = with_component(narrow, order, mark, first, radius).filter(F.col(order) == F.col(first)).select(row)
    return rows.join(kept, row, "left_semi").select(*documents.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    marked = stored(with_fingerprint(documents, into="mark").select("doc_id", "mark"), "fingerprints")
    return with_component(marked, "doc_id", "mark", "component_id").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
