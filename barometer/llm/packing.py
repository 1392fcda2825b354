"""Packing of tokenized documents into sequences of a fixed length, as a cutting-stock problem.

Each document is cut into full sequences, one piece whose length is a multiple of ``GRAIN``, and a tail
shorter than ``GRAIN``. The few lengths that remain make a histogram. On it a linear program picks patterns
(how many pieces of each length share a sequence). Its columns are generated: a knapsack
over the duals finds the pattern that helps most, until none does. Rounded down, the patterns take nearly
all pieces; the rest, at most a sequence for each length, is filled greedily.

Only the histogram and the patterns pass through the Spark driver. Pieces of one length are
ranked in parallel, and a piece's rank gives its sequence and its offset there.

Defined results: a null text is an empty one and holds the end token alone. Repeated rows are packed each.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from barometer.llm.columns import stored, table

END = 1
GRAIN = 64
#: Pieces of one length that are ranked in one task.
RANKED = 5_000

#: The split pattern of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer's JSON file, whose merges are in the order of the ids."""
    parts = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): number for token, number in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, encoder: tiktoken.Encoding, definition: str) -> np.ndarray:
    """Ids of a text, special strings included."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up on about a million blanks in a row; the slower library does not
        return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, np.uint32)


def cuts(tokens: int, size: int) -> list[int]:
    """Lengths of the pieces of a document with so many tokens."""
    rest = tokens % size
    return [size] * (tokens // size) + [part for part in (rest - rest % GRAIN, rest % GRAIN) if part]


def pieces(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """The pieces of every document, with a CRC-32 of their ids. ``tokenizer`` is the path of a JSON file."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(definition)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or "", encoder, definition), END).astype("<u4")
                start = 0
                for length in cuts(len(ids), size):
                    rows.append((key, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids)))
                    start += length
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] if rows
                                             else [pa.array([], pa.int64())] * 5, names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(lengths: np.ndarray, worth: np.ndarray, size: int) -> np.ndarray:
    """How many pieces of each length fill a sequence with the greatest worth."""
    values = [np.zeros(size + 1)]
    for length, gain in zip(lengths, worth, strict=True):
        # value[room] = the most that k pieces and the value before at room - k * length give: a running maximum down
        # each column when rooms are laid out in rows of this length.
        rows = -(-(size + 1) // length)
        before = np.full(rows * length, -np.inf)
        before[: size + 1] = values[-1]
        gained = np.arange(rows)[:, None] * gain
        values.append((np.maximum.accumulate(before.reshape(rows, length) - gained) + gained).ravel()[: size + 1])
    pattern, room = np.zeros(len(lengths), np.int64), size
    for k in reversed(range(len(lengths))):
        while room >= lengths[k] and values[k + 1][room] > values[k][room] + 1e-12:
            pattern[k] += 1
            room -= lengths[k]
    return pattern


def patterns(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """Patterns, and how often each is used, that take exactly ``counts`` pieces of ``lengths``."""
    basis = np.diag(size // lengths).astype(float)
    for _ in range(50 * len(lengths)):
        inverse = np.linalg.inv(basis)
        used = inverse @ counts
        if used.sum() <= (1 + 1e-4) * (lengths @ counts) / size:  # no plan needs fewer than the tokens fill
            break
        worth = inverse.sum(0)
        entering = best_pattern(lengths, worth, size)
        if entering @ worth <= 1 + 1e-6:
            break
        direction = inverse @ entering
        steps = np.where(direction > 1e-9, np.maximum(used, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[:, steps.argmin()] = entering
    used = np.floor(np.maximum(np.linalg.solve(basis, counts), 0) + 1e-9).astype(np.int64)
    out, left = [], counts.astype(np.int64).copy()
    for times, pattern in zip(used, basis.T.round().astype(np.int64), strict=True):
        times = min([int(times), *(left[pattern > 0] // pattern[pattern > 0])])
        if times:
            out.append((times, pattern))
            left -= times * pattern
    while left.any():  # longest first
        pattern, room = np.zeros_like(left), size
        for k in np.argsort(-lengths):
            pattern[k] = min(left[k], room // lengths[k])
            room -= pattern[k] * lengths[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((times, pattern))
        left -= times * pattern
    return out


def places(lengths: np.ndarray, plan: list[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length, rows of first rank, pieces in a sequence, first sequence and offset there, one for each pattern."""
    rows: dict[int, list] = {int(length): [] for length in lengths}
    ranked, sequence = np.zeros(len(lengths), np.int64), 0
    for times, pattern in plan:
        offset = 0
        for k in np.flatnonzero(pattern):
            rows[int(lengths[k])].append((ranked[k], pattern[k], sequence, offset))
            ranked[k] += times * pattern[k]
            offset += pattern[k] * lengths[k]
        sequence += times
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def packed(cut: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces with the sequence that each is in (``sequence_id``) and its ``offset`` there.

    ``cut`` is read twice; give a written table. It needs the columns of ``pieces``.
    """
    histogram = cut.groupBy("length").count().orderBy("length").collect()  # at most size / GRAIN + GRAIN rows
    lengths = np.array([row["length"] for row in histogram], np.int64)
    if not len(lengths):
        return cut.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    counts = np.array([row["count"] for row in histogram], np.int64)
    table_ = places(lengths, patterns(lengths, counts, size))

    parts = int(counts.max()) // RANKED + 1
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    split = cut.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = (split.groupBy("length", "part").count()
              .selectExpr("length", "part", "sum(count) over (partition by length order by part) - count as before"))
    ranked = (split.selectExpr("*", f"row_number() over (partition by length, part order by {', '.join(order)}) - 1 as place")
              .join(before, ["length", "part"]).withColumn("place", F.col("place") + F.col("before")).select(*cut.columns, "place"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(at).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for kind in np.unique(length):
                rows = np.flatnonzero(length == kind)
                first = table_[int(kind)]
                found = first[np.searchsorted(first[:, 0], rank[rows], "right") - 1]
                within = rank[rows] - found[:, 0]
                sequence[rows] = found[:, 2] + within // found[:, 1]
                offset[rows] = found[:, 3] + within % found[:, 1] * kind
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    at = cut.columns.index("length")
    return ranked.mapInArrow(placed, T.StructType(
        [*cut.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Tokenize, cut and pack the texts of ``documents`` (doc_id, text); one row for each piece."""
    return packed(stored(pieces(documents, tokenizer, size), "pieces"), size)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_tokenizer())
