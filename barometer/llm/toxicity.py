"""Toxicity scores from bags of subword embeddings.

A text is lower-cased and read as overlapping n-grams of its UTF-8 bytes that lie within a word,
word edges included. Each n-gram is hashed to a row of an embedding table. The rows are averaged
and a linear softmax turns the average into two class probabilities. Table and softmax are trained
together, so a misspelt or inflected word shares most of its vectors with the word it comes from.

Training runs on the Spark driver over a sample whose size is a parameter. Scoring runs in
the tasks over whole texts. As everything after the lookup is linear, the trained table is folded
into one number for each n-gram bucket.

Defined results: null and empty texts get the softmax of the bias alone. Without any training row,
or with rows of one class only, the model returns the share of toxic rows (0 if there are none).
Repeated rows are scored alike, as a score depends on the text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import fresh, key_remainder, table, utf8_buffer

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
PIECE = 1 << 22

#: Lower-cased bytes; everything in ASCII that is neither letter nor digit separates words.
FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def _grams(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each position of a folded buffer, and whether it lies within one word."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    code = np.full(count, size, np.uint32)
    inside = np.ones(count, bool)
    for step in range(size):
        here = data[step : step + count]
        code *= np.uint32(0x01000193)
        code ^= here
        if 0 < step < size - 1:
            inside &= here != 32
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - 18), inside


def _folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded texts with a separator before and after each, and their new bounds."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + 2 * np.arange(len(lengths))
    out = np.full(int(bounds[-1]) + 2 * len(lengths), 32, np.uint8)
    shift = np.repeat(starts + 1 - bounds[:-1], lengths)
    out[np.arange(len(data)) + shift] = FOLDED[data]
    return out, np.append(starts, len(out))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each n-gram bucket, and the bias, of the log odds that a text is toxic."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class for each text."""
        data, bounds = utf8_buffer(texts)
        total, seen = np.zeros(len(texts)), np.zeros(len(texts))
        first = 0
        while first < len(texts):  # pieces of whole texts, so that memory stays flat
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PIECE, "right")) - 1)
            part, edges = _folded(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            for size in SIZES:
                code, inside = _grams(part, size)
                value = self.weights[code]
                value *= inside
                # An n-gram that runs over a text's end holds two separators in a row, so it is not inside.
                ends = np.minimum(edges, len(code))
                total[first:last] += np.diff(np.append(0.0, np.cumsum(value, dtype=np.float64))[ends])
                seen[first:last] += np.diff(np.append(0, np.cumsum(inside, dtype=np.int64))[ends])
            first = last
        odds = np.clip((self.bias + total / np.maximum(seen, 1)).round(9), -50, 50)  # alike wherever a text lies in its batch
        return 1 / (1 + np.exp(-odds))


def _bags(texts: list[str], least: int = 4) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets that ``least`` texts have, and the share of its n-grams in each."""
    bags = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        part, _ = _folded(data, np.array([0, len(data)]))
        codes = np.concatenate([code[inside] for code, inside in (_grams(part, size) for size in SIZES)])
        bucket, count = np.unique(codes, return_counts=True)
        bags.append((bucket, (count / max(1, len(codes))).astype(np.float32)))
    texts_with = np.bincount(np.concatenate([bucket for bucket, _ in bags]), minlength=BUCKETS)
    return [(bucket[often], share[often]) for bucket, share in bags for often in [texts_with[bucket] >= least]]


def train(texts: list[str], toxic: list[int], dim: int = 4, steps: int = 280, batch: int = 128,
          rate: float = 4.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by mini-batch gradient steps with per-weight step sizes.

    Whole passes over the texts are made until there were ``steps`` steps.
    """
    label = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        share = float(label.mean()) if len(label) else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 50.0 if share else -50.0)
    draw = np.random.default_rng(seed)
    bags = _bags(texts)
    table_ = np.zeros((dim, BUCKETS)).astype(np.float32)
    soft = draw.normal(0, 1, (2, dim)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full_like(x, 1e-8) for x in (table_, soft, bias)]
    epochs = -(-steps * batch // len(bags))
    for epoch in range(epochs):
        order = draw.permutation(len(bags))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            lengths = [len(bags[i][0]) for i in rows]
            bucket = np.concatenate([bags[i][0] for i in rows])
            share = np.concatenate([bags[i][1] for i in rows])
            owner = np.repeat(np.arange(len(rows)), lengths)
            mean = np.stack([np.bincount(owner, table_[k][bucket] * share, len(rows)) for k in range(dim)], 1)
            logits = mean @ soft.T + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            wrong = odds / odds.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), label[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ soft).astype(np.float32)
            used, place = np.unique(bucket, return_inverse=True)
            step = rate * (1 - epoch / epochs)
            for k in range(dim):
                slope = np.bincount(place, back[owner, k] * share, len(used)).astype(np.float32)
                seen[0][k, used] += slope * slope
                table_[k, used] -= step * slope / np.sqrt(seen[0][k, used])
            for value, past, slope in ((soft, seen[1], wrong.T @ mean), (bias, seen[2], wrong.sum(0))):
                past += slope * slope
                value -= 0.1 * step * slope / np.sqrt(past)
    return ToxicityModel((soft[1] - soft[0]) @ table_, float(bias[1] - bias[0]))


def train_from_labels(documents: DataFrame, labels: DataFrame, toxic_rows: int = 2000, clean_rows: int = 4000,
                      folds: int = 5) -> ToxicityModel:
    """Train on at most ``toxic_rows`` and ``clean_rows`` labelled documents outside fold 0.

    The rows are those with the smallest hashes of their ``doc_id``, so the sample is the same
    in each run. An id labelled both ways counts as toxic.
    """
    usable = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (key_remainder("doc_id", folds) != 0))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("draw", F.xxhash64("doc_id")))
    sample = (usable.filter("toxic = 1").orderBy("draw", "doc_id").limit(toxic_rows)
              .unionAll(usable.filter("toxic = 0").orderBy("draw", "doc_id").limit(clean_rows)))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most toxic_rows + clean_rows rows
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").toArrow())
    return train(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def with_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """All rows and columns of ``texts`` plus the score of column ``text``; ``into`` must be a new name."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(place)))],
                                             names=[*batch.schema.names, into])

    place = texts.columns.index(text)
    return texts.mapInArrow(scored, T.StructType([*texts.schema.fields, T.StructField(into, T.DoubleType())]))


def without_toxic(documents: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, with their own columns."""
    score = fresh(documents, "toxicity")
    return with_toxicity(documents, model, into=score).filter(F.col(score) < most).drop(score)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = train_from_labels(documents, table(spark, folder, "labels"))
    held = F.coalesce(key_remainder("doc_id", 5) == 0, F.lit(False))
    return with_toxicity(documents, model, into="score").select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
