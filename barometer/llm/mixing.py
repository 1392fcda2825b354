"""Log probabilities of texts by logistic mixing of bit predictors, one for each length of context.

A lower-cased text is coded byte by byte and each byte bit by bit. For contexts of one to five bytes, it is known exactly
how often each bit was 0 and 1 after that context in the training texts. Each count pair is a prediction;
they are mixed in the logistic domain with weights chosen by a gate (the bit's place and how many contexts are known). Weights
are learned online, by a step after each small batch of predictions, with the predicted occurrence taken out of the
counts. A last table refines the mixed probability by what came true at that probability before.

All counts cover all training texts. They are gathered as counts of six-byte windows, from which every
context's counts follow. Texts are cut into parts of neighbours, and each part sends its different windows once, packed into one
array for each bucket of contexts. A bucket holds all windows after the same three bytes, so its task knows the counts of their longer
contexts; the counts of shorter ones travel with the tasks. The task prices its windows and returns an array of costs to each part,
in the order in which the part finds its windows again.

Beside it stands a word model: token counts with one added. The commonest words travel with the
tasks, up to a fixed number; the others are joined.

Defined results: a null text is empty and holds the end token alone. Repeated rows are scored and counted each. Rows without an
id are not held out.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import fresh, key_remainder, stored, table, utf8_buffer

ORDERS = 5
END = 0xFF  # no byte of UTF-8
SHARED = 2  # lengths of context whose counts travel with the tasks: 2 ** 24 windows of three bytes at most
MOST_BUCKETS = 1 << 16
GATES, STEPS = 8 * (ORDERS + 1), 32
PIECE, PART, CHUNK, ANSWERS = 1 << 19, 1 << 24, 1 << 17, 1 << 22
COMMON_WORDS = 100_000
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _spread(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Six-byte windows of whole texts, in pieces, with the first window of each text and the one after its last."""
    data, bounds = utf8_buffer(texts)
    first, room = 0, ORDERS + 1
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PIECE, "right")) - 1)
        lengths = np.diff(bounds[first : last + 1])
        starts = bounds[first:last] - bounds[first] + room * np.arange(last - first)
        padded = np.full(int(lengths.sum()) + room * len(lengths), END, np.uint8)
        own = np.arange(int(lengths.sum())) + np.repeat(starts + ORDERS - (bounds[first:last] - bounds[first]), lengths)
        padded[own] = LOWER[data[bounds[first] : bounds[last]]]
        out = np.zeros(len(padded) - ORDERS, np.uint64)
        for step in range(room):
            out <<= np.uint64(8)
            out |= padded[step : step + len(out)]
        yield out, starts, starts + lengths + 1
        first = last


def keys_of(window: np.ndarray, buckets: int) -> np.ndarray:
    """Windows as sortable keys: the bucket of the three bytes before the last, these bytes, the two before them, the last."""
    near = window >> np.uint64(8) & np.uint64(0xFFFFFF)
    bucket = _spread(near, 32) % np.uint64(buckets)
    return bucket << np.uint64(48) | near << np.uint64(24) | window >> np.uint64(32) << np.uint64(8) | window & np.uint64(0xFF)


def windows_of(keys: np.ndarray) -> np.ndarray:
    """The windows that ``keys_of`` made ``keys`` from."""
    early = keys >> np.uint64(8) & np.uint64(0xFFFF)
    return early << np.uint64(32) | (keys >> np.uint64(24) & np.uint64(0xFFFFFF)) << np.uint64(8) | keys & np.uint64(0xFF)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in order, with the sum of its times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def summed_all(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """``summed`` over many arrays of keys and times, holding little more than twice the different keys."""
    kept, size, wanted = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, CHUNK
    for keys, times in found:
        kept.append((keys, times))
        size += len(keys)
        if size > wanted:
            kept = [summed(*map(np.concatenate, zip(*kept, strict=True)))]
            size = len(kept[0][0])
            wanted = max(CHUNK, 2 * size)
    return summed(*map(np.concatenate, zip(*kept, strict=True)))


def window_counts(texts: pa.Array, learn: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all windows that end within a text or after its last byte, and how often each occurs in texts to learn from."""

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row = 0
        for window, starts, ends in windows(texts):
            own = learn[row : row + len(starts)]
            row += len(starts)
            keys = keys_of(window, buckets)
            for chosen in (own, ~own):
                edges = np.zeros(len(window) + 1, np.int8)
                edges[starts[chosen]] += 1
                edges[ends[chosen]] -= 1
                different, times = np.unique(keys[np.cumsum(edges[:-1], dtype=np.int8) > 0], return_counts=True)
                yield different, times if chosen is own else np.zeros_like(times)

    return summed_all(found())


def packed(values: np.ndarray) -> bytes:
    """Eight-byte values with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The unsigned values that ``packed`` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as ``packed`` differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    """The keys that ``packed_keys`` was given."""
    return np.cumsum(unpacked(data), dtype=np.uint64)


class ContextCounts:
    """How often each byte followed each context of one length."""

    def __init__(self, window: np.ndarray, times: np.ndarray, order: int) -> None:
        self.inside = np.uint64((1 << 8 * (order + 1)) - 1)
        self.keys, place = np.unique(window & self.inside, return_inverse=True)
        self.sums = np.append(0.0, np.cumsum(np.bincount(place, times, len(self.keys))))

    def after(self, window: np.ndarray) -> np.ndarray:
        """For 0 to 8 bits: how often the context of each window was followed by that many first bits of its last byte."""
        key, out = window & self.inside, np.empty((9, len(window)))
        for bits in range(9):
            low = key >> np.uint64(8 - bits) << np.uint64(8 - bits)
            first, last = np.searchsorted(self.keys, low), np.searchsorted(self.keys, low + np.uint64(1 << 8 - bits))
            out[bits] = self.sums[last] - self.sums[first]
        return out


@dataclass
class MixingModel:
    """Mixing weights and the refinement table. ``known`` holds, by length of context, what ``ContextCounts.after`` gives."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, ORDERS), 0.3))
    seen: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS + 1, 2)))

    def predictions(self, window: np.ndarray, known: np.ndarray, bit: int, without: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of the mixer for one bit of each window's last byte, the gate, and the bit itself.

        ``without`` takes one occurrence of the window out of the counts.
        """
        truth = (window >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
        total, same = known[:, bit] - without, known[:, bit + 1] - without
        inputs = np.log((same + 0.03) / (total - same + 0.03)) * (2 * truth - 1)
        return inputs, bit * (ORDERS + 1) + (total > 0).sum(0), truth

    def mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The mixed prediction that the bit is 1, in the logistic domain."""
        return np.clip((inputs * self.weights[gate].T).sum(0), -12, 12)

    def refined(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Probability of a 1 after refinement."""
        plain = 1 / (1 + np.exp(-odds))
        zeros, ones = self.seen[gate, _step(odds)].T
        return (plain + (ones + 32 * plain) / (zeros + ones + 32)) / 2

    def learn(self, window: np.ndarray, times: np.ndarray, known: np.ndarray, rate: float = 0.02, batch: int = 2048) -> None:
        """Online steps over windows that occurred ``times`` times: predict, compare, adjust."""
        for start in range(0, len(window), batch):
            part, weight = window[start : start + batch], times[start : start + batch].astype(float)
            for bit in range(8):
                inputs, gate, truth = self.predictions(part, known[..., start : start + batch], bit, without=True)
                odds = self.mixed(inputs, gate)
                wrong = (truth - 1 / (1 + np.exp(-odds))) * weight
                total = np.bincount(gate, weight, GATES)
                np.add.at(self.seen, (gate, _step(odds), truth), weight)
                for order in range(ORDERS):
                    self.weights[:, order] += rate * np.bincount(gate, wrong * inputs[order], GATES) / np.maximum(total, 1)

    def costs(self, window: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log10 probability of each window's last byte after the others."""
        out = np.zeros(len(window))
        for bit in range(8):
            inputs, gate, truth = self.predictions(window, known, bit)
            one = self.refined(self.mixed(inputs, gate), gate)
            out += np.log10(np.where(truth == 1, one, 1 - one))
        return out


def _step(odds: np.ndarray) -> np.ndarray:
    return np.rint((odds + 12) * (STEPS / 24)).astype(np.int64)


def token_key(word: bytes) -> bytes:
    """A word, or its SHA-256 if it is longer than that: what tokens are counted and joined by."""
    return word if len(word) <= 64 else hashlib.sha256(word).digest() + b"\0" * 33


def token_times(texts: DataFrame) -> DataFrame:
    """How often each token occurs in column ``text``: token, times."""

    def out(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([token_key(word) for word in words], pa.binary()), pa.array(list(words.values()), pa.int64())],
                                          names=["token", "times"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").encode().lower().split())
            words[b""] += batch.num_rows
            if len(words) > 1_000_000:
                yield out(words)
                words.clear()
        yield out(words)

    return (texts.select("text").mapInArrow(counted, "token binary, times long")
            .groupBy("token").agg(F.sum("times").alias("times")).filter("times > 0"))


def in_parts(texts: DataFrame, row: str, learn: str, part: str, buckets: int) -> DataFrame:
    """``texts`` plus ``part``, which neighbours of about ``PART`` bytes share, and the part's different windows in its first row.

    These are arrays of keys for each bucket, with their times in the texts where ``learn`` is true.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = utf8_buffer(batch.column(at))
            firsts = np.unique(bounds[:-1] // PART, return_index=True)[1].tolist()
            for first, last in zip(firsts, [*firsts[1:], batch.num_rows], strict=True):
                own = batch.slice(first, last - first)
                keys, times = window_counts(own.column(at), np.array(own.column(flag).to_pylist(), bool), buckets)
                edges = [0, *(np.flatnonzero(np.diff(keys >> np.uint64(48))) + 1).tolist(), len(keys)]
                found = [{"bucket": int(keys[start] >> np.uint64(48)), "keys": packed_keys(keys[start:end]), "times": packed(times[start:end])}
                         for start, end in zip(edges, edges[1:], strict=False)]
                ends = np.full(own.num_rows + 1, len(found), np.int32)
                ends[0] = 0
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.full(own.num_rows, own.column(key)[0].as_py())),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(found, kind))], names=schema.names)

    at, key, flag = (texts.columns.index(name) for name in ("text", row, learn))
    kind = pa.struct([("bucket", pa.int32()), ("keys", pa.binary()), ("times", pa.binary())])
    asked = T.StructType().add("bucket", "integer").add("keys", "binary").add("times", "binary")
    schema = T.StructType([*texts.schema, T.StructField(part, T.LongType()), T.StructField(part + "_windows", T.ArrayType(asked))])
    return texts.mapInArrow(cut, schema)


def by_bucket(windows_: DataFrame, *order: str) -> DataFrame:
    """Rows with all of one bucket in one task and next to each other."""
    size = int(windows_.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return windows_.repartition(size, "bucket").sortWithinPartitions("bucket", *order)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def merged(windows_: DataFrame) -> DataFrame:
    """One row for each bucket, with its different windows and their times in all parts: bucket, keys, times."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(rows_of(batches), lambda row: row[0]):
            keys, times = summed_all((unpacked_keys(keys), unpacked(times).astype(np.int64)) for _, keys, times in rows)
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([packed_keys(keys)]), pa.array([packed(times)])],
                                             names=["bucket", "keys", "times"])

    return by_bucket(windows_.select("bucket", "keys", "times")).mapInArrow(joined, "bucket int, keys binary, times binary")


def with_counts(window: np.ndarray, times: np.ndarray, short: list[ContextCounts]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the windows of a whole bucket: places of some of them, and how often their contexts led to their last byte's bits."""
    every = [*short, *(ContextCounts(window, times, order) for order in range(SHARED + 1, ORDERS + 1))]
    mixed = np.argsort(_spread(window, 32), kind="stable")  # learning needs neighbours that differ
    for start in range(0, len(window), CHUNK):
        own = mixed[start : start + CHUNK]
        yield own, np.stack([order.after(window[own]) for order in every])


def short_contexts(buckets: DataFrame) -> list[ContextCounts]:
    """The counts of the contexts of one byte up to ``SHARED``, from what ``merged`` returns."""

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times in rows_of(batches):
            window, times = summed(windows_of(unpacked_keys(keys)) & np.uint64((1 << 8 * (SHARED + 1)) - 1), unpacked(times).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(window.astype(np.int64)), pa.array(times)], names=["window", "times"])

    found = (buckets.select("keys", "times").mapInArrow(shortened, "window long, times long").filter("times > 0")
             .groupBy("window").agg(F.sum("times")).toArrow())
    window, times = found[0].to_numpy().astype(np.uint64), found[1].to_numpy()
    return [ContextCounts(window, times, order) for order in range(1, SHARED + 1)]


def train(buckets: DataFrame, short: list[ContextCounts]) -> MixingModel:
    """Learn mixing and refinement over all windows that occur in the training texts."""
    model = MixingModel()

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, own = 0, MixingModel()
        for keys, times in rows_of(batches):
            window, times = windows_of(unpacked_keys(keys)), unpacked(times).astype(np.int64)
            for place, known in with_counts(window[times > 0], times[times > 0], short):
                own.learn(window[times > 0][place], times[times > 0][place], known)
                rows += len(place)
        yield pa.RecordBatch.from_arrays([pa.array([float(rows)]), pa.array([own.weights.ravel().tolist()]), pa.array([own.seen.ravel().tolist()])],
                                         names=["rows", "weights", "seen"])

    parts = (buckets.select("keys", "times").mapInArrow(learned, "rows double, weights array<double>, seen array<double>").filter("rows > 0")
             .select("rows", F.posexplode(F.concat(F.transform("weights", lambda w: w * F.col("rows")), "seen")).alias("place", "value"))
             .groupBy("place").agg(F.sum("value"), F.sum("rows")).orderBy("place").toArrow())
    if len(parts):
        total, rows = parts[1].to_numpy(), parts[2].to_numpy()
        model.weights = (total / rows)[: GATES * ORDERS].reshape(GATES, ORDERS)
        model.seen = total[GATES * ORDERS :].reshape(GATES, STEPS + 1, 2)
    return model


def part_costs(buckets: DataFrame, asked: DataFrame, part: str, short: list[ContextCounts], model: MixingModel) -> DataFrame:
    """The log10 probability of each asked window's last byte after the others: ``part``, bucket, costs (4-byte floats, by key).

    ``asked`` has the columns ``part``, bucket and keys.
    """

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=[part, "bucket", "costs"])

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, costs, answers, size = None, None, [], 0
        for bucket, keys, times, asking in rows_of(batches):
            keys = unpacked_keys(keys)
            if asking is None:  # the bucket itself, which comes before those that ask
                window, times, known_keys = windows_of(keys), unpacked(times).astype(np.int64), keys
                costs = np.zeros(len(keys), np.float32)
                for place, known in with_counts(window, times, short):
                    costs[place] = model.costs(window[place], known)
                continue
            answers.append((asking, bucket, costs[np.searchsorted(known_keys, keys)].tobytes()))
            size += len(answers[-1][2])
            if size > ANSWERS:
                yield out(answers)
                answers, size = [], 0
        if answers:
            yield out(answers)

    every = buckets.select("bucket", "keys", "times", F.lit(None).cast("long").alias(part)).union(
        asked.select("bucket", "keys", F.lit(None).cast("binary"), part))
    return by_bucket(every, part).mapInArrow(priced, T.StructType().add(part, "long").add("bucket", "integer").add("costs", "binary"))


def scored(texts: DataFrame, costs: DataFrame, part: str, buckets: int, common: dict[bytes, int]) -> DataFrame:
    """``texts`` (with columns ``text`` and ``part``, which go) plus score, n_bytes, n_tokens, and of the common tokens n_known and logs; the rest in ``rare``.

    ``costs`` is what ``part_costs`` returns for the windows of these parts.
    """
    logs = {word: float(np.log10(times + 1)) for word, times in common.items()}

    def measured(rows: pa.Table, prices: pa.Table) -> pa.Table:
        own = rows.column("text").cast(pa.large_string()).combine_chunks()
        keys, _ = window_counts(own, np.zeros(len(own), bool), buckets)
        values = np.frombuffer(b"".join(prices.sort_by("bucket").column("costs").to_pylist()), np.float32).astype(float)
        score, size, facts = [], [], []
        for window, starts, ends in windows(own):
            cost = values[np.minimum(np.searchsorted(keys, keys_of(window, buckets)), len(keys) - 1)]
            score.append(np.add.reduceat(np.append(cost, 0.0), np.stack([starts, ends], 1).ravel())[::2])
            size.append(ends - starts - 1)
        for text in own:
            words = (text.as_py() or "").encode().lower().split()
            words.append(b"")
            found = [logs.get(word) for word in words]
            rare = [token_key(word) for word, log in zip(words, found, strict=True) if log is None] if None in found else []
            facts.append((len(words), len(words) - len(rare), sum(filter(None, found)), rare))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()))
        new_columns = [pa.array(np.concatenate(score)), pa.array(np.concatenate(size)), *(pa.array(c, k) for c, k in zip(zip(*facts, strict=True), kinds, strict=True))]
        return pa.Table.from_arrays([*rows.drop_columns(["text", part]).columns, *new_columns], names=names)

    more = (("score", T.DoubleType()), ("n_bytes", T.LongType()), ("n_tokens", T.LongType()), ("n_known", T.LongType()),
            ("logs", T.DoubleType()), ("rare", T.ArrayType(T.BinaryType())))
    schema = T.StructType([*texts.drop("text", part).schema, *(T.StructField(*column) for column in more)])
    names = schema.names
    return texts.groupBy(part).cogroup(costs.groupBy(part)).applyInArrow(measured, schema)


def score_texts(texts: DataFrame, learn: Column) -> DataFrame:
    """Score column ``text`` of ``texts`` by those of its rows where ``learn`` is true: the other columns and token counts, base_score and score."""
    row, flag, part = (fresh(texts, name) for name in ("row", "learn", "part"))
    buckets = min(MOST_BUCKETS, 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    marked = texts.withColumns({row: F.monotonically_increasing_id(), flag: F.coalesce(learn, F.lit(False))})
    parts = stored(in_parts(marked, row, flag, part, buckets), "parts")
    asked = parts.select(part, F.explode(part + "_windows").alias("asked")).select(part, "asked.*")
    tokens = stored(token_times(parts.filter(flag)), "tokens")
    total = tokens.agg(F.sum("times").alias("all"), F.count("*").alias("distinct")).first()
    every = stored(merged(asked), "windows")
    short = short_contexts(every)
    costs = part_costs(every, asked, part, short, train(every, short))
    common = dict(zip(*(column.to_pylist() for column in tokens.orderBy(F.desc("times"), "token").limit(COMMON_WORDS).toArrow().columns), strict=True))
    rows = stored(scored(parts.drop(part + "_windows", flag), costs, part, buckets, common), "scores")
    rare = (rows.select(row, F.explode("rare").alias("token")).join(tokens, "token")
            .groupBy(row).agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 1)).alias("more_logs")))
    size = (total["all"] or 0) + total["distinct"] + 1
    more = lambda name: F.coalesce(name, F.lit(0))
    return rows.join(rare, row, "left").select(
        *[name for name in texts.columns if name != "text"], "n_tokens", (F.col("n_known") + more("more")).alias("n_known"),
        F.lit(total["all"] or 0).cast("long").alias("train_tokens"),
        (F.col("logs") + more("more_logs") - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        "score", (F.col("score") * -float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by the word model and by the mixing model; a seventh of the ids is held out."""
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce(key_remainder("doc_id", 7) == 2, F.lit(False)).alias("held_out"), "text")
    return score_texts(documents, ~F.col("held_out"))
