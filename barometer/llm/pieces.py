"""SentencePiece encoding with seeded merge dropout, and decoding.

A text is split before each run of spaces, as no piece holds one further in. Within each part, neighbouring pieces are merged from
an agenda, best score first. With dropout, each merge that comes up is skipped at the given rate, and stays skipped unless one of
its sides grows. Whether it is skipped depends on a hash of seed, document, place of the part and step, so one word is cut in
several ways within a corpus, but alike on every machine and in every retry. Decoding gives back the exact text for every seed.

Each different part of many texts is encoded once without skips. Only parts with a skip at their place are merged on their own.

Defined results: a null text is empty and has no pieces. Characters outside the vocabulary become byte pieces, and so does the
white-space mark itself where a text has it. Repeated rows, with equal keys and texts, are encoded alike.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import fresh, table, utf8_buffer

MARK = "▁"
#: Bytes of texts or ids handled at once, but for the last row.
CHUNK = 4 << 20
#: Longest parts, in characters, whose agendas are rows of one matrix; longer parts have a heap each.
WIDTHS = (8, 16, 32, 64)
#: A character outside the vocabulary is this plus its code point.
SPARE = 1 << 20
#: Stands around each part; merges with nothing.
EDGE = (1 << 22) - 1
#: Cost of a pair that does not merge.
NEVER = np.iinfo(np.int32).max


def _mixed(values: np.ndarray) -> np.ndarray:
    """A hash of each unsigned number (the last step of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@dataclass
class Pieces:
    """A BPE vocabulary, its merges, and the rate and seed by which they are skipped.

    ``pairs`` holds both sides of each merge as one sorted number, ``costs`` the merge's place among all (lowest first) and
    ``made`` the piece that the merge of each place gives.
    """

    letters: np.ndarray
    pairs: np.ndarray
    costs: np.ndarray
    made: np.ndarray
    bytes_: np.ndarray
    texts: pa.LargeStringArray
    dropout: float = 0.0
    seed: int = 0

    @cached_property
    def places(self) -> dict[int, int]:
        """Cost of each pair."""
        return dict(zip(self.pairs.tolist(), self.costs.tolist(), strict=True))

    def cost(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place on the agenda of each pair of neighbours."""
        pairs = left << 22 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.costs[at], NEVER)

    def skips(self, keys: np.ndarray, steps: int | np.ndarray) -> np.ndarray:
        """Whether the merge that comes up at a step is skipped, for parts with these keys."""
        drawn = _mixed(keys + np.asarray(steps, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return drawn >> np.uint64(11) < self.dropout * 2.0**53

    def part_keys(self, documents: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What the skips of a part depend on: the seed, its document's number and its place there."""
        seed = _mixed(np.array([self.seed % 2**64], np.uint64))
        return _mixed(_mixed(documents.astype(np.uint64) ^ seed) + places.astype(np.uint64))

    def with_skips(self, keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Places of the parts that may have a skip before all their letters are merged; long parts always may."""
        found = letters > WIDTHS[-1]
        left = np.flatnonzero(~found)
        for step in range(WIDTHS[-1] - 1):
            left = left[letters[left] > step + 1]
            skipped = self.skips(keys[left], step)
            found[left[skipped]] = True
            left = left[~skipped]
        return np.flatnonzero(found)

    def merge_short(self, parts: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
        """Merge each row of a matrix, ``EDGE`` at both ends, from its own agenda; -1 where a piece went into the one before.

        ``keys`` decide which merges are skipped; without them none is.
        """
        rows, width = parts.shape
        pieces = parts.ravel()
        after, before = np.arange(1, len(pieces) + 1), np.arange(-1, len(pieces) - 1)
        agenda = np.append(self.cost(pieces[:-1], pieces[1:]), NEVER)
        live = np.arange(rows)
        for step in count():
            at = agenda.reshape(rows, width)[live].argmin(1) + live * width
            going = agenda[at] < NEVER
            live, at = live[going], at[going]
            if not len(at):
                break
            if keys is not None:
                skipped = self.skips(keys[live], step)
                agenda[at[skipped]] = NEVER
                at = at[~skipped]
            other = after[at]
            pieces[at], pieces[other] = self.made[agenda[at]], -1
            agenda[other] = NEVER
            following, previous = after[other], before[at]
            after[at], before[following] = following, at
            agenda[at] = self.cost(pieces[at], pieces[following])
            agenda[previous] = self.cost(pieces[previous], pieces[at])
        return pieces.reshape(rows, width)

    def merge_long(self, part: np.ndarray, key: np.ndarray | None = None) -> np.ndarray:
        """Merge one part with a heap as agenda, so that time hardly grows faster than the part.

        ``key``, an array of one, decides which merges are skipped; without it none is.
        """
        costs = self.places
        # Each merge brings up two more candidates at most.
        skipped = iter(self.skips(key, np.arange(3 * len(part))).tolist()) if key is not None else repeat(False)
        pieces = [EDGE, *part.tolist(), EDGE]
        after, before = [*range(1, len(pieces)), 0], [*range(-1, len(pieces) - 1)]
        agenda = [(costs[pair], at) for at in range(len(part)) if (pair := pieces[at] << 22 | pieces[at + 1]) in costs]
        heapq.heapify(agenda)
        while agenda:
            cost, at = heapq.heappop(agenda)
            other = after[at]
            if pieces[at] < 0 or costs.get(pieces[at] << 22 | pieces[other]) != cost or next(skipped):
                continue
            pieces[at], pieces[other] = int(self.made[cost]), -1
            after[at] = after[other]
            before[after[at]] = at
            for one, two in ((before[at], at), (at, after[at])):
                if (found := costs.get(pieces[one] << 22 | pieces[two])) is not None:
                    heapq.heappush(agenda, (found, one))
        return np.array(pieces[1:-1])

    def encode_parts(self, parts: pa.LargeStringArray, keys: np.ndarray | None = None) -> pa.ListArray:
        """Ids of each part; with ``keys``, some merges are skipped."""
        sizes = pc.utf8_length(parts).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        pieces = self.letters[np.frombuffer(utf8_buffer(parts)[0].tobytes().decode().encode("utf-32-le"), np.uint32)]
        for low, width in zip((0, *WIDTHS), WIDTHS, strict=False):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            filled = np.arange(width) < sizes[rows, None]
            places = (ends[rows, None] + np.arange(width))[filled]
            matrix = np.full((len(rows), width + 2), EDGE)
            matrix[:, 1:-1][filled] = pieces[places]
            if len(rows):
                pieces[places] = self.merge_short(matrix, None if keys is None else keys[rows])[:, 1:-1][filled]
        for row in np.flatnonzero(sizes > WIDTHS[-1]):
            pieces[ends[row] : ends[row + 1]] = self.merge_long(pieces[ends[row] : ends[row + 1]], None if keys is None else keys[row : row + 1])
        # Characters outside the vocabulary become their bytes.
        spare = pieces >= SPARE
        letters = [chr(piece - SPARE).encode() for piece in pieces[spare].tolist()]
        counts = (pieces >= 0).astype(np.int64)
        counts[spare] = list(map(len, letters))
        ids = np.repeat(pieces, counts)
        ids[ids >= SPARE] = self.bytes_[np.frombuffer(b"".join(letters), np.uint8)]
        bounds = np.append(0, np.cumsum(counts))[ends]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array, documents: np.ndarray | None = None) -> pa.ListArray:
        """Ids of each text; null is empty. ``documents`` are numbers that tell the texts' skips apart."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        led = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        data, bounds = utf8_buffer(led)
        spaces = data == ord(" ")
        starts = spaces.copy()
        starts[1:] &= ~spaces[:-1]
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        cuts = np.append(np.flatnonzero(starts), len(data))
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        different, which = parts.dictionary, parts.indices.to_numpy()
        if self.dropout:
            letters = pc.utf8_length(different).to_numpy()
            text = np.searchsorted(bounds, cuts[:-1], "right") - 1
            documents = np.zeros(len(texts), np.int64) if documents is None else documents
            keys = self.part_keys(documents[text], cuts[:-1] - bounds[text])
            own = self.with_skips(keys, letters[which])
            cut = self.encode_parts(different.take(which[own]), keys[own])
            table = pa.concat_arrays([self.encode_parts(pc.if_else(letters > WIDTHS[-1], none, different)), cut])
            which = which.copy()
            which[own] = len(different) + np.arange(len(own))
        else:
            table = self.encode_parts(different)
        counts = pc.list_value_length(table).to_numpy()[which]
        before = np.append(0, np.cumsum(counts))[np.searchsorted(cuts, bounds)]
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), table.take(pa.array(which)).flatten())

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; null is empty.

        The pieces' bytes, taken one after another, are already the texts, each after one space.
        """
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        data, ends = utf8_buffer(self.texts.take(ids.flatten()))
        starts = ends[bounds]
        filled = np.diff(starts) > 0
        kept = np.ones(len(data), bool)
        kept[starts[:-1][filled]] = False
        starts -= np.append(0, np.cumsum(filled))
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(starts), pa.py_buffer(data[kept])).cast(pa.string())


def load(model: bytes, dropout: float = 0.0, seed: int = 0) -> Pieces:
    """The vocabulary of a serialized BPE model with byte pieces."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores, numbers, bytes_, texts = {}, {}, np.zeros(256, np.int64), []
    letters = np.arange(SPARE, SPARE + 0x110000)
    for number in range(vocabulary.get_piece_size()):
        piece = vocabulary.id_to_piece(number)
        if vocabulary.is_byte(number):
            bytes_[int(piece[1:-1], 16)] = number
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif vocabulary.is_control(number) or vocabulary.is_unknown(number) or vocabulary.is_unused(number):
            texts.append(b"")
        else:
            scores[piece], numbers[piece] = vocabulary.get_score(number), number
            texts.append(piece.replace(MARK, " ").encode())
            if len(piece) == 1:
                letters[ord(piece)] = number
    # Texts have spaces where pieces have marks; a text's own mark is no piece.
    letters[ord(" ")], letters[ord(MARK)] = letters[ord(MARK)], SPARE + ord(MARK)
    order = sorted(scores, key=scores.__getitem__, reverse=True)
    merges = {EDGE << 22 | EDGE: NEVER}
    for place, piece in enumerate(order):
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in numbers and right in numbers:
                merges[numbers[left] << 22 | numbers[right]] = place
    pairs = np.array(sorted(merges))
    return Pieces(letters, pairs, np.array([merges[pair] for pair in pairs.tolist()]), np.array([numbers[piece] for piece in order]),
                  bytes_, pa.array(texts, pa.large_binary()).view(pa.large_string()), dropout, seed)


def _short(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold little more than ``CHUNK`` bytes in column ``at``."""
    for batch in batches:
        column = batch.column(at)
        sizes = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
        chunk = np.cumsum(pc.fill_null(sizes, 0).to_numpy().astype(np.int64)) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:], strict=False) if end > start)


def encoded(texts: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, text: str = "text", into: str = "pieces",
            key: str | None = None) -> DataFrame:
    """``texts`` with column ``text`` replaced by its ids, as ``into``. ``model`` is the path of a model file.

    Equal texts are cut alike, unless a column ``key`` tells them apart.
    """
    with open(model, "rb") as file:
        content = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(content, dropout, seed)
        for batch in _short(batches, at):
            *columns, numbers = batch.columns
            columns[at] = pieces.encode_all(columns[at], numbers.to_numpy())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    at = texts.columns.index(text)
    names = [into if name == text else name for name in texts.columns]
    numbered = texts.withColumn(fresh(texts, "number"), F.xxhash64(*([key] if key else []), text))
    return numbered.mapInArrow(cut, T.StructType([T.StructField(into, T.ArrayType(T.IntegerType())) if field_.name == text else field_ for field_ in texts.schema]))


def decoded(encoded_texts: DataFrame, model: str, ids: str = "pieces", into: str = "text") -> DataFrame:
    """All columns plus the text that column ``ids`` stands for, as ``into``; a new name."""
    with open(model, "rb") as file:
        content = file.read()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(content)
        for batch in _short(batches, at):
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces.decode_all(batch.column(at))], names=[*batch.schema.names, into])

    at = encoded_texts.columns.index(ids)
    return encoded_texts.mapInArrow(joined, T.StructType([*encoded_texts.schema, T.StructField(into, T.StringType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with a tenth of the merge kinds dropped, and digests of the text before and after decoding."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = table(spark, folder, "documents").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), "text")
    return decoded(encoded(documents, model, key="doc_id"), model).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "text_sha256", F.sha2("text", 256).alias("decoded_sha256"))
