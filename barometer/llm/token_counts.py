"""Token counts of whole texts, without encoding any text as a whole.

A text is a bag of words: runs of letters or other signs, each with the blank before it, and the white space left over.
No token crosses their borders, so a text has as many tokens as its words have together.
Each different word of the corpus is given to the tokenizer once, and the words' token counts are joined to how often each
document holds them. Special strings in a text are words of their own.

Documents are read in groups of a few megabytes. A group names each of its words once, so a word that every
document holds crosses the network once for each group and not for each document.

Defined results: a null or empty text has no tokens. Repeated rows are counted each. Other columns are left out.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barometer.llm.columns import stored, table

#: White space as Unicode defines it; Python's own class adds four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters end at these signs in every tokenizer that splits words from punctuation.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
WORDS = re.compile(f" ?[{LETTERS}]+(?![^{SPACE}{SIGNS}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Bytes of text after which a group of documents ends.
GROUP = 1 << 23
#: Words, counted once for each group, that one task should look up.
WORDS_IN_PART = 1_000_000

GROUPS = "words array<string>, doc_id array<long>, n_bytes array<long>, held array<int>, frequencies binary"


def words_of(text: str, special: re.Pattern | None) -> Counter[str]:
    """How often a text holds each word."""
    if special is None:
        return Counter(WORDS.findall(text))
    parts = special.split(text)  # every second part is a special string
    return Counter(chain(parts[1::2], *map(WORDS.findall, parts[::2])))


class WordGroup:
    """Word frequencies of some documents, for which each word stands once."""

    def __init__(self):
        self.places = defaultdict(count().__next__)
        self.ids: list[int | None] = []
        self.lengths, self.held, self.word, self.times = array("q"), array("i"), array("i"), array("i")
        self.size = 0

    def add(self, key: int | None, n_bytes: int, words: Counter[str]) -> None:
        self.ids.append(key)
        self.lengths.append(n_bytes)
        self.held.append(len(words))
        found = sorted((self.places[word], times) for word, times in words.items())
        self.word.extend(place for place, _ in found)
        self.times.extend(times for _, times in found)
        self.size += n_bytes

    def row(self) -> pa.RecordBatch:
        columns = [pa.array(list(self.places), pa.string()), pa.array(self.ids, pa.int64()),
                   pa.array(np.frombuffer(self.lengths, np.int64)), pa.array(np.frombuffer(self.held, np.int32))]
        # Places rise within a document.
        pairs = pa.array([packed(np.frombuffer(self.word, np.int32), np.frombuffer(self.times, np.int32))])
        return pa.RecordBatch.from_arrays([*(pa.ListArray.from_arrays([0, len(values)], values) for values in columns), pairs],
                                          names=["words", "doc_id", "n_bytes", "held", "frequencies"])


def packed(*numbers: np.ndarray) -> bytes:
    """Arrays of one length as compressed 32-bit numbers; the first one by its steps, which are small if it rises."""
    first, *rest = numbers
    return pa.compress(np.concatenate([np.diff(first, prepend=0), *rest]).astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def unpacked(held: bytes, arrays: int, length: int) -> list[np.ndarray]:
    """The arrays that ``packed`` was given."""
    if not length:
        return [np.zeros(0, np.int64)] * arrays
    steps, *rest = np.frombuffer(pa.decompress(held, 4 * arrays * length, "zstd"), np.int32).reshape(arrays, -1)
    return [np.cumsum(steps), *rest]


def word_frequencies(documents: DataFrame, special: list[str]) -> DataFrame:
    """One row for each group of documents.

    ``words`` are the group's different words. Document i holds ``held[i]`` of them; which, and how often, is told by
    ``frequencies``, one document after the other.
    """
    longest_first = sorted(special, key=len, reverse=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        group = WordGroup()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                group.add(key, len(text.as_buffer()) if text.is_valid else 0, words_of(text.as_py() or "", strings))
                if group.size >= GROUP:
                    yield group.row()
                    group = WordGroup()
        if group.ids:
            yield group.row()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, GROUPS)


def tokens_of_words(groups: DataFrame, definition: str) -> DataFrame:
    """Token counts of each group's words, in parts: ``length`` places of words and their tokens, packed in ``answer``.

    Words are dealt into parts by a hash, alike in all groups. Equal words so meet in one task, which gives
    each to the tokenizer once.
    """
    total = groups.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = min(total // WORDS_IN_PART + 1, 4096)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.fromiter((zlib.crc32(word.encode()) % parts for word in words), np.int32, len(words))
                for number in np.unique(part):
                    places = np.flatnonzero(part == number)
                    some = [words[place] for place in places]
                    text = "".join(some).encode()
                    yield pa.RecordBatch.from_pylist([{
                        "part": number, "group": group, "length": len(some), "size": len(text),
                        "places": packed(places, np.fromiter(map(len, some), np.int32, len(some))),
                        "text": pa.compress(text, codec="zstd", asbytes=True)}], schema=dealt)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = plain_tokenizer(definition)
        known, current = {}, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current:
                    known, current = {}, row["part"]
                places, lengths = unpacked(row["places"], 2, row["length"])
                text, tokens, start = pa.decompress(row["text"], row["size"], "zstd", asbytes=True).decode(), array("i"), 0
                for end in np.cumsum(lengths).tolist():
                    word = text[start:end]
                    if word not in known:
                        known[word] = len(tokenizer.encode(word, add_special_tokens=False))
                    tokens.append(known[word])
                    start = end
                answer = packed(places, np.frombuffer(tokens, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([row["group"]]), pa.array([row["length"]], pa.int32()), pa.array([answer])],
                                                 names=["group", "length", "answer"])

    dealt = pa.schema([("part", pa.int32()), ("group", pa.int64()), ("length", pa.int32()), ("size", pa.int32()),
                       ("places", pa.binary()), ("text", pa.binary())])
    return (groups.select("group", "words").mapInArrow(deal, "part int, group long, length int, size int, places binary, text binary")
            .repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(count_pieces, "group long, length int, answer binary"))


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON file's text, neither truncating nor padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the groups, which come with the answers for their words."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, lengths, held = (batch.column(name)[row].values for name in ("doc_id", "n_bytes", "held"))
            answers = batch.column("answers")[row].as_py() or []
            held = held.to_numpy()
            tokens = np.zeros(sum(answer["length"] for answer in answers), np.int64)
            for answer in answers:
                places, counts = unpacked(answer["answer"], 2, answer["length"])
                tokens[places] = counts
            word, times = unpacked(batch.column("frequencies")[row].as_py(), 2, int(held.sum()))
            total = np.append(0, np.cumsum(tokens[word] * times))
            ends = np.cumsum(held)
            yield pa.RecordBatch.from_arrays([ids, lengths, pa.array(total[ends] - total[ends - held])],
                                             names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``documents`` (doc_id, text).

    ``tokenizer`` is the path of a JSON file of the library ``tokenizers``, for a vocabulary whose tokens hold white
    space at their start only and no letters beside other signs.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    special = [token.content for token in Tokenizer.from_str(definition).get_added_tokens_decoder().values()]
    groups = stored(word_frequencies(documents, special).withColumn("group", F.monotonically_increasing_id()), "word-frequencies")
    answers = (tokens_of_words(groups, definition).groupBy("group")
               .agg(F.collect_list(F.struct("length", "answer")).alias("answers")))  # one for each part
    return (groups.drop("words").join(answers, "group", "left")
            .mapInArrow(sums, "doc_id long, n_bytes long, n_tokens long"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 1024 tokens."""
    counted = count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
