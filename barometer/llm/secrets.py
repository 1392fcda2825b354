"""Secrets in source and configuration text, found by what they are assigned to.

Two readings are joined. Fixed patterns find well-known shapes: a value after a word such as
``password``, access key ids and long runs of hex digits. A small lexer then reads assignments
(``name = "text"``, ``name: text``, ``"name": "text"``, ``call(name="a" + other)``, ``name = ["a", "b"]``,
``<name>text</name>``, indented text after ``name: |``) as pairs of a name and its
literals or other names. Names carry their sensitivity back to the constants they are set
from, so in ``k = "..."; client.password = k`` the first literal is found. A literal counts when the
sensitivity of its name times the strength of the literal reaches a threshold.

Defined results: null and empty texts hold no secret. Positions are code points, ends exclusive. Overlapping
spans of different kinds are all reported; when masked, they are merged first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer.llm.columns import table

Span = tuple[int, int, str]
Place = tuple[int, int]  # in a text, and how many brackets are open there

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "apikey": 1.0, "auth": 0.6, "credential": 1.0, "credentials": 1.0, "key": 0.5, "passphrase": 1.0,
    "passwd": 1.0, "password": 1.0, "private": 0.5, "pwd": 1.0, "secret": 1.0, "signature": 0.5, "token": 0.9,
}

OPERATOR = re.compile(r"=>|:=|[=!<>:]=+|::|:(?=//)|[=:]")
NOT_ASSIGNED = ("==", "===", "!=", "!==", "<=", ">=", "::", ":")
NAME_BACKWARDS = re.compile(r"""[ \t]*+\]?+["']?+([\w$.-]*+)""")
NAME_START, NAMED = re.compile(r"[A-Za-z_$]"), re.compile(r"[\w$.-]++\Z")
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?+>\s*+(?=[^<\s])")
BLOCK = re.compile(r"[ \t]*+[|>][-+0-9]*+[ \t]*+\n([ \t]++)")  # text in the more indented lines that follow
OPEN, CLOSE = re.compile(r"[ \t]*+(?:[\[(]\s*+)*+"), re.compile(r"\s*+[\])]")
#: What may stand in a literal, by the quote that opens it; without one, up to a space or a sign.
INSIDE = {'"': re.compile(r"""(?:[^"\\\n]|\\.)*+"""), "'": re.compile(r"""(?:[^'\\\n]|\\.)*+"""),
          "`": re.compile(r"""(?:[^`\\]|\\[\s\S])*+"""), "": re.compile(r"""[^\s"'`,;(){}\[\]<>+&]*+""")}
JOIN = re.compile(r"[ \t]*(?:\+|\.\.|&|(?=[\"']))")
LISTED = re.compile(r"\s*+(?:\+|\.\.|&|,\s*+|(?=[\"']))\s*+")  # within brackets
REFERENCE = re.compile(r"[A-Za-z_$][\w$]*+(?:\.[A-Za-z_$][\w$]*+)*+\Z")
LETTERS = re.compile(r"[^\W\d_]{2,}")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def sensitivity(name: str) -> float:
    """How likely a name holds a secret, from 0 to 1."""
    parts = [part.lower() for part in PARTS.findall(name)]
    parts += [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return 1 - math.prod(1 - SENSITIVE.get(part, SENSITIVE.get(part.removesuffix("s"), 0)) for part in parts)


def is_word(part: str) -> bool:
    """Whether a part of a phrase is made of plain words, with signs around or between them."""
    return all(word[1:].islower() or word.isupper() or word.lower() == word.upper() for word in LETTERS.findall(part)) and not any(map(str.isdigit, part))


def strength(literal: str) -> float:
    """How much a literal looks like key material: its bits of character entropy, full at 28; 0 for plain phrases.

    With white space in it, a literal is as strong as the strongest part between that.
    """
    if len(literal) < 8 or literal[0] in "$%<{":
        return 0.0
    parts = literal.split()
    if parts != [literal]:
        return max((strength(part) for part in parts if not is_word(part)), default=0.0)
    if literal.isalpha() and literal.islower():
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / 28)


@dataclass
class Operands:
    """The literals and names that follow assignments in a text, each read once however many assignments lead to it."""

    text: str
    known: dict[Place, tuple[int, int, Place | None] | None] = field(default_factory=dict)
    last: dict[str, tuple[int, int]] = field(default_factory=dict)

    def end(self, quote: str, at: int) -> int:
        """Where the literal ends whose content starts at ``at``; all places inside one literal share its end."""
        start, end = self.last.get(quote, (0, -1))
        if not start <= at <= end:
            start, end = self.last[quote] = at, INSIDE[quote].match(self.text, at).end()
        return end

    def read(self, place: Place) -> tuple[int, int, Place | None] | None:
        """Start and end of the operand at a place, and the place of the one joined to it."""
        if place not in self.known:
            self.known[place] = self._parsed(place)
        return self.known[place]

    def _parsed(self, place: Place) -> tuple[int, int, Place | None] | None:
        at, depth = place
        if block := self._block(at):
            return *block, None
        opened = OPEN.match(self.text, at)
        start, depth = opened.end(), depth + opened[0].count("[") + opened[0].count("(")
        quote = self.text[start : start + 1] if self.text.startswith(('"', "'", "`"), start) else ""
        start += len(quote)
        end = self.end(quote, start)
        if not self.text.startswith(quote, end) or not quote and (start == end or self.text.startswith("(", end)):
            return None  # not closed, nothing there, or the name of a function that is called
        after = end + len(quote)
        while depth and (closed := CLOSE.match(self.text, after)):
            after, depth = closed.end(), depth - 1
        joined = (LISTED if depth else JOIN).match(self.text, after)
        return start, end, joined and (joined.end(), depth)

    def _block(self, at: int) -> tuple[int, int] | None:
        """Start and end of the indented lines that a sign for a block of text at ``at`` announces."""
        found = BLOCK.match(self.text, at)
        if not found:
            return None
        line = self.text.rfind("\n", 0, at) + 1
        if self.text[line:at].startswith(found[1]):  # not indented more than the name
            return None
        lines = re.compile(rf"[^\n]*+(?:\n++{found[1]}[^\n]*+)*+")
        return found.end(), lines.match(self.text, found.end()).end()


def assignments(text: str) -> Iterator[tuple[str, Place]]:
    """Each assigned name with the place after its sign."""
    backwards = text[::-1]
    for sign in OPERATOR.finditer(text):
        if sign[0] in NOT_ASSIGNED and text.startswith("//", sign.end()) or sign[0] in NOT_ASSIGNED[:-1]:
            continue
        name = NAME_BACKWARDS.match(backwards, len(text) - sign.start())[1][::-1]
        if start := NAME_START.search(name):
            yield name[start.start() :], (sign.end(), 0)
    for element in ELEMENT.finditer(text):
        yield element[1], (element.end(), 0)


def assigned_secrets(text: str, least: float = 0.5) -> list[Span]:
    """Literals that sensitive names are set to, directly or through other names."""
    places: dict[str, list[Place]] = {}
    for name, place in assignments(text):
        places.setdefault(name, []).append(place)
    score = {name: sensitivity(name) for name in places}
    operands, reached = Operands(text), {}
    for name in sorted(score, key=score.get, reverse=True):  # strongest first, so each name and operand is settled once
        todo, value = [name], score[name]
        while value >= least and todo:
            for place in places[todo.pop()]:
                while place is not None and place not in reached and (operand := operands.read(place)):
                    start, end, after = operand
                    reached[place] = start, end, value
                    if text[start - 1] not in "\"'`" and REFERENCE.match(text, start, end) and score.get(text[start:end], 1.0) < value:
                        score[text[start:end]] = value
                        todo.append(text[start:end])
                    place = after
    return sorted({(start, end, "literal") for start, end, value in reached.values()
                   if not (NAMED.match(text, start, end) and text[start:end] in score) and value * strength_within(text, start, end) >= least})


def strength_within(text: str, start: int, end: int, size: int = 256) -> float:
    """``strength`` of a stretch of text. More letters never weaken a literal, so reading stops where it is full."""
    while (found := strength(text[start : min(end, start + size)])) < 1 and start + size < end:
        size *= 4
    return found


def secrets(text: str | None) -> list[Span]:
    """All spans of secrets in a text: start, end and kind, by start and then kind."""
    text = text or ""
    spans = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "=" in text or ":" in text or "<" in text:
        spans += assigned_secrets(text)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def masked(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at or not parts:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret masked, and ``n_chars`` brought up to date where there is one."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() for value in batch.column(place)]
            texts = [text and masked(text, secrets(text)) for text in texts]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    place = documents.columns.index("text")
    clean = documents.mapInArrow(cleaned, documents.schema)
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast(documents.schema["n_chars"].dataType), "n_chars"))


def with_secrets(texts: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """All rows and columns of ``texts`` plus an array of the spans (start, end, kind) in column ``text``."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in secrets(value.as_py())] for value in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, into])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    place = texts.columns.index(text)
    span = T.StructType().add("start", "long").add("end", "long").add("kind", "string")
    return texts.mapInArrow(scanned, T.StructType([*texts.schema.fields, T.StructField(into, T.ArrayType(span))]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and spans of the pattern kinds, a digest of these, and all spans."""
    documents = with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_pattern = F.filter("secrets", lambda s: s.kind != "literal")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return documents.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                            F.sha2(text(by_pattern), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"),
                            count("literal").alias("n_literal"))
