"""Decoding of message payloads.

Two parsers are used on purpose:

* the *strict* parser (Spark's VARIANT, ``try_parse_json``) accepts only
  standard JSON: no single quotes, no bare ``NaN``, nothing truncated.  The
  live path accepts a message only if it parses this way, and reads field
  types exactly from the variant;
* the *lenient* parser (``from_json`` with a fixed schema) also accepts
  single-quoted strings and ``NaN``, the way the archive job decodes.

Both run inside Spark as built-in expressions; no Python UDF is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barometer.schemas import READING

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A text measure holding a decimal number, such as "25.5" or "-3".
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# White space JSON allows around a document.
JSON_BLANKS = " \t\n\r"


def decode_text(value: Column) -> Column:
    """UTF-8 text of a binary value; null for null or invalid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Payload fields read by the live path, typed exactly as JSON values.
PAYLOAD_FIELDS = ("CityName", "Temperature", "Humidity", "CreationTime", "CreationDate")
# Standard JSON only: no single-quoted strings, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def strict_payload(text: Column, fields: Sequence[str] = PAYLOAD_FIELDS) -> Column:
    """``fields`` of a standard JSON object as variants, for ``payload_field`` and ``payload_is_object``.

    The parser stops at the end of a document, whatever follows it.  The text
    is therefore parsed as the first of two array elements: the second, a
    marker, is only reached when the text holds one document and no more.
    The marker is a hash of the text, so no text can bring its own.
    One streaming pass per text; only ``fields`` are materialised.
    """
    schema = ", ".join(f"{name}: VARIANT" for name in [*fields, "_end"])
    return F.from_json(_marked(text), f"ARRAY<STRUCT<{schema}>>", STRICT_JSON)


def _mark(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _marked(text: Column) -> Column:
    """A JSON array of the text and an object that holds its mark."""
    return F.concat(F.lit("["), text, F.lit(',{"_end":"'), _mark(text), F.lit('"}]'))


def _ends_marked(elements: Column, text: Column, mark: Column) -> Column:
    """True when a parsed ``_marked`` text has two elements, the second with the text's own ``mark``."""
    return (F.size(elements) == 2) & (mark == _mark(text))


def payload_field(payload: Column, name: str, element: int = 0) -> Column:
    """A field of a ``strict_payload`` as a variant; null when absent."""
    return F.get(payload, F.lit(element))[name]


def payload_is_object(text: Column, payload: Column) -> Column:
    """True when ``text`` is one standard JSON object and no more, and ``payload`` its fields; never null."""
    whole = _ends_marked(payload, text, F.try_variant_get(payload_field(payload, "_end", 1), "$", "string"))
    return F.coalesce(opens_object(text) & whole, F.lit(False))


def is_other_json(text: Column) -> Column:
    """True when ``text`` is one standard JSON document and no more, but not an object; never null."""
    pair = F.try_parse_json(_marked(text))
    whole = ((F.try_variant_get(pair, "$[1]._end", "string") == _mark(text))
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.coalesce(~opens_object(text) & whole, F.lit(False))


def opens_object(text: Column) -> Column:
    """True when the text's first non-blank character is '{'."""
    return F.ltrim(text, F.lit(JSON_BLANKS)).startswith("{")


def kind_of(value: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(value)


def json_kind(doc: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, VOID (null), STRING, BIGINT, ..."""
    return F.regexp_extract(kind_of(doc), r"^([A-Z]+)", 1)


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def field_type(doc: Column, name: str) -> Column:
    """JSON type of a field (a dotted path); null when absent, VOID for JSON null."""
    return F.regexp_extract(kind_of(F.try_variant_get(doc, f"$.{name}", "variant")), r"^([A-Z]+)", 1)


def field_string(doc: Column, name: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    return as_string(F.try_variant_get(doc, f"$.{name}", "variant"))


def field_number(doc: Column, name: str) -> Column:
    """A field's value as double when it is a JSON number, else null."""
    return as_number(F.try_variant_get(doc, f"$.{name}", "variant"))


def as_string(value: Column, kind: Column | None = None) -> Column:
    """A variant's value when it is a JSON string, else null."""
    kind = kind_of(value) if kind is None else kind
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """A variant's value as text: a string as it is, a number or boolean as written; null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def as_number(value: Column, kind: Column | None = None) -> Column:
    """A variant's value as double when it is a JSON number, else null."""
    kind = kind_of(value) if kind is None else kind
    return F.when(is_number_kind(kind), F.try_variant_get(value, "$", "double"))


def as_integer(value: Column, kind: Column | None = None) -> Column:
    """A variant's value as int when it is a JSON integer within int range, else null."""
    kind = kind_of(value) if kind is None else kind
    return F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "int"))


def as_measure(value: Column, kind: Column | None = None) -> Column:
    """A measure as double: JSON numbers, and strings holding a decimal number."""
    kind = kind_of(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    return (F.when(is_number_kind(kind), F.try_variant_get(value, "$", "double"))
            .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")))


def archive_reading(text: Column, payload: Column) -> Column:
    """The typed reading the archive job writes for one message.

    ``text`` is the decoded value, ``payload`` its ``strict_payload``.
    Standard JSON objects are typed exactly from the payload's variants;
    texts only the lenient parser accepts (single quotes, bare NaN) go
    through ``from_json``, and must hold nothing after the object.  Names and times are kept as text, numbers too.
    Anything that is not a JSON object gives nulls.
    """
    strict = F.struct(
        as_text(payload_field(payload, "CityName")).alias("CityName"),
        as_number(payload_field(payload, "Temperature")).alias("Temperature"),
        as_integer(payload_field(payload, "Humidity")).alias("Humidity"),
        as_text(payload_field(payload, "CreationTime")).alias("CreationTime"),
    )
    loose, names = F.from_json(text, READING), F.from_json(text, "CityName VARIANT, CreationTime VARIANT")
    lenient = F.struct(as_text(names["CityName"]).alias("CityName"), loose["Temperature"].alias("Temperature"),
                       loose["Humidity"].alias("Humidity"), as_text(names["CreationTime"]).alias("CreationTime"))
    ends = F.from_json(_marked(text), "ARRAY<STRUCT<_end: STRING>>")
    whole = _ends_marked(ends, text, F.get(ends, F.lit(1))["_end"])
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in READING.fields])
    return (F.when(payload_is_object(text, payload), strict)
            .when(opens_object(text) & whole, lenient)
            .otherwise(empty))
