"""From message envelopes to readings.

A message is *accepted* by the live path when it belongs to the readings
topic, its value is UTF-8 text holding a standard JSON object, and that
object has a non-empty string ``CityName`` (a blank name passes).  Copies of
one message (same partition and offset, delivered twice) count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barometer import presets
from barometer.functions.clock import event_time
from barometer.functions.names import canonical_city
from barometer.functions.payload import (
    PAYLOAD_FIELDS,
    archive_reading,
    as_measure,
    as_string,
    decode_text,
    is_other_json,
    kind_of,
    payload_field,
    payload_is_object,
    strict_payload,
)

MESSAGE_ID = ("partition", "offset")
ARRIVAL = ("timestamp", "partition", "offset")


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _city_name() -> Column:
    return as_string(_v("CityName"), _k("CityName"))


def _time_text() -> Column:
    return as_string(_v("CreationTime"), _k("CreationTime"))


def _live_time() -> Column:
    return F.coalesce(_time_text(), F.lit(""))


def _live_date() -> Column:
    supplied = as_string(_v("CreationDate"), _k("CreationDate"))
    return F.when(supplied != "", supplied).otherwise(F.substring(_live_time(), 1, 10))


# Reading fields derivable from an accepted message, over the staged field
# columns of ``with_fields``.
READING_FIELDS: dict[str, Callable[[], Column]] = {
    "CityName": _city_name,
    "city": lambda: canonical_city(_city_name()),
    "Temperature": lambda: as_measure(_v("Temperature"), _k("Temperature")),
    "Humidity": lambda: as_measure(_v("Humidity"), _k("Humidity")),
    "CreationTime": _live_time,
    "CreationDate": _live_date,
    "event_text": _time_text,
    "event_ts": lambda: event_time(_time_text()),
    "time_type": lambda: _k("CreationTime"),
}


def decoded(messages: DataFrame, topic: str | None = presets.TOPIC) -> DataFrame:
    """Messages of ``topic`` (all topics when None) with ``text`` and its strict ``payload``."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    text = decode_text(F.col("value"))
    return messages.select("*", text.alias("text")).withColumn("payload", strict_payload(F.col("text")))


def with_fields(docs: DataFrame) -> DataFrame:
    """Add each payload field's variant and JSON type once, for the field builders.

    Fields are looked up once per message and typed once per field; the
    builders in ``READING_FIELDS`` then read these staged columns.
    """
    payload = F.col("payload")
    staged = docs.select("*", *[payload_field(payload, n).alias(f"_v_{n}") for n in PAYLOAD_FIELDS])
    return staged.select("*", *[kind_of(_v(n)).alias(f"_k_{n}") for n in PAYLOAD_FIELDS])


def accepted_flag() -> Column:
    """The live path's acceptance test over staged columns: a JSON object with a
    non-empty string CityName."""
    return payload_is_object(F.col("text"), F.col("payload")) & (_city_name() != "")


def is_accepted(text: Column, payload: Column) -> Column:
    """The acceptance test on a decoded text and its strict payload."""
    return payload_is_object(text, payload) & (as_string(payload_field(payload, "CityName")) != "")


def keep_accepted(staged: DataFrame, keep: Iterable[str], fields: Iterable[str]) -> DataFrame:
    """Accepted messages only, projected to ``keep`` columns and reading ``fields``.

    Fields are computed in one projection (where common subexpressions are
    shared) and rows are then kept by a generator over a zero- or
    one-element array rather than a filter: a filter would be pushed below
    the projection with the JSON parse copied into it.
    """
    keep, fields = list(keep), list(fields)
    computed = staged.select(*keep, accepted_flag().alias("_ok"),
                             *[READING_FIELDS[f]().alias(f) for f in fields])
    row = F.struct(*[F.col(c) for c in [*keep, *fields]])
    picked = computed.select(F.explode(F.when(F.col("_ok"), F.array(row))).alias("_r"))
    return picked.select("_r.*")


def accepted_readings(
    messages: DataFrame,
    fields: Iterable[str],
    *,
    topic: str = presets.TOPIC,
    dedupe: bool = True,
    keep: Iterable[str] = ARRIVAL,
) -> DataFrame:
    """Accepted messages projected to ``keep`` envelope columns and reading ``fields``.

    Copies of a message are identical rows, so removing them is a
    ``distinct()`` of the narrow projection: a hash aggregate with partial
    aggregation before the shuffle.  Pass ``dedupe=False`` where copies
    cannot change the answer (max, min, latest, distinct), which saves a
    full shuffle of the topic.
    """
    keep = list(dict.fromkeys([*keep, *MESSAGE_ID]))
    docs = decoded(messages.select(*dict.fromkeys([*keep, "topic", "value"])), topic)
    out = keep_accepted(with_fields(docs), keep, fields)
    return out.distinct() if dedupe else out


def unique_messages(messages: DataFrame, topic: str | None = presets.TOPIC) -> DataFrame:
    """One envelope per (topic, partition, offset).

    Copies of a message are identical rows, so this is a ``distinct()`` of
    whatever columns the caller kept: a hash aggregate, partial before the
    shuffle.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    return messages.distinct()


def value_kind(text: Column, payload: Column, value: Column) -> Column:
    """What a message value holds, in the order decode failures are checked.

    tombstone, bad_utf8, not_json, not_object, no_city, else reading.  The
    extra document parse only runs for values that are not objects.
    """
    return (F.when(value.isNull(), F.lit("tombstone"))
            .when(text.isNull(), F.lit("bad_utf8"))
            .when(payload_is_object(text, payload),
                  F.when(F.coalesce(as_string(payload_field(payload, "CityName")), F.lit("")) == "", F.lit("no_city"))
                  .otherwise(F.lit("reading")))
            .when(is_other_json(text), F.lit("not_object"))
            .otherwise(F.lit("not_json")))


def archive_rows(messages: DataFrame) -> DataFrame:
    """The typed archive row of every message, keyed by partition and offset.

    Values are parsed leniently (single quotes and NaN accepted); anything
    that is not a JSON object gives nulls.  CreationDate is CreationTime
    parsed exactly as a UTC wall clock.
    """
    text = decode_text(F.col("value"))
    docs = messages.select(*MESSAGE_ID, text.alias("text")).withColumn("payload", strict_payload(F.col("text")))
    typed = docs.select(*MESSAGE_ID, archive_reading(F.col("text"), F.col("payload")).alias("r"))
    return typed.select(
        *MESSAGE_ID, "r.CityName", "r.Temperature", "r.Humidity", "r.CreationTime",
        event_time(F.col("r.CreationTime")).alias("CreationDate"),
    )
