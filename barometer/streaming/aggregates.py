"""Streaming aggregates, upserts, dedupe and quarantine over the topic.

Aggregates keep their state in Spark's state store (checkpointed, so they
survive restarts); each micro-batch's result is published through
``VersionedTables`` so readers always see one whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barometer import presets
from barometer.operators.latest import latest_by
from barometer.operators.messages import (
    ARRIVAL,
    MESSAGE_ID,
    READING_FIELDS,
    decoded,
    keep_accepted,
    value_kind,
    with_fields,
)
from barometer.streaming.versioned import VersionedTables


def accepted_stream(envelopes: DataFrame, fields: list[str], topic: str = presets.TOPIC,
                    dedupe: bool = True) -> DataFrame:
    """Accepted readings of a stream, copies of one message removed with streaming state."""
    if dedupe:
        envelopes = envelopes.dropDuplicates(["partition", "offset"])
    return keep_accepted(with_fields(decoded(envelopes, topic)), ARRIVAL, fields)


def city_counts(envelopes: DataFrame) -> DataFrame:
    """Running count and last arrival of accepted readings per canonical city."""
    r = accepted_stream(envelopes, ["city"])
    return r.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_arrival"))


def hourly_counts(envelopes: DataFrame) -> DataFrame:
    """Count and mean temperature per canonical city and local event hour (late rows included)."""
    r = accepted_stream(envelopes, ["city", "event_ts", "Temperature"]).where(F.col("event_ts").isNotNull())
    hour = F.date_format(F.date_trunc("hour", "event_ts"), "yyyy-MM-dd HH:00:00")
    return r.groupBy("city", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("Temperature").alias("mean_temperature"))


def publish_complete(aggregate: DataFrame, tables: VersionedTables, name: str, checkpoint: str,
                     available_now: bool = False):
    """Run a streaming aggregate in complete mode, publishing each result as a version."""
    w = (aggregate.writeStream.outputMode("complete")
         .foreachBatch(lambda df, batch_id: tables.commit(batch_id, {name: df}))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


UPSERT_FIELDS = ["CityName", "Temperature", "Humidity", "CreationTime", "event_ts"]
UPSERT_ROW = ("CityName string, Temperature double, Humidity double, CreationTime string, event_ts timestamp, "
              "timestamp timestamp, partition int, offset long")
FIRST_ARRIVAL = "value binary, first struct<timestamp: timestamp, partition: int, offset: long>"
QUARANTINED = "partition int, offset long, reason string, value binary"


def upsert_latest_by_event_time(tables: VersionedTables, name: str = "latest"):
    """``foreachBatch`` callback keeping the latest reading per raw name by event time.

    The stored table is merged with the batch by key; ties go to the later
    arrival.  Merging is a max, so replaying a batch changes nothing, and a
    late reading never replaces a newer one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = keep_accepted(with_fields(decoded(batch, presets.TOPIC)), ARRIVAL, UPSERT_FIELDS)
        rows = rows.where(F.col("event_ts").isNotNull())
        prev = tables.last_committed(before=batch_id)
        if prev is not None:
            rows = tables.read(name, UPSERT_ROW, prev).unionByName(rows)
        merged = latest_by(rows, ["CityName"], ["event_ts", *ARRIVAL],
                           ["Temperature", "Humidity", "CreationTime", "event_ts", *ARRIVAL])
        tables.commit(batch_id, {name: merged})

    return merge


def first_arrival_changes(envelopes: DataFrame, topic: str = presets.TOPIC) -> DataFrame:
    """Per distinct value, the earliest arrival seen so far (a streaming aggregate).

    In update mode each batch emits only values whose first arrival changed.
    """
    m = envelopes.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return m.groupBy("value").agg(F.min(F.struct(*[F.col(c) for c in ARRIVAL])).alias("first"))


def append_changes(folder: str):
    """``foreachBatch`` callback appending a batch's changed rows under ``batch=<id>``.

    Rewriting a replayed batch's own folder keeps the change log exact.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def quarantine_writer(folder: str, topic: str = presets.TOPIC):
    """``foreachBatch`` callback splitting messages into typed readings and a quarantine.

    Checks run in order: tombstone, bad_utf8, not_json, not_object, no_city,
    bad_time; a message failing one is quarantined with that reason and its
    value as received.  Each batch writes its own folders, so a replay
    rewrites rather than duplicates.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        d = with_fields(decoded(batch, topic))
        kind = value_kind(F.col("text"), F.col("payload"), F.col("value"))
        bad_time = READING_FIELDS["event_ts"]().isNull()
        reason = F.when(kind != "reading", kind).when(bad_time, F.lit("bad_time"))
        fields = ["CityName", "Temperature", "Humidity", "CreationTime", "event_ts"]
        # Only the narrow checked projection is cached, not the decoded payloads.
        checked = d.select(*MESSAGE_ID, "value", reason.alias("reason"),
                           *[READING_FIELDS[f]().alias(f) for f in fields]).persist()
        (checked.where(F.col("reason").isNull()).select(*MESSAGE_ID, *fields)
         .write.mode("overwrite").parquet(f"{folder}/readings/batch={batch_id}"))
        (checked.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "reason", "value")
         .write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}"))
        checked.unpersist()

    return write
