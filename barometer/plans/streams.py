"""Streaming queries, run over the captured topic until it is drained.

The topic table is read as a file stream (the ``files`` transport), each job
runs with an ``availableNow`` trigger into a fresh folder under the
session's checkpoint directory, and the function returns the job's final
published state.  Against Kafka the same jobs run continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barometer import presets
from barometer.functions.clock import local_text
from barometer.functions.names import canonical_city
from barometer.operators.board import in_watchlist_order, watched
from barometer.operators.latest import latest_by
from barometer.operators.messages import ARRIVAL
from barometer.plans.common import topic
from barometer.session import is_directory, new_work_dir, pin_utc
from barometer.sources.topic import topic_stream
from barometer.streaming import aggregates
from barometer.streaming.archive_job import ArchiveLayout, await_all, read_ledger, start_archive_job
from barometer.streaming.backfill import BackfilledArchive
from barometer.streaming.live_state import LiveState, start_live_state
from barometer.streaming.runner import run_available
from barometer.streaming.versioned import VersionedTables, read_or_empty

WATCHED = [name for name, _ in presets.WATCHLIST]


def _envelopes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
               **kwargs) -> DataFrame:
    """The topic as a file stream: the part files of the directory topic_messages.parquet,
    or else every file of that name under ``folder``.

    ``max_files_per_trigger`` cuts a topic stored as several segment files
    into one micro-batch per segment (or group of segments).
    """
    pin_utc(spark)
    path, glob = folder, "topic_messages.parquet"
    if is_directory(spark, f"{folder}/{glob}"):
        path, glob = f"{folder}/{glob}", "*.parquet"
    return topic_stream(spark, "files", path=path, glob=glob,
                        max_files_per_trigger=max_files_per_trigger, **kwargs)


def archive_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the topic into typed archive rows, appended to a CSV archive and the console."""
    layout = ArchiveLayout(new_work_dir(spark, "archive"))
    await_all(start_archive_job(_envelopes(spark, folder, max_files_per_trigger), layout, available_now=True))
    return read_ledger(spark, layout)


def topic_replay_from_time(spark: SparkSession, folder: str,
                           start: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Re-read the topic from ``start`` onward and rebuild archive rows for that span only."""
    layout = ArchiveLayout(new_work_dir(spark, "replay"))
    stream = _envelopes(spark, folder, starting_time=start)
    await_all(start_archive_job(stream, layout, console=False, available_now=True))
    return read_ledger(spark, layout)


def archive_backfill(spark: SparkSession, folder: str,
                     start: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The archive of a topic that was in use before ``start``: later messages by the live job, earlier ones by a backfill."""
    archive = BackfilledArchive(spark, new_work_dir(spark, "backfilled"))
    border = archive.border(topic(spark, folder), start)
    archive.archive_live(_envelopes(spark, folder), border)
    archive.archive_earlier(_envelopes(spark, folder), border)
    return archive.rows().select("partition", "offset", "loaded_by", *presets.ARCHIVE_COLUMNS)


def _live_state(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> LiveState:
    root = new_work_dir(spark, "live")
    state = LiveState(spark, f"{root}/state")
    q = start_live_state(_envelopes(spark, folder, max_files_per_trigger), state, f"{root}/checkpoint",
                         available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return state


def live_latest_by_key(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per raw city name, the last accepted reading to arrive, kept as streaming state."""
    latest = _live_state(spark, folder, max_files_per_trigger).latest()
    return latest.select("CityName", "Temperature", "Humidity", "CreationTime", "CreationDate",
                         "partition", "offset", F.col("timestamp").alias("received_at"))


def live_recent_rows(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The most recently arrived accepted readings, newest first, maintained per micro-batch."""
    recent = _live_state(spark, folder, max_files_per_trigger).recent()
    return recent.select("CityName", "Temperature", "Humidity", "CreationTime", "CreationDate",
                         F.col("rank").cast("int").alias("rank"), "partition", "offset")


def live_counters(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted messages and the last receive time; rejected messages affect neither."""
    s = _live_state(spark, folder, max_files_per_trigger).status()
    return s.select("messages_seen", "last_received_at",
                    local_text(F.col("last_received_at")).alias("last_received_local"))


def live_error_status(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Undecodable and non-object messages, and the last undecodable one, without stopping."""
    s = _live_state(spark, folder, max_files_per_trigger).status()
    return s.select("undecodable", "non_object",
                    F.col("last_undecodable.partition").alias("last_partition"),
                    F.col("last_undecodable.offset").alias("last_offset"))


def live_snapshot(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One consistent status row of the live state as of the end of the stream."""
    s = _live_state(spark, folder, max_files_per_trigger).status()
    return s.select("messages_seen", "keys_held", "recent_rows",
                    local_text(F.col("last_received_at")).alias("last_event_local"), "rejected")


def live_board(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The board from the stream: newest arrival per watched city, in watchlist order."""
    latest = _live_state(spark, folder, max_files_per_trigger).latest().withColumn("city", canonical_city(F.col("CityName")))
    per_city = latest_by(latest.where(F.col("city").isin(*WATCHED)), ["city"], list(ARRIVAL),
                         ["Temperature", "Humidity", "CreationTime", "CreationDate"])
    b = watched(per_city, spark)
    return in_watchlist_order(b.select("position", F.col("city").alias("CityName"), "CreationDate", "CreationTime",
                                       "Humidity", "Temperature"))


def _complete(spark: SparkSession, aggregate: DataFrame, name: str) -> DataFrame:
    root = new_work_dir(spark, name)
    tables = VersionedTables(spark, f"{root}/state")
    q = aggregates.publish_complete(aggregate, tables, name, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return tables.read(name, aggregate.schema)


def stream_city_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of accepted readings per canonical city, in complete mode."""
    return _complete(spark, aggregates.city_counts(_envelopes(spark, folder, max_files_per_trigger)), "city_counts")


def stream_hourly_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count and mean temperature per canonical city and local event hour, as a streaming aggregate.

    The (city, hour) key space grows with time, so the aggregate runs in
    update mode: each micro-batch appends only the keys it changed, and the
    answer is each key's latest change.
    """
    root = new_work_dir(spark, "hourly_counts")
    aggregate = aggregates.hourly_counts(_envelopes(spark, folder, max_files_per_trigger))
    w = (aggregate.writeStream.outputMode("update")
         .foreachBatch(aggregates.append_changes(f"{root}/changes"))
         .option("checkpointLocation", f"{root}/checkpoint"))
    run_available(w)
    log = read_or_empty(spark, f"{root}/changes", StructType([*aggregate.schema, StructField("batch", LongType())]))
    latest = latest_by(log, ["city", "hour"], ["batch"], ["readings", "mean_temperature"])
    return latest.select("city", "hour", "readings", "mean_temperature")


def latest_state_upsert(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of the latest reading per raw city by event time, upserted per micro-batch.

    Copies of a message cannot change a maximum, so no state is kept to remove them.
    """
    root = new_work_dir(spark, "upsert")
    tables = VersionedTables(spark, f"{root}/state")
    stream = _envelopes(spark, folder, max_files_per_trigger)
    w = (stream.writeStream.foreachBatch(aggregates.upsert_latest_by_event_time(tables))
         .option("checkpointLocation", f"{root}/checkpoint"))
    run_available(w)
    latest = tables.read("latest", aggregates.UPSERT_ROW)
    return latest.select("CityName", "Temperature", "Humidity", "CreationTime", "partition", "offset")


def dedupe_resent_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream without producer re-sends: the first arrival of each distinct value.

    The first arrival per value is streaming state; changed values are
    appended per batch and the final answer is their least arrival.
    """
    root = new_work_dir(spark, "dedupe")
    changes = aggregates.first_arrival_changes(_envelopes(spark, folder, max_files_per_trigger))
    w = (changes.writeStream.outputMode("update")
         .foreachBatch(aggregates.append_changes(f"{root}/changes"))
         .option("checkpointLocation", f"{root}/checkpoint"))
    run_available(w)
    log = read_or_empty(spark, f"{root}/changes", aggregates.FIRST_ARRIVAL)
    final = log.groupBy("value").agg(F.min("first").alias("first"))
    return final.select("first.partition", "first.offset", "first.timestamp", "value")


def quarantine_bad_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate every message; good readings go to a table, bad ones to a quarantine with a reason."""
    root = new_work_dir(spark, "quarantine")
    stream = _envelopes(spark, folder, max_files_per_trigger).dropDuplicates(["partition", "offset"])
    w = (stream.writeStream.foreachBatch(aggregates.quarantine_writer(f"{root}/tables"))
         .option("checkpointLocation", f"{root}/checkpoint"))
    run_available(w)
    quarantine = read_or_empty(spark, f"{root}/tables/quarantine", aggregates.QUARANTINED)
    return quarantine.select("partition", "offset", "reason", "value")
