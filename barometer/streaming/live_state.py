"""Live state of the dashboard, kept from the stream.

Per micro-batch, one ``foreachBatch`` merges the batch into the previous
version and writes three tables together (``VersionedTables``):

* ``latest`` -- the last accepted reading to arrive per raw city name;
* ``recent`` -- the ``n`` most recently arrived accepted readings;
* ``status`` -- counters, last receive time and the decode-error status.

Arrival order is (timestamp, partition, offset).  A late reading (older
event time) still replaces a newer one if it arrives later: the live board
shows what arrived last.  Undecodable messages are counted and reported,
never fatal; a clean batch clears the error.

``poll_live_state`` also survives a source that cannot be read: the failure is
kept beside the tables, which stay readable, until a later poll succeeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barometer import presets
from barometer.functions.clock import local_text
from barometer.functions.payload import is_other_json, payload_is_object
from barometer.operators.latest import latest_by, top_n_by
from barometer.operators.messages import (
    ARRIVAL,
    READING_FIELDS,
    accepted_flag,
    decoded,
    with_fields,
)
from barometer.streaming.versioned import VersionedTables

LIVE_FIELDS = ["CityName", "Temperature", "Humidity", "CreationTime", "CreationDate"]

ROW = T.StructType([
    T.StructField("CityName", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.DoubleType()),
    T.StructField("CreationTime", T.StringType()),
    T.StructField("CreationDate", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
ARRIVAL_TYPE = T.StructType([ROW["timestamp"], ROW["partition"], ROW["offset"]])
STATUS = T.StructType([
    T.StructField("messages_seen", T.LongType()),
    T.StructField("last_received_at", T.TimestampType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("undecodable", T.LongType()),
    T.StructField("non_object", T.LongType()),
    T.StructField("last_undecodable", ARRIVAL_TYPE),
    T.StructField("batch_error", ARRIVAL_TYPE),
    T.StructField("keys_held", T.LongType()),
    T.StructField("recent_rows", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

SOURCE = T.StructType([T.StructField("error", T.StringType())])


def decode_batch(batch: DataFrame, topic: str = presets.TOPIC) -> DataFrame:
    """Every message of ``topic`` in a batch, decoded once: arrival, flags and live fields.

    ``ok`` marks accepted messages; ``bad`` undecodable ones (null, invalid
    UTF-8 or not standard JSON); ``non_object`` JSON that is not an object.
    """
    d = with_fields(decoded(batch, topic))
    text = F.col("text")
    ok = F.coalesce(accepted_flag(), F.lit(False))
    other = is_other_json(text)
    bad = ~(payload_is_object(text, F.col("payload")) | other)
    return d.select(*ARRIVAL, ok.alias("ok"), bad.alias("bad"),
                    other.alias("non_object"),
                    *[READING_FIELDS[f]().alias(f) for f in LIVE_FIELDS])


def batch_status(checked: DataFrame) -> DataFrame:
    """One row of counts over a ``decode_batch`` frame."""
    ok, bad = F.col("ok"), F.col("bad")
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    return checked.agg(
        F.count(F.when(ok, 1)).alias("messages_seen"),
        F.max(F.when(ok, F.col("timestamp"))).alias("last_received_at"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.count(F.when(bad, 1)).alias("undecodable"),
        F.count(F.when(F.col("non_object"), 1)).alias("non_object"),
        F.max(F.when(bad, arrival)).alias("last_undecodable"),
    )


class LiveState:
    """The live tables of one dashboard deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, recent_rows: int = presets.RECENT_ROWS,
                 topic: str = presets.TOPIC):
        self.tables = VersionedTables(spark, root)
        self.polls = VersionedTables(spark, f"{root}/source")
        self.n = recent_rows
        self.topic = topic

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: fold one micro-batch into the next version.

        The batch is decoded once into a narrow cached frame that feeds the
        latest rows, the recent rows and the counters.
        """
        checked = decode_batch(batch, self.topic).persist()
        prev = self.tables.last_committed(before=batch_id)
        rows = checked.where("ok").select(*LIVE_FIELDS, *ARRIVAL)
        latest = latest_by(
            self.tables.read("latest", ROW, prev).unionByName(rows) if prev is not None else rows,
            ["CityName"], list(ARRIVAL), [c for c in ROW.fieldNames() if c != "CityName"])
        recent_in = self.tables.read("recent", ROW, prev).unionByName(rows) if prev is not None else rows
        order = [F.col(c).desc() for c in ARRIVAL]
        recent = top_n_by(recent_in, [], order, self.n).drop("rank")
        latest = latest.persist()
        recent = recent.persist()
        now = batch_status(checked).first()
        before = self.tables.read("status", STATUS, prev).first() if prev is not None else None
        status = self._fold(before, now, latest.count(), recent.count(), batch_id)
        self.tables.commit(batch_id, {
            "latest": latest.select(*ROW.fieldNames()),
            "recent": recent.select(*ROW.fieldNames()),
            "status": batch.sparkSession.createDataFrame([status], STATUS),
        })
        latest.unpersist()
        recent.unpersist()
        checked.unpersist()

    @staticmethod
    def _fold(before, now, keys_held: int, recent_rows: int, batch_id: int) -> tuple:
        def add(name):
            return (before[name] if before else 0) + (now[name] or 0)

        def greatest(name):
            values = [v for v in ((before[name] if before else None), now[name]) if v is not None]
            return max(values) if values else None

        return (add("messages_seen"), greatest("last_received_at"), add("rejected"), add("undecodable"),
                add("non_object"), greatest("last_undecodable"), now["last_undecodable"],
                keys_held, recent_rows, batch_id)

    # Readers of the last committed version.
    def latest(self) -> DataFrame:
        return self.tables.read("latest", ROW)

    def recent(self) -> DataFrame:
        order = [F.col(c).desc() for c in ARRIVAL]
        return top_n_by(self.tables.read("recent", ROW), [], order, self.n)

    def status(self) -> DataFrame:
        return self.tables.read("status", STATUS)

    def record_poll(self, error: str | None) -> None:
        """Keep how the last attempt to read the source ended; None clears an earlier failure."""
        last = self.polls.last_committed()
        poll = self.polls.spark.createDataFrame([(error,)], SOURCE)
        self.polls.commit(0 if last is None else last + 1, {"poll": poll})

    def source_error(self) -> str | None:
        """Failure of the last attempt to read the source, None if it succeeded or none was made."""
        poll = self.polls.read("poll", SOURCE).first()
        return poll["error"] if poll else None


def start_live_state(envelopes: DataFrame, state: LiveState, checkpoint: str, *, available_now: bool = False,
                     dedupe: bool = True, name: str | None = None):
    """Start the live-state query over a stream of envelopes; a ``LiveStateListener`` knows it by its ``name``."""
    if dedupe:
        envelopes = envelopes.dropDuplicates(["partition", "offset"])
    w = (envelopes.writeStream.foreachBatch(state.merge_batch)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return (w.trigger(availableNow=True) if available_now else w).start()


def poll_live_state(open_stream: Callable[[], DataFrame], state: LiveState, checkpoint: str) -> None:
    """Fold all that the source holds now into the live state, or record why that failed.

    After a failure the last state stays as it was, and the next poll goes on
    from the last message processed.
    """
    error = None
    try:
        start_live_state(open_stream(), state, checkpoint, available_now=True).awaitTermination()
    except PySparkException as failure:
        error = str(failure).strip().split("\n")[0] or type(failure).__name__
    state.record_poll(error)


def status_local(status: DataFrame, zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Status with the last receive time as local wall-clock text."""
    return status.withColumn("last_received_local", local_text(F.col("last_received_at"), zone))
