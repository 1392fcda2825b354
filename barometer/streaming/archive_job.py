"""The archive job: topic -> typed archive rows -> console and CSV archive.

One stream definition feeds independent sinks, each with its own query and
checkpoint, so each recovers on its own.  A keyed Parquet ledger of the same
rows (with partition and offset) can be added for audits and replays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barometer import presets, schemas
from barometer.operators.messages import MESSAGE_ID, archive_rows
from barometer.streaming.sinks import console_sink, csv_archive_sink
from barometer.streaming.versioned import read_or_empty

ARCHIVE_COLUMNS = list(presets.ARCHIVE_COLUMNS)


@dataclass
class ArchiveLayout:
    """Folders of one archive deployment on shared storage."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/weather_detail"

    @property
    def ledger(self) -> str:
        return f"{self.root}/weather_ledger"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/checkpoints/{sink}"


def archive_stream_rows(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed archive rows of a stream of envelopes, with partition and offset.

    ``dedupe`` removes redelivered copies of a message (same partition and
    offset) using streaming state.
    """
    if dedupe:
        envelopes = envelopes.dropDuplicates(["partition", "offset"])
    return archive_rows(envelopes)


def start_archive_job(
    envelopes: DataFrame,
    layout: ArchiveLayout,
    *,
    console: bool = True,
    ledger: bool = True,
    available_now: bool = False,
    console_trigger_seconds: int = 10,
    dedupe: bool = True,
) -> list[StreamingQuery]:
    """Start the archive sinks over one stream definition; returns the running queries."""
    rows = archive_stream_rows(envelopes, dedupe)
    queries = []
    csv = csv_archive_sink(rows.select(*ARCHIVE_COLUMNS), layout.archive, layout.checkpoint("csv"))
    queries.append((csv.trigger(availableNow=True) if available_now else csv).start())
    if ledger:
        led = (rows.writeStream.format("parquet").outputMode("append")
               .option("path", layout.ledger).option("checkpointLocation", layout.checkpoint("ledger")))
        queries.append((led.trigger(availableNow=True) if available_now else led).start())
    if console:
        con = console_sink(rows.select(*ARCHIVE_COLUMNS), None if available_now else console_trigger_seconds)
        con = con.option("checkpointLocation", layout.checkpoint("console"))
        queries.append((con.trigger(availableNow=True) if available_now else con).start())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished; when one fails, stop the others and re-raise its failure."""
    while any(q.isActive for q in queries) and all(q.exception() is None for q in queries):
        for q in queries:
            q.awaitTermination(1)
    failed = next((q.exception() for q in queries if q.exception() is not None), None)
    if failed is not None:
        for q in queries:
            q.stop()
        raise failed


def read_archive_folder(spark: SparkSession, layout: ArchiveLayout) -> DataFrame:
    """The archive as written: only files the sink committed (its metadata log is honoured)."""
    return spark.read.schema(schemas.ARCHIVE_WRITE).options(**{
        "quote": '"', "escape": "\\", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    }).csv(layout.archive)


def read_ledger(spark: SparkSession, layout: ArchiveLayout) -> DataFrame:
    """The keyed ledger as written, committed files only; no rows before the first message."""
    schema = T.StructType([schemas.ENVELOPE[c] for c in MESSAGE_ID] + schemas.ARCHIVE_WRITE.fields)
    return read_or_empty(spark, layout.ledger, schema)
