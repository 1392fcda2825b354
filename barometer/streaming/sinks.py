"""Sinks: the topic, the console and the CSV archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barometer import presets
from barometer.streaming.topic_log import TopicLog

# How the archive job writes CSV: '"' quotes with backslash escapes, raw
# white space kept, no header.
ARCHIVE_WRITE_OPTIONS = {
    "quote": '"',
    "escape": "\\",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def write_topic(messages: DataFrame, target: str, topic: str = presets.TOPIC, transport: str = "files",
                bootstrap_servers: str | None = None, run: str | None = None) -> None:
    """Publish ``key, value`` rows as messages of ``topic`` (batch).

    The files transport appends one segment to the topic folder ``target``; offsets go on where the last
    one ended. A ``run`` that has been published before adds nothing; without a name each call is a run of its own.
    Kafka cannot tell repeated runs, so there each call publishes.
    """
    if transport == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    TopicLog(messages.sparkSession, target).publish(messages, run or uuid.uuid4().hex, topic)


def leading_rows(batch: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of each partition.

    Every partition is still read to its end, as a stream's state is saved only then; a limit would stop early.
    """
    return batch.where(F.monotonically_increasing_id() % (1 << 33) < rows)


def print_batch(batch: DataFrame, batch_id: int, rows: int = 20) -> None:
    """Print the first rows of a micro-batch, whole cells; the driver gets little more than these."""
    line = "-" * 43
    first = batch.sparkSession.createDataFrame(leading_rows(batch, rows + 1).toArrow(), batch.schema)
    print(f"{line}\nBatch: {batch_id}\n{line}")
    first.show(rows, truncate=False)


def console_sink(rows: DataFrame, trigger_seconds: int | None = 10) -> DataStreamWriter:
    """Print each micro-batch without truncating cells.

    Spark's own console format prints the same rows, but sends the whole micro-batch to the driver first.
    """
    w = rows.writeStream.foreachBatch(print_batch).outputMode("append")
    return w.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else w


def csv_archive_sink(rows: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append headerless CSV part files to ``folder``; the checkpoint and the
    sink's metadata log make every row land exactly once."""
    w = rows.writeStream.format("csv").outputMode("append")
    for k, v in ARCHIVE_WRITE_OPTIONS.items():
        w = w.option(k, v)
    return w.option("path", folder).option("checkpointLocation", checkpoint)
