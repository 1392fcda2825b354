"""The message topic as a Structured Streaming source.

Two transports share the envelope schema of ``schemas.ENVELOPE``:

* ``kafka`` -- the Kafka source (``subscribe``, ``startingOffsets`` or
  ``startingTimestamp``); needs the Kafka connector on the classpath;
* ``files`` -- a folder of Parquet envelope segments, one or more per
  micro-batch, for replays and offline runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets, schemas


def topic_stream(
    spark: SparkSession,
    transport: str = "files",
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = presets.TOPIC,
    starting_offsets: str = "earliest",
    starting_time: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    glob: str = "*.parquet",
) -> DataFrame:
    """An unbounded DataFrame of message envelopes of ``topic``.

    With ``starting_time`` only messages stamped at or after that instant are read.  ``glob`` selects the segment files
    of the files transport inside ``path``.
    """
    if transport == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic))
        if starting_time is not None:
            millis = int(starting_time.replace(tzinfo=starting_time.tzinfo or dt.timezone.utc).timestamp() * 1000)
            reader = reader.option("startingTimestamp", str(millis))
        else:
            reader = reader.option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        stream = reader.load()
    elif transport == "files":
        if path is None:
            raise ValueError("the files transport needs a folder path")
        if starting_offsets != "earliest":
            raise ValueError("segments are read from the first one on; streaming.backfill starts after those there are")
        reader = (spark.readStream.schema(schemas.ENVELOPE)
                  .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(path).where(F.col("topic") == topic)
    else:
        raise ValueError(f"unknown transport {transport!r}")
    # Kafka finds each partition's first message of that time; ones stamped earlier can follow it.
    return stream if starting_time is None else stream.where(F.col("timestamp") >= F.lit(starting_time))
