"""A message topic kept as Parquet segments, for runs without a broker.

Each publishing run appends one segment. A log tells which runs are on the topic and where each partition's offsets
go on, so later runs continue where earlier ones ended and a run that is repeated, say after a crash, adds nothing. One run at a
time may publish to a topic.

A run that stopped before its segment was complete is written anew. One that stopped between its segment and
the log only gets its log entry: consumers may have read those messages already.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import schemas
from barometer.operators.sequences import sequence_numbers
from barometer.session import new_work_dir, path_exists
from barometer.streaming.versioned import read_or_empty

RUNS = "run string, segment long, partition int, next_offset long"


class TopicLog:
    """The topic under ``folder``; ``partitions`` counts for its first run, later ones keep to it."""

    def __init__(self, spark: SparkSession, folder: str, partitions: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.partitions = partitions

    def runs(self) -> DataFrame:
        """One row for each run and partition: the segment written, and the offset after it."""
        return read_or_empty(self.spark, f"{self.folder}/_runs", RUNS)

    def messages(self) -> DataFrame:
        """All messages on the topic."""
        logged = self.runs().select("run", "segment").distinct().orderBy("segment").collect()
        paths = [self._segment(row["run"], row["segment"]) for row in logged]
        if not paths:
            return self.spark.createDataFrame([], schemas.ENVELOPE)
        return self.spark.read.schema(schemas.ENVELOPE).parquet(*paths)

    def publish(self, messages: DataFrame, run: str, topic: str) -> bool:
        """Append ``messages`` (key, value) as the run named ``run``; False if that run is on the topic already."""
        runs = self.runs()
        if runs.where(F.col("run") == run).limit(1).count():
            return False
        last = runs.agg(F.max("segment")).first()[0]
        ends = {row["partition"]: row["next_offset"] for row in runs.where(F.col("segment") == last).collect()}
        ends = ends or dict.fromkeys(range(self.partitions), 0)
        segment = 0 if last is None else last + 1
        path = self._segment(run, segment)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            self._numbered(messages, ends, topic).write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(schemas.ENVELOPE).parquet(path)
        ends |= {row["partition"]: row["next"] for row in
                 written.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()}
        entry = [(run, segment, partition, offset) for partition, offset in ends.items()]
        self.spark.createDataFrame(entry, RUNS).coalesce(1).write.mode("append").parquet(f"{self.folder}/_runs")
        return True

    def _segment(self, run: str, segment: int) -> str:
        return f"{self.folder}/segment-{segment:08d}-{hashlib.sha256(run.encode()).hexdigest()[:16]}"

    def _numbered(self, messages: DataFrame, ends: dict[int, int], topic: str) -> DataFrame:
        """Envelopes of ``messages``: keys choose the partition, messages without key are dealt evenly."""
        held = new_work_dir(self.spark, "outbox")  # numbering reads the messages twice and must see them alike
        messages.select("key", "value", F.monotonically_increasing_id().alias("place")).write.parquet(held)
        rows = self.spark.read.schema("key binary, value binary, place long").parquet(held)
        dealt = F.pmod(F.coalesce(F.when(F.col("key").isNotNull(), F.xxhash64("key")), F.col("place")), F.lit(len(ends)))
        rows = rows.withColumn("partition", dealt.cast("int"))
        # The upper bits of a place tell which task wrote the message.
        numbered = sequence_numbers(rows, ["partition"], ["place"], F.shiftright("place", 33), "number")
        start = F.element_at(F.create_map(*[F.lit(number) for end in sorted(ends.items()) for number in end]), F.col("partition"))
        return numbered.select(
            "key", "value", F.lit(topic).alias("topic"), "partition", (start + F.col("number") - 1).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
