"""Starting the archive on a topic that is already in use.

The live job begins after the messages that are there when it is first started, so new readings are archived at once. A
backfill job archives the earlier ones, up to exactly where the live job began in each partition. That border is stored
when it is first asked for: restarts of either job, and partitions added later, cannot move it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets
from barometer.streaming.archive_job import ArchiveLayout, await_all, read_ledger, start_archive_job
from barometer.streaming.versioned import read_if_present

BORDER = "partition int, last_offset long"


class BackfilledArchive:
    """An archive under ``root`` that two jobs write, each to its own part and with its own checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def border(self, messages: DataFrame, before: dt.datetime, topic: str = presets.TOPIC) -> dict[int, int]:
        """The last offset of each partition that belongs to the backfill: the greatest one stamped before ``before``."""
        path = f"{self.root}/border"
        stored = read_if_present(self.spark, path, BORDER)
        if stored is None:
            earlier = messages.where((F.col("topic") == topic) & (F.col("timestamp") < F.lit(before)))
            ends = earlier.groupBy("partition").agg(F.max("offset").alias("last_offset"))
            ends.coalesce(1).write.parquet(path)
            stored = self.spark.read.schema(BORDER).parquet(path)
        return {row["partition"]: row["last_offset"] for row in stored.collect()}

    def archive_live(self, envelopes: DataFrame, border: dict[int, int]) -> None:
        """Archive all messages after the border that the stream holds now."""
        self._run("live", envelopes.where(~_up_to(border)))

    def archive_earlier(self, envelopes: DataFrame, border: dict[int, int]) -> None:
        """Archive the messages up to the border; those of an earlier call are not read again."""
        self._run("backfill", envelopes.where(_up_to(border)))

    def _run(self, part: str, envelopes: DataFrame) -> None:
        await_all(start_archive_job(envelopes, ArchiveLayout(f"{self.root}/{part}"), console=False, available_now=True))

    def rows(self) -> DataFrame:
        """Archive rows of both jobs; ``loaded_by`` names the job."""
        live, earlier = (read_ledger(self.spark, ArchiveLayout(f"{self.root}/{part}")).withColumn("loaded_by", F.lit(part))
                         for part in ("live", "backfill"))
        return live.unionByName(earlier)


def _up_to(border: dict[int, int]) -> Column:
    """Whether a message lies at or before the border; partitions without one lie behind it as a whole."""
    up_to = F.lit(False)
    for partition, last in border.items():
        up_to = F.when(F.col("partition") == partition, F.col("offset") <= last).otherwise(up_to)
    return up_to
