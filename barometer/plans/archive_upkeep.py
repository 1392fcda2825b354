"""Upkeep of the CSV archive: compaction into a typed table, and repair from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer import presets, schemas
from barometer.operators.messages import ARRIVAL, archive_rows
from barometer.plans.common import archive_listing
from barometer.session import new_work_dir, pin_utc
from barometer.sources.archive import file_profile, parse_lines, part_file_rows
from barometer.sources.tables import read_table
from barometer.streaming.sinks import ARCHIVE_WRITE_OPTIONS
from barometer.streaming.versioned import read_or_empty

# Instants as the archive job writes them.
STORED_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
READING = ["CityName", "Temperature", "Humidity", "CreationTime"]


#: What runs did with each archive file: 'added', 'copied' (equal to one added) or 'skipped'.
TAKEN = "run string, path string, digest string, outcome string"


def typed_rows(files: DataFrame) -> DataFrame:
    """The rows of archive files with their event time as an instant, and its month as text ('unknown' without one)."""
    stored = F.col("CreationDate")
    instant = F.when(stored.rlike(STORED_INSTANT), F.try_to_timestamp(stored, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    typed = parse_lines(files).select(*READING, instant.alias("event_time"))
    return typed.withColumn("event_month", F.coalesce(F.date_format("event_time", "yyyy-MM"), F.lit("unknown")))


def compact_archive(files: DataFrame, target: str) -> DataFrame:
    """Write the rows of usable part files to ``target``, typed and partitioned by event month, and read them back.

    Of files with the same bytes, which a restart writes, one counts.  Spark
    balances the written files by size: small months get one file, large ones
    several.  The archive files stay as they are.
    """
    usable = file_profile(files).where("usable").withColumn("digest", F.sha2("content", 256))
    kept = usable.groupBy("digest").agg(F.min("path").alias("path")).select("path")
    typed = typed_rows(usable.join(kept, "path", "left_semi"))
    typed.hint("rebalance", "event_month").write.partitionBy("event_month").parquet(target)
    return files.sparkSession.read.schema(typed.schema).parquet(target)


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as one typed table partitioned by event month, batches written twice counted once."""
    return compact_archive(archive_listing(spark, folder), f"{new_work_dir(spark, 'compacted')}/readings")


class CompactedArchive:
    """The archive as a typed table that grows by runs, each taking in the files no earlier run has seen.

    A log keeps the path and digest of every file, so a batch written twice counts once even when its copy
    comes weeks later. Each run has its own part of the table: one that stopped half-way is written anew, and one that is
    repeated changes nothing. One run at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def files(self) -> DataFrame:
        """What each run did with each file."""
        return read_or_empty(self.spark, f"{self.root}/files", TAKEN)

    def readings(self) -> DataFrame:
        """All rows taken in, partitioned by run and event month."""
        schema = "CityName string, Temperature double, Humidity int, CreationTime string, event_time timestamp, run string, event_month string"
        return read_or_empty(self.spark, f"{self.root}/readings", schema)

    def take_in(self, files: DataFrame, run: str) -> None:
        """Add the rows of usable files in a listing that are new."""
        taken = self.files()
        if taken.where(F.col("run") == run).limit(1).count():
            return
        digest = F.when(F.col("usable"), F.sha2("content", 256))
        new = file_profile(files).select("path", digest.alias("digest")).join(taken.select("path"), "path", "left_anti")
        added = taken.where("outcome = 'added'").select("digest", F.lit(True).alias("known"))
        first = new.groupBy("digest").agg(F.min("path").alias("first"))
        outcome = (F.when(F.col("digest").isNull(), "skipped")
                   .when(F.col("known") | (F.col("path") != F.col("first")), "copied").otherwise("added"))
        judged = new.join(first, "digest", "left").join(added, "digest", "left").select(F.lit(run).alias("run"), "path", "digest", outcome.alias("outcome"))
        held = new_work_dir(self.spark, "taken-files")
        judged.write.parquet(held)
        judged = self.spark.read.schema(TAKEN).parquet(held)
        rows = typed_rows(files.join(judged.where("outcome = 'added'"), "path", "left_semi"))
        (rows.hint("rebalance", "event_month").write.mode("overwrite").partitionBy("event_month")
         .parquet(f"{self.root}/readings/run={run}"))
        judged.coalesce(1).write.mode("append").parquet(f"{self.root}/files")


def archive_compaction_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What weekly runs add to the compacted archive, each taking in the files written in its week (from Monday)."""
    files = archive_listing(spark, folder)
    archive = CompactedArchive(spark, root or new_work_dir(spark, "compacted"))
    week = F.date_format(F.date_trunc("week", "modificationTime"), "yyyy-MM-dd")
    for (run,) in files.select(week.alias("run")).distinct().orderBy("run").collect():
        archive.take_in(files.where(week == run), run)
    files_of = [F.count(F.when(F.col("outcome") == outcome, 1)).alias(f"files_{outcome}") for outcome in ("added", "copied", "skipped")]
    runs = archive.files().groupBy("run").agg(*files_of)
    rows = archive.readings().groupBy("run").agg(F.count("*").alias("rows_added"))
    added = F.coalesce("rows_added", F.lit(0))
    so_far = Window.orderBy("run")  # one row a week
    return runs.join(rows, "run", "left").select(
        F.to_date("run").alias("week"), "files_added", "files_copied", "files_skipped",
        added.alias("rows_added"), F.sum(added).over(so_far).alias("rows_total"))


def requested_readings(messages: DataFrame) -> DataFrame:
    """The archive row of each request's first message to arrive; later ones are re-sends."""
    first = messages.groupBy("request_id").agg(F.min(F.struct(*ARRIVAL, "value")).alias("first"))
    return archive_rows(first.select("first.*"))


def archive_differences(readings: DataFrame, archived: DataFrame) -> DataFrame:
    """Readings whose number in the archive differs from the number expected, nulls equal to nulls."""
    both = (readings.select(*READING, F.lit(1).alias("e"), F.lit(0).alias("a"))
            .unionByName(archived.select(*READING, F.lit(0).alias("e"), F.lit(1).alias("a"))))
    counts = both.groupBy(*READING).agg(F.sum("e").alias("expected"), F.sum("a").alias("archived"))
    return counts.where(F.col("expected") != F.col("archived"))


def write_archive(readings: DataFrame, target: str) -> None:
    """Write archive rows as headerless CSV part files, in the form of the archive job."""
    readings.select(*presets.ARCHIVE_COLUMNS).write.options(**ARCHIVE_WRITE_OPTIONS).csv(target)


def archive_repair(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Readings the archive lost or holds too often, by comparison with the requests on the relay topic.

    Also writes a repaired archive, which holds each request's reading once,
    to ``target`` or else to a new folder; the old files stay as they are.
    """
    pin_utc(spark)
    readings = requested_readings(read_table(spark, folder, "relay_messages", schemas.RELAY))
    write_archive(readings, target or f"{new_work_dir(spark, 'repaired')}/weather_relay")
    return archive_differences(readings, part_file_rows(read_table(spark, folder, "relay_archive", schemas.FILE_LISTING)))
