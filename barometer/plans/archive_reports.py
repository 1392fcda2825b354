"""Reports over the CSV archive, read from its binary file listing.

"Table rows" are what the catalog table over the folder returns (every
non-hidden file, every line).  "Part rows" are what the dashboard's file
branch reads (usable part files only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets
from barometer.functions.clock import event_date
from barometer.functions.names import canonical_city
from barometer.operators.messages import archive_rows, unique_messages
from barometer.plans.common import archive_listing, topic
from barometer.session import new_work_dir
from barometer.sources.archive import (
    archive_table_rows,
    file_profile,
    part_file_rows,
    read_archive,
    scan_part_files,
    top_recent,
)

COLUMNS = list(presets.ARCHIVE_COLUMNS)


def archive_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of archive table rows, repeated lines, repeated files and header lines included."""
    rows = archive_table_rows(archive_listing(spark, folder))
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def archive_preview(spark: SparkSession, folder: str, n: int = presets.PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` archive table rows for a quick look."""
    return archive_table_rows(archive_listing(spark, folder)).limit(n)


def top_recent_readings(spark: SparkSession, folder: str, k: int = presets.TABLE_TOP_K) -> DataFrame:
    """The ``k`` newest archive table rows by CreationTime text, ranked."""
    ranked = top_recent(archive_table_rows(archive_listing(spark, folder)), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *COLUMNS)


def archive_readings_per_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """Archived readings and distinct rows per canonical city and event date.

    Rows are reduced per distinct row first (nulls compare equal there), so
    both counts come from one partial aggregation and a second small one.
    """
    rows = part_file_rows(archive_listing(spark, folder))
    rows = rows.withColumn("day", event_date(F.col("CreationTime"))).where(F.col("day").isNotNull())
    per_row = rows.groupBy(*COLUMNS, "day").agg(F.count(F.lit(1)).alias("n"))
    per_row = per_row.withColumn("city", canonical_city(F.col("CityName")))
    return per_row.groupBy("city", "day").agg(F.sum("n").alias("rows"),
                                              F.count(F.lit(1)).alias("distinct_rows"))


def dedupe_archive(rows: DataFrame, target: str | None = None) -> DataFrame:
    """One row per distinct archive row with its number of copies; optionally written to ``target``."""
    deduped = rows.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    if target is None:
        return deduped
    deduped.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.parquet(target)


def dedupe_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated archive rows collapsed to one copy each, written as a new table."""
    rows = part_file_rows(archive_listing(spark, folder))
    return dedupe_archive(rows, new_work_dir(spark, "archive_deduped"))


def encode_reading_json(spark: SparkSession, folder: str) -> DataFrame:
    """Archived readings as UTF-8 JSON message values that keep null fields."""
    rows = part_file_rows(archive_listing(spark, folder))
    reading = F.struct("CityName", "Temperature", "Humidity", "CreationTime")
    return rows.select(F.encode(F.to_json(reading, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def archive_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the archive folder: kind, lines, widest line, usability and repeats."""
    prof = file_profile(archive_listing(spark, folder)).withColumn("_digest", F.sha2(F.col("content"), 256))
    prof = prof.drop("content")
    copies = prof.groupBy("_digest", "length").agg(F.count(F.lit(1)).alias("copies"))
    return (prof.join(copies, ["_digest", "length"])
            .select("path", "kind", "lines", "max_fields", "usable", "copies"))


def archive_file_scan(spark: SparkSession, folder: str,
                      max_files: int = presets.MAX_ARCHIVE_FILES) -> DataFrame:
    """Archive rows straight from the newest ``max_files`` part files by name, unusable files skipped."""
    return scan_part_files(archive_listing(spark, folder), max_files).select(*COLUMNS)


def stored_source_fallback(spark: SparkSession, folder: str,
                           table: str = "weather_db.weather_detail_ext") -> DataFrame:
    """All archive rows from the folder's catalog table, else from its part files, with the branch used."""
    listing = archive_listing(spark, folder)
    rows, branch = read_archive(spark, table=table, files=listing, within=folder)
    return rows.withColumn("source", F.lit(branch))


def archive_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date, rows the archive job would write from the topic versus rows archived.

    The topic side decodes every message of the readings topic (one per
    partition and offset) as the archive job does; the archive side reads
    the usable part files.  Both count rows whose CreationTime is a valid
    wall clock.  ``difference`` is archived minus expected: negative days
    lost rows, positive days hold repeats (``archive_distinct_rows`` tells
    which).  A full outer join of two per-day aggregates, one row per day.
    """
    msgs = unique_messages(topic(spark, folder).select("topic", "partition", "offset", "value"))
    expected = (archive_rows(msgs).where(F.col("CreationDate").isNotNull())
                .groupBy(F.to_date("CreationDate").alias("day"))
                .agg(F.count(F.lit(1)).alias("topic_rows")))
    rows = part_file_rows(archive_listing(spark, folder))
    rows = rows.withColumn("day", event_date(F.col("CreationTime"))).where(F.col("day").isNotNull())
    per_row = rows.groupBy(*COLUMNS, "day").agg(F.count(F.lit(1)).alias("n"))
    archived = per_row.groupBy("day").agg(F.sum("n").alias("archive_rows"),
                                          F.count(F.lit(1)).alias("archive_distinct_rows"))
    both = expected.join(archived, "day", "full_outer")
    return both.select(
        "day",
        F.coalesce("topic_rows", F.lit(0)).alias("topic_rows"),
        F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"),
        F.coalesce("archive_distinct_rows", F.lit(0)).alias("archive_distinct_rows"),
        (F.coalesce("archive_rows", F.lit(0)) - F.coalesce("topic_rows", F.lit(0))).alias("difference"),
    )
