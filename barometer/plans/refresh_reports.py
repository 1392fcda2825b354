"""Reports over the dashboard refresh log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer import presets
from barometer.functions.clock import local_text
from barometer.functions.names import canonical_city
from barometer.operators.messages import accepted_readings
from barometer.plans.common import archive_listing, refreshes, topic
from barometer.sources.archive import file_profile, parse_lines


def board_source(flag: Column, live_values=presets.LIVE_FLAG_VALUES) -> Column:
    """'live' when the raw setting is unset or, lower-cased and untrimmed, a live value; else 'stored'."""
    live = flag.isNull() | F.lower(flag).isin(*live_values)
    return F.when(live, F.lit("live")).otherwise(F.lit("stored"))


def board_source_select(spark: SparkSession, folder: str) -> DataFrame:
    """Board source of every dashboard refresh, from its instance's raw setting."""
    return refreshes(spark, folder).select("refresh_id", board_source(F.col("use_stream_flag")).alias("source"))


def instance_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per dashboard instance: refreshes, active period and the source its latest setting selects."""
    r = refreshes(spark, folder)
    agg = r.groupBy("instance").agg(
        F.count(F.lit(1)).alias("refreshes"),
        F.min("refreshed_at").alias("first_refresh"),
        F.max("refreshed_at").alias("last_refresh"),
        F.max(F.struct("refreshed_at", "refresh_id", "use_stream_flag")).alias("_latest"),
    )
    return agg.select("instance", "refreshes", "first_refresh", "last_refresh",
                      board_source(F.col("_latest.use_stream_flag")).alias("source"))


def _live_pages(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per live refresh: messages arrived by then, the last arrival and the number of watched cities named.

    Messages are reduced to one row per instant and refreshes inserted among
    them.  Running totals within each minute, plus those of all minutes before,
    give each refresh its figures.
    """
    cities = [name for name, _ in presets.WATCHLIST]
    named = [f"named_{i}" for i in range(len(cities))]
    per_instant = messages.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"),
        *[F.count(F.when(F.col("city") == city, 1)).alias(name) for city, name in zip(cities, named)])
    probes = log.select("refresh_id", F.col("refreshed_at").alias("timestamp"))
    both = per_instant.unionByName(probes, allowMissingColumns=True).withColumn("minute", F.date_trunc("minute", "timestamp"))
    totals = {"n": F.sum, "last": F.max, **{name: F.sum for name in named}}
    inside = Window.partitionBy("minute").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = both.groupBy("minute").agg(*[total(c).alias(c) for c, total in totals.items()])
    minutes = minutes.select("minute", *[total(c).over(earlier).alias(f"{c}_before") for c, total in totals.items()])
    within = both.select("refresh_id", "minute", *[total(c).over(inside).alias(c) for c, total in totals.items()])
    pages = within.where(F.col("refresh_id").isNotNull()).join(minutes, "minute")

    def so_far(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    seen = sum((so_far(name) > 0).cast("int") for name in named)
    return pages.select(
        "refresh_id", F.when(seen > 0, F.lit("live")).otherwise(F.lit("waiting")).alias("state"), seen.alias("cities"),
        so_far("n").alias("messages_seen"), local_text(F.greatest("last", "last_before")).alias("last_event_local"))


def _stored_pages(log: DataFrame, files: DataFrame) -> DataFrame:
    """Per stored refresh: whether the archive files written by then hold rows, and of how many watched cities."""
    rows = parse_lines(file_profile(files).where("usable"), keep=["modificationTime"])
    city = F.when(F.col("CreationTime").isNotNull(), canonical_city(F.col("CityName")))
    written = F.col("modificationTime")
    since = rows.withColumn("city", city).agg(F.struct(
        F.min(written).alias("rows"),
        F.array(*[F.min(F.when(F.col("city") == name, written)) for name, _ in presets.WATCHLIST]).alias("cities")))
    pages = log.withColumn("since", since.scalar())
    at = F.col("refreshed_at")
    cities = F.size(F.filter("since.cities", lambda first: first <= at))
    state = (F.when(F.col("cities") > 0, F.lit("stored"))
             .when(F.col("since.rows") <= at, F.lit("no_watched_city")).otherwise(F.lit("no_data")))
    return pages.withColumn("cities", cities).select(
        "refresh_id", state.alias("state"), "cities", F.lit(None).cast("long").alias("messages_seen"),
        F.lit(None).cast("string").alias("last_event_local"))


def board_page_status(spark: SparkSession, folder: str) -> DataFrame:
    """What each dashboard refresh could show.

    From the stream: ``live`` rows, or ``waiting`` for a watched city.  From the archive: ``stored`` rows,
    ``no_watched_city`` where it has only other rows, or ``no_data``.
    """
    log = refreshes(spark, folder).withColumn("source", board_source(F.col("use_stream_flag")))
    live = _live_pages(log.where("source = 'live'"), accepted_readings(topic(spark, folder), ["city"]))
    return live.unionByName(_stored_pages(log.where("source = 'stored'"), archive_listing(spark, folder)))
