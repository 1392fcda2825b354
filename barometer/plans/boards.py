"""The board: the current reading of each watched city under its canonical name.

Two notions of "current" are kept apart on purpose.  The live board takes
the reading that *arrived* last (arrival order is timestamp, partition,
offset); the stored board takes the greatest event time (CreationTime
text).  The "name order" variants apply the dashboard's name-order alias
rule, where the alphabetically greatest raw spelling wins among aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer import presets
from barometer.functions.clock import event_date
from barometer.functions.names import canonical_city
from barometer.operators.board import in_watchlist_order
from barometer.operators.board import metric_series as to_series
from barometer.operators.board import watched
from barometer.operators.latest import latest_by
from barometer.operators.messages import ARRIVAL, accepted_readings
from barometer.operators.ranking import global_rank
from barometer.operators.sequences import prior_max
from barometer.plans.common import archive_listing, refreshes, topic
from barometer.sources.archive import part_file_rows, read_archive

WATCHED = [name for name, _ in presets.WATCHLIST]
LIVE_FIELDS = ["CityName", "city", "Temperature", "Humidity", "CreationTime", "CreationDate"]
BOARD_COLUMNS = ["position", "CityName", "CreationDate", "CreationTime", "Humidity", "Temperature"]
_MAX_INT = 2**31 - 1
_MAX_LONG = 2**63 - 1


def _board(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Join latest rows keyed by canonical ``city`` to the watchlist and project the board."""
    b = watched(rows, spark)
    return in_watchlist_order(b.select(
        "position", F.col("city").alias("CityName"), "CreationDate", "CreationTime",
        F.col("Humidity").cast("double").alias("Humidity"), F.col("Temperature").cast("double").alias("Temperature")))


def live_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted live rows (copies left in; every live board step is a max)."""
    return accepted_readings(topic(spark, folder), LIVE_FIELDS, dedupe=False)


def live_board(spark: SparkSession, folder: str) -> DataFrame:
    """Newest arrived reading of each watched city, in watchlist order (batch form)."""
    r = live_readings(spark, folder).where(F.col("city").isin(*WATCHED))
    latest = latest_by(r, ["city"], list(ARRIVAL), ["Temperature", "Humidity", "CreationTime", "CreationDate"])
    return _board(latest, spark)


def live_board_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """Live board under the name-order alias rule: newest per raw name, then greatest raw name."""
    r = live_readings(spark, folder).where(F.col("city").isin(*WATCHED))
    per_name = latest_by(r, ["CityName"], list(ARRIVAL),
                         ["city", "Temperature", "Humidity", "CreationTime", "CreationDate"])
    per_city = latest_by(per_name, ["city"], ["CityName"],
                         ["Temperature", "Humidity", "CreationTime", "CreationDate"])
    return _board(per_city, spark)


def collapse_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per canonical name: its newest arrival and how many raw spellings map to it.

    Reduced per raw name first, so the per-city step sees one row per spelling.
    """
    r = live_readings(spark, folder)
    arrival = [F.col(c) for c in ARRIVAL]
    per_name = r.groupBy("city", "CityName").agg(
        F.max(F.struct(*arrival, F.col("Temperature"), F.col("Humidity"))).alias("best"))
    per_city = per_name.groupBy("city").agg(
        F.max(F.struct(F.col("best"), F.col("CityName"))).alias("top"),
        F.count(F.lit(1)).alias("aliases"))
    return per_city.select("city", F.col("top.CityName").alias("raw_name"),
                           F.col("top.best.Temperature").alias("Temperature"),
                           F.col("top.best.Humidity").alias("Humidity"), "aliases")


def stored_rows(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Archive rows with their canonical city: of the folder's catalog ``table``, else of its usable part files."""
    rows, _ = read_archive(spark, table=table, files=archive_listing(spark, folder), within=folder)
    return rows.withColumn("city", canonical_city(F.col("CityName")))


def _stored_date() -> Column:
    stored = F.col("CreationDate")
    return F.when(F.coalesce(stored, F.lit("")) == "", F.substring("CreationTime", 1, 10)).otherwise(stored)


def stored_board(spark: SparkSession, folder: str, table: str | None = "weather_db.weather_detail_ext") -> DataFrame:
    """Greatest-event-time reading of each watched city from the archive, in watchlist order.

    Ties go to the greater Temperature, then Humidity, then raw name.  No
    row cap is applied.  The archive is read through its catalog table, or
    else from every usable part file.
    """
    r = stored_rows(spark, folder, table).where(F.col("city").isin(*WATCHED) & F.col("CreationTime").isNotNull())
    latest = latest_by(r, ["city"], ["CreationTime", "Temperature", "Humidity", "CityName", "CreationDate"],
                       ["CreationTime", "Temperature", "Humidity", "CreationDate"])
    return _board(latest.withColumn("CreationDate", _stored_date()), spark)


def stored_board_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """Stored board under the name-order alias rule: latest per raw name, then greatest raw name."""
    r = stored_rows(spark, folder).where(
        F.col("city").isin(*WATCHED) & F.col("CityName").isNotNull() & F.col("CreationTime").isNotNull())
    per_name = latest_by(r, ["CityName"], ["CreationTime", "Temperature", "Humidity", "CreationDate"],
                         ["city", "CreationTime", "Temperature", "Humidity", "CreationDate"])
    per_city = latest_by(per_name, ["city"], ["CityName"],
                         ["CreationTime", "Temperature", "Humidity", "CreationDate"])
    return _board(per_city.withColumn("CreationDate", _stored_date()), spark)


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """The stored board as one numeric series per measure, for charting."""
    return to_series(stored_board(spark, folder))


def sort_latest_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Latest archived reading of every raw name, ranked by raw name (code-point order)."""
    rows = part_file_rows(archive_listing(spark, folder))
    r = rows.where(F.col("CityName").isNotNull() & F.col("CreationTime").isNotNull())
    latest = latest_by(r, ["CityName"], ["CreationTime", "Temperature", "Humidity", "CreationDate"],
                       ["Temperature", "Humidity", "CreationTime", "CreationDate"])
    ranked = global_rank(latest, [F.col("CityName").asc()])
    return ranked.select("position", "CityName", "Temperature", "Humidity", "CreationTime", "CreationDate")


def board_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored board as it stood at the end of each local date.

    Each city's best row per day is reduced first; a running max over days
    per city then carries the board forward to days without new rows.
    """
    rows = stored_rows(spark, folder)
    rows = rows.withColumn("day", event_date(F.col("CreationTime"))).where(F.col("day").isNotNull())
    best = F.struct("CreationTime", "Temperature", "Humidity", "CityName")
    daily = (rows.where(F.col("city").isin(*WATCHED))
             .groupBy("city", "day").agg(F.max(best).alias("best")))
    days = rows.select("day").distinct()
    markers = days.select("day", F.explode(F.array(*[F.lit(c) for c in WATCHED])).alias("city"),
                          F.lit(None).cast(daily.schema["best"].dataType).alias("best"))
    running = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = (daily.unionByName(markers)
               .withColumn("board", F.max("best").over(running))
               .groupBy("city", "day").agg(F.max("board").alias("board"))
               .where(F.col("board").isNotNull()))
    out = watched(carried, spark)
    return out.select("day", "position", F.col("city").alias("CityName"),
                      F.col("board.CreationTime").alias("CreationTime"),
                      F.col("board.Temperature").alias("Temperature"),
                      F.col("board.Humidity").cast("double").alias("Humidity"))


def _refresh_probes(spark: SparkSession, folder: str, per_city: bool) -> DataFrame:
    r = refreshes(spark, folder).select("refresh_id", F.col("refreshed_at").alias("timestamp"))
    if per_city:
        r = r.withColumn("city", F.explode(F.array(*[F.lit(c) for c in WATCHED])))
    return r.withColumn("partition", F.lit(_MAX_INT)).withColumn("offset", F.lit(_MAX_LONG).cast("long"))


def board_as_of_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """For each refresh, the live board as of that moment (messages arrived by then)."""
    hits = _board_seen_at_refreshes(spark, folder)
    out = watched(hits, spark)
    return out.select("refresh_id", "position", F.col("city").alias("CityName"),
                      F.col("seen.CreationTime").alias("CreationTime"),
                      F.col("seen.Humidity").alias("Humidity"), F.col("seen.Temperature").alias("Temperature"))


def _board_seen_at_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Per refresh and watched city, the newest arrived message (``seen``) at that moment.

    An as-of join written as one ordered scan: refreshes are inserted into
    each city's arrival order after every message of the same timestamp,
    and pick up the greatest arrival before them (``prior_max``).
    """
    r = live_readings(spark, folder).where(F.col("city").isin(*WATCHED))
    payload = F.struct(*[F.col(c) for c in ARRIVAL], "Temperature", "Humidity", "CreationTime")
    msgs = r.select("city", *ARRIVAL, payload.alias("v"), F.lit(None).cast("long").alias("refresh_id"))
    probes = _refresh_probes(spark, folder, per_city=True).withColumn(
        "v", F.lit(None).cast(msgs.schema["v"].dataType))
    both = msgs.unionByName(probes).withColumn("minute", F.date_trunc("minute", "timestamp"))
    # Minute buckets bound the work per task even for a city with a third of
    # the traffic; the per-bucket summary carries the board across quiet minutes.
    scanned = prior_max(both.repartition("city", "minute"), ["city"], list(ARRIVAL), F.col("v"), F.col("minute"),
                        out="seen")
    return scanned.where(F.col("refresh_id").isNotNull() & F.col("seen").isNotNull()).select(
        "refresh_id", "city", "seen")


def board_flaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per dashboard instance and watched city, how often the shown live reading changed.

    Consecutive refreshes of one instance are compared by the message each
    showed for the city; ``changes`` counts refreshes whose message differs
    from the previous refresh's.  Frequent changes with few new arrivals
    point at producers fighting over a city.  The window runs over one
    instance's refreshes of one city, a dashboard's own refresh log.
    """
    seen = _board_seen_at_refreshes(spark, folder)
    log = refreshes(spark, folder).select("refresh_id", "instance", "refreshed_at")
    shown = log.join(seen, "refresh_id").select(
        "instance", "city", "refreshed_at", "refresh_id",
        F.struct(F.col("seen.partition"), F.col("seen.offset")).alias("message"))
    order = Window.partitionBy("instance", "city").orderBy("refreshed_at", "refresh_id")
    changed = F.col("message") != F.lag("message").over(order)
    flagged = shown.withColumn("changed", F.coalesce(changed, F.lit(False)))
    agg = flagged.groupBy("instance", "city").agg(
        F.count(F.lit(1)).alias("refreshes"),
        F.count(F.when(F.col("changed"), 1)).alias("changes"),
        F.countDistinct("message").alias("messages_shown"))
    return watched(agg, spark).select("instance", "position", F.col("city").alias("CityName"),
                                      "refreshes", "changes", "messages_shown")


def refresh_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """For each refresh, the newest accepted arrival at that moment and its age in seconds."""
    r = accepted_readings(topic(spark, folder), [], dedupe=False)
    msgs = r.select(*ARRIVAL, F.col("timestamp").alias("v"), F.lit(None).cast("long").alias("refresh_id"))
    probes = _refresh_probes(spark, folder, per_city=False).withColumn("v", F.lit(None).cast("timestamp"))
    both = msgs.unionByName(probes).withColumn("minute", F.date_trunc("minute", "timestamp"))
    scanned = prior_max(both.repartition("minute"), [], list(ARRIVAL), F.col("v"), F.col("minute"), out="last_arrival")
    age = F.floor((F.unix_micros("timestamp") - F.unix_micros("last_arrival")) / 1_000_000)
    return (scanned.where(F.col("refresh_id").isNotNull())
            .select("refresh_id", "last_arrival", age.cast("long").alias("age_seconds")))


def board_auto_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The live board when the stream has any accepted reading, else the stored board.

    The choice is a scalar EXISTS subquery, so no driver-side action is needed.
    """
    any_live = live_readings(spark, folder).exists()
    live = live_board(spark, folder).where(any_live).withColumn("source", F.lit("live"))
    stored = stored_board(spark, folder).where(~any_live).withColumn("source", F.lit("stored"))
    return live.unionByName(stored)


def board(spark: SparkSession, folder: str, mode: str = "live") -> DataFrame:
    """The board from the chosen source: ``live`` (stream), ``stored`` (archive) or ``auto``.

    ``auto`` serves the live board when the stream has any accepted reading
    and the stored board otherwise, with a ``source`` column saying which.
    """
    if mode == "live":
        return live_board(spark, folder)
    if mode == "stored":
        return stored_board(spark, folder)
    if mode == "auto":
        return board_auto_mode(spark, folder)
    raise ValueError(f"mode must be 'live', 'stored' or 'auto', not {mode!r}")
