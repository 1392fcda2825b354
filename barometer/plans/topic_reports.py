"""Reports over the message topic, computed in batch from the captured stream.

Each function reads ``topic_messages`` from ``folder``.  "Accepted" messages
are those the live path takes (see ``operators.messages``); copies of one
message are removed where they could change a count, and left in place where
the aggregate is insensitive to them (max, min, latest, distinct), which
spares a full shuffle of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets
from barometer.functions.clock import (
    WALL_CLOCK_SHAPE,
    ambiguous_local_time,
    local_text,
    local_to_utc,
    nonexistent_local_time,
)
from barometer.functions.names import canonical_city
from barometer.operators.latest import latest_by, top_n_by
from barometer.operators.messages import (
    ARRIVAL,
    accepted_readings,
    decoded,
    is_accepted,
    unique_messages,
    value_kind,
)
from barometer.operators.sequences import consecutive_pairs, prior_max, sequence_numbers
from barometer.plans.common import topic

WATCHED = [name for name, _ in presets.WATCHLIST]


def _seconds(ts):
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def classify_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every message value (all topics), to size and route decode failures."""
    d = decoded(topic(spark, folder), topic=None)
    out = d.select(
        "topic", "partition", "offset",
        value_kind(F.col("text"), F.col("payload"), F.col("value")).alias("kind"),
        F.length("value").cast("int").alias("value_bytes"),
    )
    return out.distinct()


def canonical_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw city name on the topic, its canonical name and message count."""
    r = accepted_readings(topic(spark, folder), ["CityName"])
    counts = r.groupBy(F.col("CityName").alias("raw_name")).agg(F.count(F.lit(1)).alias("messages"))
    return counts.select("raw_name", canonical_city(F.col("raw_name")).alias("canonical"), "messages")


def alias_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw spelling under its canonical name, with counts and share of the canonical name."""
    names = canonical_city_names(spark, folder)
    per_city = names.groupBy("canonical").agg(F.sum("messages").alias("_total"))
    return (names.join(per_city, "canonical")
            .select(F.col("canonical").alias("city"), "raw_name", "messages",
                    (F.col("messages") / F.col("_total")).alias("share")))


def near_miss_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names that look like a watched city but do not map to one."""
    names = canonical_city_names(spark, folder)
    folded = F.lower(F.col("raw_name"))
    looks = folded.contains("rabat") | folded.contains("casa") | folded.contains("marr")
    return (names.where(~F.col("canonical").isin(*WATCHED) & looks)
            .select("raw_name", "canonical", "messages"))


def readings_per_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings per canonical city and local event date, and how many were defaults."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts", "Temperature", "Humidity"])
    default = presets.DEFAULT_READING
    is_default = (F.col("Temperature") == default["Temperature"]) & (F.col("Humidity") == default["Humidity"])
    return (r.where(F.col("event_ts").isNotNull())
            .groupBy("city", F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(is_default, 1)).alias("defaults")))


def hourly_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and humidity statistics per canonical city and local event hour."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts", "Temperature", "Humidity"])
    return (r.where(F.col("event_ts").isNotNull())
            .groupBy("city", F.date_trunc("hour", "event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("Temperature").alias("min_temperature"),
                 F.max("Temperature").alias("max_temperature"),
                 F.avg("Temperature").alias("mean_temperature"),
                 F.avg("Humidity").alias("mean_humidity")))


def city_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily highest and lowest temperature per watched city, with when each was observed.

    Ties go to the earliest event time; both extremes come from one
    partial aggregation of ``min(struct)``.
    """
    r = accepted_readings(topic(spark, folder), ["city", "event_ts", "event_text", "Temperature"],
                          dedupe=False)
    r = r.where(F.col("city").isin(*WATCHED) & F.col("event_ts").isNotNull()
                & F.col("Temperature").isNotNull())
    agg = r.groupBy("city", F.to_date("event_ts").alias("day")).agg(
        F.min(F.struct((-F.col("Temperature")).alias("neg"), F.col("event_ts"), F.col("event_text"))).alias("hi"),
        F.min(F.struct(F.col("Temperature"), F.col("event_ts"), F.col("event_text"))).alias("lo"),
    )
    return agg.select(
        "city", "day",
        (-F.col("hi.neg")).alias("max_temperature"), F.col("hi.event_text").alias("max_at"),
        F.col("lo.Temperature").alias("min_temperature"), F.col("lo.event_text").alias("min_at"),
    )


def reading_gaps(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Periods longer than ``gap_minutes`` without a reading, per watched city, by event time."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"], dedupe=False)
    times = (r.where(F.col("city").isin(*WATCHED) & F.col("event_ts").isNotNull())
             .select("city", "event_ts").distinct())
    pairs = consecutive_pairs(times, ["city"], "event_ts", F.date_trunc("day", "event_ts"))
    seconds = F.unix_seconds("next") - F.unix_seconds("prev")
    return (pairs.where(seconds > gap_minutes * 60)
            .select("city", F.col("prev").alias("gap_start"), F.col("next").alias("gap_end"),
                    F.floor(seconds / 60).cast("long").alias("minutes")))


def stale_keys(spark: SparkSession, folder: str, max_age_hours: int = 24) -> DataFrame:
    """Cities and stations whose newest reading is over ``max_age_hours`` behind the newest overall."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"], dedupe=False)
    last = r.where(F.col("event_ts").isNotNull()).groupBy("city").agg(F.max("event_ts").alias("last_seen"))
    newest = last.select(F.max("last_seen")).scalar()
    behind = F.unix_seconds(newest) - F.unix_seconds("last_seen")
    return (last.where(behind > max_age_hours * 3600)
            .select("city", "last_seen", F.floor(behind / 3600).cast("long").alias("hours_behind")))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same city, and how far behind they are."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts", "event_text"], dedupe=False)
    r = r.where(F.col("event_ts").isNotNull()).withColumn("minute", F.date_trunc("minute", "timestamp"))
    # One shuffle by (city, arrival minute) serves both the copy removal and
    # the ordered scan inside each minute.
    r = r.repartition("city", "minute").distinct()
    scanned = prior_max(r, ["city"], list(ARRIVAL), F.col("event_ts"), F.col("minute"), out="newest_before")
    behind = F.unix_seconds("newest_before") - F.unix_seconds("event_ts")
    return (scanned.where(F.col("event_ts") < F.col("newest_before"))
            .select("partition", "offset", "city", F.col("event_text").alias("event_time"),
                    behind.cast("long").alias("behind_seconds")))


def live_vs_stored_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched city: the message the live board shows versus the time-ordered board's."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"], dedupe=False)
    r = r.where(F.col("city").isin(*WATCHED))
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    by_time = F.when(F.col("event_ts").isNotNull(), F.struct(F.col("event_ts"), *[F.col(c) for c in ARRIVAL]))
    agg = r.groupBy("city").agg(F.max(arrival).alias("live"), F.max(by_time).alias("timed"))
    same = (F.col("live.partition") == F.col("timed.partition")) & (F.col("live.offset") == F.col("timed.offset"))
    return agg.select(
        "city",
        F.col("live.partition").alias("live_partition"), F.col("live.offset").alias("live_offset"),
        F.col("timed.partition").alias("time_partition"), F.col("timed.offset").alias("time_offset"),
        (~F.coalesce(same, F.lit(False))).alias("differs"),
    )


def current_reading_all_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading by event time of every canonical city or station."""
    r = accepted_readings(topic(spark, folder),
                          ["city", "event_ts", "event_text", "Temperature", "Humidity"], dedupe=False)
    best = latest_by(r.where(F.col("event_ts").isNotNull()), ["city"],
                     ["event_ts", *ARRIVAL], ["event_text", "Temperature", "Humidity", "partition", "offset"])
    return best.select("city", F.col("event_text").alias("event_time"), "Temperature", "Humidity",
                       "partition", "offset")


def recent_readings_per_key(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` newest readings by event time of every canonical city or station."""
    r = accepted_readings(topic(spark, folder),
                          ["city", "event_ts", "event_text", "Temperature", "Humidity"])
    r = r.where(F.col("event_ts").isNotNull())
    order = [F.col("event_ts").desc(), *[F.col(c).desc() for c in ARRIVAL]]
    top = top_n_by(r, ["city"], order, n)
    return top.select("city", F.col("rank").cast("int").alias("rank"), F.col("event_text").alias("event_time"),
                      "Temperature", "Humidity", "partition", "offset")


def first_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per local event date, how many cities and stations reported for the first time."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"], dedupe=False)
    first = r.where(F.col("event_ts").isNotNull()).groupBy("city").agg(F.min("event_ts").alias("first"))
    return first.groupBy(F.to_date("first").alias("day")).agg(F.count(F.lit(1)).alias("new_keys"))


def distinct_cities_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raw names reporting per local event date (HyperLogLog++)."""
    r = accepted_readings(topic(spark, folder), ["CityName", "event_ts"], dedupe=False)
    return (r.where(F.col("event_ts").isNotNull())
            .groupBy(F.to_date("event_ts").alias("day"))
            .agg(F.approx_count_distinct("CityName", rsd).alias("distinct_names")))


def key_skew_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` raw names with the most accepted messages and their share of all traffic."""
    r = accepted_readings(topic(spark, folder), ["CityName"])
    counts = r.groupBy(F.col("CityName").alias("raw_name")).agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    top = top_n_by(counts, [], [F.col("messages").desc(), F.col("raw_name").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "raw_name", "messages",
                      (F.col("messages") / total).alias("share"))


def _quantile_report(r: DataFrame, value: str, probs: dict[str, float], accuracy: int) -> DataFrame:
    r = r.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    agg = r.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return agg.select("city", "readings", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def arrival_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of delivery lag (event instant to message time) per city."""
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"])
    instant = local_to_utc(F.col("event_ts"))
    r = r.withColumn("lag", _seconds(F.col("timestamp")) - _seconds(instant))
    return _quantile_report(r, "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def temperature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile temperature per canonical city."""
    r = accepted_readings(topic(spark, folder), ["city", "Temperature"])
    return _quantile_report(r, "Temperature", {"median": 0.5, "p95": 0.95}, accuracy)


def measure_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Physically impossible or missing measures per canonical city."""
    r = accepted_readings(topic(spark, folder), ["city", "Temperature", "Humidity"])
    lo_t, hi_t = presets.TEMPERATURE_RANGE
    lo_h, hi_h = presets.HUMIDITY_RANGE
    t, h = F.col("Temperature"), F.col("Humidity")
    return r.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when((t < lo_t) | (t > hi_t), 1)).alias("bad_temperature"),
        F.count(F.when((h < lo_h) | (h > hi_h), 1)).alias("bad_humidity"),
        F.count(F.when(t.isNull() | h.isNull(), 1)).alias("null_measure"),
    )


def invalid_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings whose event time is missing or does not parse, with the reason."""
    r = accepted_readings(topic(spark, folder), ["time_type", "event_text", "event_ts"])
    kind, text = F.col("time_type"), F.col("event_text")
    reason = (F.when(kind.isNull() | (kind == "VOID"), F.lit("missing"))
              .when(kind != "STRING", F.lit("not_text"))
              .when(text == "", F.lit("empty"))
              .when(text.rlike(WALL_CLOCK_SHAPE), F.lit("impossible_date"))
              .otherwise(F.lit("bad_format")))
    return (r.where(F.col("event_ts").isNull())
            .select("partition", "offset", text.alias("raw_time"), reason.alias("reason")))


def ambiguous_local_times(spark: SparkSession, folder: str, zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Readings whose local event time occurs twice or never in the display zone."""
    r = accepted_readings(topic(spark, folder), ["event_ts", "event_text"])
    wall = F.col("event_ts")
    kind = (F.when(nonexistent_local_time(wall, zone), F.lit("nonexistent"))
            .when(ambiguous_local_time(wall, zone), F.lit("ambiguous")))
    return (r.where(wall.isNotNull()).select("partition", "offset", F.col("event_text").alias("event_time"),
                                             kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def creation_time_to_utc(spark: SparkSession, folder: str, zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """True UTC instant of every reading's local event time."""
    r = accepted_readings(topic(spark, folder), ["event_ts", "event_text"])
    return (r.where(F.col("event_ts").isNotNull())
            .select("partition", "offset", F.col("event_text").alias("event_time"),
                    local_to_utc(F.col("event_ts"), zone).alias("event_utc")))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Message values sent more than once, the earliest copy and the number of copies."""
    m = unique_messages(topic(spark, folder).select("topic", "partition", "offset", "timestamp", "value"))
    m = m.where(F.col("value").isNotNull())
    agg = m.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*[F.col(c) for c in ARRIVAL])).alias("first"),
    )
    return agg.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        "copies", F.length("value").cast("int").alias("value_bytes"))


def offset_gaps(spark: SparkSession, folder: str, bucket_size: int = 1_000_000) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    offsets = topic(spark, folder).select("topic", "partition", "offset").distinct()
    pairs = consecutive_pairs(offsets, ["topic", "partition"], "offset",
                              F.floor(F.col("offset") / bucket_size))
    return (pairs.where(F.col("next") - F.col("prev") > 1)
            .select("topic", "partition", (F.col("prev") + 1).alias("gap_from"),
                    (F.col("next") - 1).alias("gap_to"),
                    (F.col("next") - F.col("prev") - 1).alias("missing")))


def messages_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset and time ranges, and how many the live path accepts."""
    m = topic(spark, folder).select("topic", "partition", "offset", "timestamp", "value")
    d = decoded(m, topic=None).select("topic", "partition", "offset", "timestamp",
                                      F.coalesce(is_accepted(F.col("text"), F.col("payload")), F.lit(False)).alias("ok"))
    d = d.distinct()
    return d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
    )


def live_rows_normalized(spark: SparkSession, folder: str, zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Each accepted message as a normalised live row with a local receive stamp."""
    r = accepted_readings(topic(spark, folder),
                          ["CityName", "Temperature", "Humidity", "CreationTime", "CreationDate"])
    return r.select("CityName", "Temperature", "Humidity", "CreationTime", "CreationDate",
                    "partition", "offset", local_text(F.col("timestamp"), zone).alias("received_local"))


def late_rate_by_arrival_hour(spark: SparkSession, folder: str, late_after_minutes: int = 60,
                              zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Per canonical city and arrival hour (UTC), the share of readings delivered late.

    A reading is late when its message timestamp is more than
    ``late_after_minutes`` after the true instant of its event time.
    Readings without a usable event time are counted but never late.
    """
    r = accepted_readings(topic(spark, folder), ["city", "event_ts"])
    lag = _seconds(F.col("timestamp")) - _seconds(local_to_utc(F.col("event_ts"), zone))
    agg = r.groupBy("city", F.date_trunc("hour", "timestamp").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(lag > late_after_minutes * 60, 1)).alias("late"))
    return agg.withColumn("late_share", F.col("late") / F.col("readings"))


def default_reading_streaks(spark: SparkSession, folder: str, min_length: int = 2) -> DataFrame:
    """Runs of consecutive default readings per topic partition, to date API outages.

    The publisher substitutes a fixed reading when the weather API fails.
    Among accepted readings of one partition in arrival order, each maximal
    run of at least ``min_length`` default readings is one row: its first and
    last message, length and time span.  Runs are found as islands: a
    reading's position among all readings minus its position among default
    readings is constant along a run.  Both positions are bucketed by
    arrival minute, so a partition carrying most of the traffic is still
    numbered in parallel.
    """
    d = presets.DEFAULT_READING
    r = accepted_readings(topic(spark, folder), ["CityName", "Temperature", "Humidity"])
    r = r.withColumn("is_default", (F.col("CityName") == d["CityName"])
                     & (F.col("Temperature") == d["Temperature"]) & (F.col("Humidity") == d["Humidity"]))
    minute = F.date_trunc("minute", "timestamp")
    numbered = sequence_numbers(r, ["partition"], ["timestamp", "offset"], minute, "seq")
    defaults = sequence_numbers(numbered.where("is_default"), ["partition"], ["timestamp", "offset"],
                                minute, "default_seq")
    runs = defaults.groupBy("partition", (F.col("seq") - F.col("default_seq")).alias("island")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(F.struct("timestamp", "offset")).alias("first"),
        F.max(F.struct("timestamp", "offset")).alias("last"))
    return runs.where(F.col("readings") >= min_length).select(
        "partition", F.col("first.offset").alias("first_offset"), F.col("last.offset").alias("last_offset"),
        "readings", F.col("first.timestamp").alias("started_at"), F.col("last.timestamp").alias("ended_at"))
