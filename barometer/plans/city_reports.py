"""Temperature reports per city by event time: sensor checks, restated daily reports and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer import presets
from barometer.functions.clock import local_to_utc
from barometer.operators.board import watchlist_frame
from barometer.operators.messages import accepted_readings
from barometer.plans.common import topic

# Sums of temperatures are kept in whole millionths of a degree, so they are
# exact and equal temperatures have a deviation of exactly zero.
_UNIT = 1_000_000


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an event time and a temperature, but for the default reading."""
    r = accepted_readings(topic(spark, folder), ["CityName", "city", "event_ts", "Temperature", "Humidity"])
    default = presets.DEFAULT_READING
    is_default = ((F.col("CityName") == default["CityName"]) & (F.col("Temperature") == default["Temperature"])
                  & F.col("Humidity").eqNullSafe(F.lit(float(default["Humidity"]))))
    return r.where(F.col("event_ts").isNotNull() & F.col("Temperature").isNotNull() & ~is_default)


def _possible(temperature: Column) -> Column:
    return temperature.between(*presets.TEMPERATURE_RANGE)


def trailing_day_sums(r: DataFrame) -> DataFrame:
    """Per city and event second: number, sum and sum of squares of the possible temperatures of the day before.

    The day before runs from 24 hours earlier (included) to the second itself
    (excluded).  Rows are first reduced to one per city and second.  Each of
    these counts in its own date and, as context, in the next one.  The day
    before is then the own date's part up to the second, plus the context's
    part from the same time of day on.  Both are running sums, and no task
    holds more than the seconds of two days, however many readings a city has.
    """
    units = F.when(_possible(F.col("Temperature")), F.round(F.col("Temperature") * _UNIT).cast("long"))
    per_second = r.groupBy("city", "event_ts").agg(
        F.count(units).alias("n"), F.coalesce(F.sum(units), F.lit(0)).alias("s"),
        F.coalesce(F.sum(units.cast("decimal(18,0)") * units.cast("decimal(18,0)")), F.lit(0))
        .cast("decimal(38,0)").alias("q"))
    dated = per_second.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    ).withColumn("day", F.date_add(F.to_date("event_ts"), F.col("ahead")))
    clock = F.unix_seconds("event_ts") - F.unix_seconds(F.date_trunc("day", "event_ts"))
    dated = dated.withColumn("clock", clock)
    bucket = Window.partitionBy("city", "day")
    before = bucket.orderBy("clock").rangeBetween(Window.unboundedPreceding, -1)
    onward = bucket.orderBy(F.col("clock").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        own = F.sum(F.when(F.col("ahead") == 0, F.col(name))).over(before)
        context = F.sum(F.when(F.col("ahead") == 1, F.col(name))).over(onward)
        return F.coalesce(own, F.lit(0)) + F.coalesce(context, F.lit(0))

    sums = dated.select("city", "event_ts", "ahead", *[total(c).alias(c) for c in ("n", "s", "q")])
    return sums.where(F.col("ahead") == 0).drop("ahead")


def mean_and_deviation() -> tuple[Column, Column]:
    """Mean and standard deviation in degrees from ``n``, ``s`` and ``q``; null without readings.

    Squares are taken around the mean's whole units, in decimals, so that neither their number nor their size costs accuracy.
    """
    some, n = F.col("n") > 0, F.col("n")
    centre = F.when(some, F.floor(F.col("s") / n)).cast("decimal(18,0)")
    rest = F.col("s").cast("decimal(19,0)") - centre * n.cast("decimal(15,0)")
    around = F.col("q") - centre * (F.col("s").cast("decimal(19,0)") + rest)
    variance = around.cast("double") / n - F.pow(rest.cast("double") / n, 2)
    return (F.when(some, F.col("s") / n / _UNIT).alias("mean"),
            F.when(some, F.sqrt(F.greatest(variance, F.lit(0.0))) / _UNIT).alias("deviation"))


def abnormal_temperatures(spark: SparkSession, folder: str, min_earlier: int = 10, deviations: float = 3.0) -> DataFrame:
    """Temperatures that are impossible, or far from what the same city showed in the day before.

    A temperature deviates if it differs from the mean of at least
    ``min_earlier`` earlier ones by more than ``deviations`` standard deviations.
    """
    r = _measured(spark, folder)
    seen = trailing_day_sums(r).select("city", "event_ts", F.col("n").alias("earlier"), *mean_and_deviation())
    far = (F.col("earlier") >= min_earlier) & (
        F.abs(F.col("Temperature") - F.col("mean")) > deviations * F.col("deviation"))
    reason = F.when(~_possible(F.col("Temperature")), F.lit("impossible")).when(far, F.lit("deviates"))
    flagged = r.join(seen, ["city", "event_ts"]).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("partition", "offset", "city", F.col("event_ts").alias("event_time"),
                          F.col("Temperature").alias("temperature"), "reason", "earlier", "mean", "deviation")


def daily_report_restatements(spark: SparkSession, folder: str, publish_hour: int = 1,
                              zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Daily city reports that readings arriving after publication changed, before and after.

    A local day's report is published at ``publish_hour`` of the following day.
    """
    r = accepted_readings(topic(spark, folder), ["city", "event_ts", "Temperature"])
    r = r.where(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))
    due = F.date_add("day", 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(publish_hour))
    in_time = F.col("timestamp") < local_to_utc(due, zone)
    reports = r.groupBy("city", "day").agg(
        F.count(F.when(in_time, 1)).alias("readings_published"),
        F.count(F.lit(1)).alias("readings_final"),
        F.avg(F.when(in_time, F.col("Temperature"))).alias("mean_published"),
        F.avg("Temperature").alias("mean_final"))
    return reports.where(F.col("readings_final") > F.col("readings_published"))


def temperature_forecast(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2024, 4, 24),
                         days: int = 7) -> DataFrame:
    """Hourly temperature forecast of each watched city for ``days`` days from the local time ``start``.

    Each city's hourly means before ``start`` give a linear trend and, for each
    hour of the day, the mean distance from it; the forecast continues both.
    An hour of the day never seen takes the trend alone.
    """
    r = _measured(spark, folder).where(_possible(F.col("Temperature")))
    hourly = (r.join(F.broadcast(watchlist_frame(spark)), "city")
              .groupBy("city", F.date_trunc("hour", "event_ts").alias("hour"))
              .agg(F.avg("Temperature").alias("actual")))
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp")
    age = (F.unix_seconds("hour") - F.unix_seconds(begin)) / 86400
    past = hourly.where(F.col("hour") < begin).withColumn("age", age)
    trend = past.groupBy("city").agg(
        F.coalesce(F.regr_slope("actual", "age"), F.lit(0.0)).alias("slope"),
        F.avg("actual").alias("level"), F.avg("age").alias("centre"))
    on_trend = F.col("level") + F.col("slope") * (F.col("age") - F.col("centre"))
    cycle = (past.join(trend, "city").groupBy("city", F.hour("hour").alias("clock"))
             .agg(F.avg(F.col("actual") - on_trend).alias("swing")))
    hours = F.sequence(begin, begin + F.make_dt_interval(hours=F.lit(24 * days - 1)), F.expr("INTERVAL 1 HOUR"))
    ahead = trend.withColumn("hour", F.explode(hours)).withColumn("age", age).withColumn("clock", F.hour("hour"))
    forecast = on_trend + F.coalesce("swing", F.lit(0.0))
    return (ahead.join(cycle, ["city", "clock"], "left")
            .select("city", "hour", forecast.alias("forecast"))
            .join(hourly.where(F.col("hour") >= begin), ["city", "hour"], "left"))
