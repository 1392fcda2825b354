"""Reports over the raw weather API calls made by the poller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets
from barometer.functions.clock import local_text
from barometer.functions.names import canonical_city
from barometer.functions.payload import as_number
from barometer.operators.messages import archive_rows
from barometer.operators.responses import (
    is_complete,
    published_readings,
    returned_name,
    unique_responses,
    with_outcome,
)
from barometer.plans.common import responses
from barometer.session import new_work_dir, pin_utc
from barometer.streaming.sinks import write_topic
from barometer.streaming.topic_log import TopicLog

#: Fields of a published reading.
PUBLISHED = "CityName string, Temperature double, Humidity double, CreationTime string"


def extract_response_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Name, temperature and humidity of each successful response, flagging incomplete bodies."""
    r = unique_responses(with_outcome(responses(spark, folder))).where(F.col("status_code") == 200)
    obj = F.col("is_object")
    return r.select(
        "response_id",
        F.when(obj, returned_name()).alias("name"),
        F.when(obj, as_number(F.col("_temp"))).alias("temp"),
        F.when(obj, as_number(F.col("_hum"))).alias("humidity"),
        is_complete().alias("complete"),
    )


def local_time_stamp(spark: SparkSession, folder: str, zone: str = presets.DISPLAY_ZONE) -> DataFrame:
    """Each call's receive instant as wall-clock text in the display zone."""
    r = unique_responses(responses(spark, folder).select("response_id", "fetched_at"))
    return r.select("response_id", local_text(F.col("fetched_at"), zone).alias("local_time"))


def requested_vs_returned_city(spark: SparkSession, folder: str) -> DataFrame:
    """Requested city versus the name the API returned, with whether both are the same city."""
    r = unique_responses(with_outcome(responses(spark, folder))).where(F.col("status_code") == 200)
    r = r.where(F.col("is_object") & (F.col("_name_kind") == "STRING"))
    pairs = (r.select("requested_city", returned_name().alias("returned_name"))
             .groupBy("requested_city", "returned_name").agg(F.count(F.lit(1)).alias("responses")))
    same = canonical_city(F.col("requested_city")) == canonical_city(F.col("returned_name"))
    return pairs.withColumn("same_canonical", same)


def response_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of calls by outcome: ok, http_error, no_response, bad_body, incomplete."""
    r = unique_responses(with_outcome(responses(spark, folder)))
    return (r.groupBy(F.to_date("fetched_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("responses")))


def default_rows_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested city, how many published readings were the fixed default reading."""
    r = unique_responses(with_outcome(responses(spark, folder)))
    agg = r.groupBy("requested_city").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("outcome") != "ok", 1)).alias("defaults"))
    return agg.withColumn("default_share", F.col("defaults") / F.col("responses"))


def publish_readings(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """One JSON reading message per API response, the default reading for failed calls.

    The messages are appended to the topic (files transport, keyless); the
    returned frame is the typed view of what was published.
    """
    r = published_readings(responses(spark, folder))
    target = topic_folder or new_work_dir(spark, "published_topic")
    write_topic(r.select(F.lit(None).cast("binary").alias("key"), "value"), target)
    return r.select("response_id", "CityName", "Temperature", "Humidity", "CreationTime", "is_default")


def publish_in_runs(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """API responses published to one topic in a run for each UTC month, oldest first, and read back from it.

    Each run is made twice, as a scheduler does that did not hear of its end. The second one finds the month on
    the topic and adds nothing.
    """
    pin_utc(spark)
    calls = responses(spark, folder)
    topic_log = TopicLog(spark, topic_folder or new_work_dir(spark, "published_topic"))
    month_of = F.date_format("fetched_at", "yyyy-MM")
    for (month,) in calls.select(month_of.alias("month")).distinct().orderBy("month").collect():
        readings = published_readings(calls.where(month_of == month))
        for _ in range(2):
            topic_log.publish(readings.select(F.lit(None).cast("binary").alias("key"), "value"), month, presets.TOPIC)
    sent = topic_log.messages()
    reading = F.from_json(F.col("value").cast("string"), PUBLISHED)
    return sent.select("partition", "offset", reading.alias("r")).select("partition", "offset", "r.*")


def publish_then_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What each API response becomes once published and decoded by the archive job."""
    published = published_readings(responses(spark, folder))
    msgs = published.select(F.col("response_id").alias("offset"),
                            F.lit(0).alias("partition"), "value")
    archived = archive_rows(msgs)
    return archived.select(F.col("offset").alias("response_id"), "CityName", "Temperature", "Humidity",
                           "CreationTime", "CreationDate")
