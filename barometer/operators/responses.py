"""Weather API responses: outcome, extracted fields and the published message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barometer import presets
from barometer.functions.clock import local_text
from barometer.functions.payload import as_number, as_string, kind_of, payload_field, payload_is_object, strict_payload


# The body fields the poller reads, typed exactly as JSON values.
BODY_FIELDS = ("name", "main")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Responses with their body fields staged once and the call's outcome.

    One strict ``from_json`` pass per body reads only ``name`` and ``main``.
    The bodies themselves, which run to kilobytes, are left out.  Added columns: ``is_object``, ``_name``,
    ``_temp``, ``_hum`` (variants), ``_name_kind`` and ``outcome``.
    """
    body = F.col("body")
    staged = responses.withColumn("_body", strict_payload(body, BODY_FIELDS))
    staged = staged.select(
        "*",
        payload_is_object(body, F.col("_body")).alias("is_object"),
        payload_field(F.col("_body"), "name").alias("_name"),
        payload_field(F.col("_body"), "main").alias("_main"),
    ).drop("_body", "body")
    staged = staged.select(
        "*",
        kind_of(F.col("_name")).alias("_name_kind"),
        kind_of(F.col("_main")).alias("_main_kind"),
        F.try_variant_get(F.col("_main"), "$.temp", "variant").alias("_temp"),
        F.try_variant_get(F.col("_main"), "$.humidity", "variant").alias("_hum"),
    )
    return staged.drop("_main").withColumn("outcome", outcome(F.col("status_code")))


def is_complete() -> Column:
    """A string ``name`` and an object ``main`` holding keys ``temp`` and ``humidity``."""
    complete = (F.col("is_object") & (F.col("_name_kind") == "STRING")
                & F.col("_main_kind").startswith("OBJECT")
                & F.col("_temp").isNotNull() & F.col("_hum").isNotNull())
    # An absent field types as null; the test must still be false, not null.
    return F.coalesce(complete, F.lit(False))


def outcome(status: Column) -> Column:
    """no_response, http_error, bad_body, incomplete or ok, over staged body columns."""
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(status != 200, F.lit("http_error"))
            .when(~F.col("is_object"), F.lit("bad_body"))
            .when(~is_complete(), F.lit("incomplete"))
            .otherwise(F.lit("ok")))


def returned_name() -> Column:
    """The body's ``name`` when it is a JSON string."""
    return as_string(F.col("_name"), F.col("_name_kind"))


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response id (a call logged twice is one call).

    Apply it after ``with_outcome``, so that no bodies are shuffled.
    """
    return responses.dropDuplicates(["response_id"])


def published_readings(responses: DataFrame, zone: str = presets.DISPLAY_ZONE,
                       default: dict = presets.DEFAULT_READING) -> DataFrame:
    """The reading published for each response id, and its JSON message value.

    A complete successful response gives its own values; every other outcome
    gives the default reading.  Typed columns hold the measures as doubles
    (non-numbers null); the message carries the measures exactly as sent and
    keeps null fields.
    """
    r = unique_responses(with_outcome(responses))
    ok = F.col("outcome") == "ok"
    stamp = local_text(F.col("fetched_at"), zone)
    default_temp = F.try_parse_json(F.lit(repr(float(default["Temperature"]))))
    default_hum = F.try_parse_json(F.lit(str(default["Humidity"])))
    message = F.struct(
        F.when(ok, returned_name()).otherwise(F.lit(default["CityName"])).alias("CityName"),
        F.when(ok, F.col("_temp")).otherwise(default_temp).alias("Temperature"),
        F.when(ok, F.col("_hum")).otherwise(default_hum).alias("Humidity"),
        stamp.alias("CreationTime"),
    )
    return r.select(
        "response_id",
        F.when(ok, returned_name()).otherwise(F.lit(default["CityName"])).alias("CityName"),
        F.when(ok, as_number(F.col("_temp"))).otherwise(F.lit(float(default["Temperature"]))).alias("Temperature"),
        F.when(ok, as_number(F.col("_hum"))).otherwise(F.lit(float(default["Humidity"]))).alias("Humidity"),
        stamp.alias("CreationTime"),
        (~ok).alias("is_default"),
        F.encode(F.to_json(message, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
