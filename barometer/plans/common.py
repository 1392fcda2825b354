"""Shared inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barometer import schemas
from barometer.session import pin_utc
from barometer.sources.tables import read_refreshes, read_responses, read_table, read_topic


def topic(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_topic(spark, folder)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_responses(spark, folder)


def refreshes(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_refreshes(spark, folder)


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The archive folder's binary listing, as captured in the ``archive_files`` table."""
    pin_utc(spark)
    return read_table(spark, folder, "archive_files", schemas.FILE_LISTING)
