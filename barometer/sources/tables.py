"""Batch readers for stored tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barometer import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_topic(spark: SparkSession, folder: str, name: str = "topic_messages") -> DataFrame:
    """Messages of a topic captured as a table of stream envelopes."""
    return read_table(spark, folder, name, schemas.ENVELOPE)


def read_responses(spark: SparkSession, folder: str, name: str = "api_responses") -> DataFrame:
    """Raw weather API calls, read with an explicit schema."""
    return read_table(spark, folder, name, schemas.RESPONSE)


def read_refreshes(spark: SparkSession, folder: str, name: str = "board_refreshes") -> DataFrame:
    """The dashboard refresh log."""
    return read_table(spark, folder, name, schemas.REFRESH)
