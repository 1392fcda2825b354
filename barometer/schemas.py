"""Schemas of the data this library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a message as a stream source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Envelope of a relayed message, with the request that it answers.
RELAY = T.StructType([
    *ENVELOPE.fields,
    T.StructField("request_id", T.LongType()),
    T.StructField("producer", T.StringType()),
])

# Typed payload of a reading message, as the archive job decodes it.
READING = T.StructType([
    T.StructField("CityName", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.IntegerType()),
    T.StructField("CreationTime", T.StringType()),
])

# An archive row as the catalog table and file readers expose it.
ARCHIVE_ROW = T.StructType([
    T.StructField("CityName", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.IntegerType()),
    T.StructField("CreationTime", T.StringType()),
    T.StructField("CreationDate", T.StringType()),
])

ARCHIVE_DDL = ("CityName STRING, Temperature DOUBLE, Humidity INT, "
               "CreationTime STRING, CreationDate STRING")

# An archive row as the streaming job writes it.
ARCHIVE_WRITE = T.StructType(READING.fields + [T.StructField("CreationDate", T.TimestampType())])

# One raw weather API call.
RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_city", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# A binary file listing, as the binaryFile source returns it.
FILE_LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# One dashboard refresh.
REFRESH = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("refreshed_at", T.TimestampType()),
    T.StructField("use_stream_flag", T.StringType()),
])
