"""Small helpers shared by the corpus operators: column names, null texts and Arrow text buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer.session import new_work_dir


def fresh(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it (Spark ignores case in names)."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def key_remainder(key: str, modulus: int) -> Column:
    """CRC-32 of a key written as text, modulo ``modulus``: a stable split of rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array in one buffer, and len + 1 offsets into it; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the cluster's shared checkpoint storage and read it back.

    Later steps then read the files instead of computing the frame again, also after an executor
    is lost.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
