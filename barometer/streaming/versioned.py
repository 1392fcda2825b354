"""Consistent, replay-safe tables written from ``foreachBatch``.

Micro-batch ``N`` writes every table of its version under ``v=N`` and then
appends ``N`` to a commit log; readers use the greatest committed version.
A batch that is replayed after a failure rebuilds the same version from the
same predecessor and overwrites it, so nothing is counted twice, and tables
written together are always read together.

A running writer deletes the versions it wrote once they have been out of date
for ``keep_for``, which must exceed the longest read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barometer.session import delete_folder


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet folder, or no rows of ``schema`` if it does not exist."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


class VersionedTables:
    """Versioned tables under ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str, keep_for: dt.timedelta = dt.timedelta(hours=1)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_for = keep_for.total_seconds()
        self._current: int | None = None
        self._outdated: dict[int, float] = {}  # versions of this writer, and since when each is out of date

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _commits_log(self) -> DataFrame | None:
        """The commit log, or None before the first commit."""
        return read_if_present(self.spark, self._log, "version long")

    def path(self, version: int, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def last_committed(self, before: int | None = None) -> int | None:
        """Greatest committed version (below ``before`` when given), or None."""
        log = self._commits_log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, name: str, schema: StructType | str, version: int | None = None) -> DataFrame:
        """Table ``name`` of ``version`` (default: the last committed), empty if none."""
        v = self.last_committed() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(v, name))

    def commit(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write all ``tables`` as ``version``, then record the commit."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(version, name))
        if not self._has(version):
            self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(self._log)
        self._expire(version)

    def _expire(self, version: int) -> None:
        """Delete versions long out of date. The one before ``version`` stays: a replay starts from it."""
        now = time.monotonic()
        for old, since in list(self._outdated.items()):
            if since + self.keep_for <= now and old < version:
                delete_folder(self.spark, f"{self.root}/v={old}")
                del self._outdated[old]
        if self._current is not None and self._current != version:
            self._outdated[self._current] = now
        self._current = version

    def _has(self, version: int) -> bool:
        log = self._commits_log()
        return log is not None and log.where(F.col("version") == version).limit(1).count() > 0
