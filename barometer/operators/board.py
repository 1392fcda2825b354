"""Board steps: watchlist, alias collapse, display projection and chart series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer import presets


def watchlist_frame(spark: SparkSession, watchlist: Sequence[tuple[str, int]] = presets.WATCHLIST) -> DataFrame:
    """The watchlist as a ``(city, position)`` DataFrame."""
    return spark.createDataFrame(list(watchlist), "city string, position int")


def watched(rows: DataFrame, spark: SparkSession,
            watchlist: Sequence[tuple[str, int]] = presets.WATCHLIST) -> DataFrame:
    """Rows whose canonical ``city`` is watched, with the city's ``position``.

    The watchlist is a parameter of a handful of names, so broadcasting it is
    bounded by construction; an unwatched or absent city gives no row.
    """
    return rows.join(F.broadcast(watchlist_frame(spark, watchlist)), "city", "inner")


def in_watchlist_order(board: DataFrame, watchlist: Sequence[tuple[str, int]] = presets.WATCHLIST) -> DataFrame:
    """A board sorted by ``position``.  It has one row per watched city at most, so the limit
    drops nothing; it lets Spark sort without sampling the rows first."""
    return board.orderBy("position").limit(len(watchlist))


def metric_series(board: DataFrame, measures: Sequence[str] = ("Temperature", "Humidity")) -> DataFrame:
    """One row per board row and measure: ``position, CityName, metric, value``."""
    cols = [F.col(m).cast("double").alias(m) for m in measures]
    wide = board.select("position", "CityName", *cols)
    return wide.unpivot(["position", "CityName"], list(measures), "metric", "value")
