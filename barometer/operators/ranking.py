"""Global ranks that keep full parallelism.

``row_number()`` over an unpartitioned window moves every row to one task.
``global_rank`` range-partitions by the order instead, numbers rows inside
each range, and offsets each range by the sizes of the ranges before it --
a table of one row per range, bounded by the partition count.  The ranges
are written once to shared storage, as both steps must see the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer.session import new_work_dir


def global_rank(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                rank_col: str = "position") -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order``, which must be a total order on the rows."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    inside = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_size").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_range", "_start")
    return (inside.join(F.broadcast(starts), "_range")
            .withColumn(rank_col, (F.col("_start") + F.col("_n")).cast("int"))
            .drop("_range", "_n", "_start"))
