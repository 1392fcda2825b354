"""Order-dependent scans that stay parallel under hot keys.

A window partitioned only by city sends all rows of a city to one task, and
one city may carry a third of the traffic.  These operators split each key
into ordered buckets (minutes, days), scan inside each bucket with a window
partitioned by ``(key, bucket)``, and carry state across buckets through a
small per-bucket summary that is itself scanned per key.  Per-key work is
then bounded by the bucket size, and the summary by the number of buckets.

The scan and the summary read the same rows.  Spark shuffles them once for
both if they are partitioned by keys and bucket beforehand and both sides
need the same columns, so the summary takes the greatest whole row rather
than the greatest value.  Rows with a null key or bucket are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _with_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``_bucket``; rows with a null key or bucket go.

    A join drops them anyway, but Spark would push that filter below one
    side's shuffle only, and the two sides could no longer share it.
    """
    df = df.withColumn("_bucket", bucket)
    for name in [*keys, "_bucket"]:
        df = df.where(F.col(name).isNotNull())
    return df


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    out: str = "prior",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same keys.

    "Earlier" is strictly before in ``order``; ``bucket`` must be monotone in
    ``order`` (a truncation of its first column).  Nulls are ignored.
    """
    keys = list(keys)
    d = _with_bucket(df, keys, bucket).withColumn("_v", value)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    row = F.struct("_v", *[F.col(c) for c in df.columns])
    summary = d.groupBy(*keys, "_bucket").agg(F.max(row)["_v"].alias("_bmax"))
    d = d.withColumn("_in", F.max("_v").over(inside))
    across = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bucket")
    summary = summary.withColumn(
        "_before", F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmax")
    joined = d.join(summary, [*keys, "_bucket"])
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_bucket", "_v", "_in", "_before")


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket: Column,
) -> DataFrame:
    """Each pair of consecutive distinct ``value``s per key: columns keys, prev, next.

    ``df`` must hold distinct (keys, value) rows; ``bucket`` must be monotone in ``value``.
    """
    keys = list(keys)
    d = _with_bucket(df.select(*keys, value), keys, bucket).repartition(*keys, "_bucket")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value)
    within = (d.withColumn("next", F.lead(value).over(inside))
              .where(F.col("next").isNotNull())
              .select(*keys, F.col(value).alias("prev"), "next"))
    summary = d.groupBy(*keys, "_bucket").agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    between = (summary.withColumn("next", F.lead("_min").over(across))
               .where(F.col("next").isNotNull())
               .select(*keys, F.col("_max").alias("prev"), "next"))
    return within.unionByName(between)


def sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "seq",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its keys in ``order``.

    Rows are numbered inside each (keys, bucket) and offset by the sizes of
    the key's earlier buckets, a summary of one row per bucket, so no task
    numbers a whole key.  ``order`` must be a total order on each key's rows
    and ``bucket`` monotone in it.
    """
    keys = list(keys)
    d = _with_bucket(df, keys, bucket).repartition(*keys, "_bucket")
    d = d.withColumn("_n", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    sizes = d.groupBy(*keys, "_bucket").agg(F.max(F.struct("_n", *[F.col(c) for c in df.columns]))["_n"].alias("_size"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(across), F.lit(0))).drop("_size")
    return (d.join(starts, [*keys, "_bucket"])
            .withColumn(out, F.col("_start") + F.col("_n"))
            .drop("_bucket", "_n", "_start"))
