"""Latest row per key and top rows per key.

``latest_by`` aggregates ``max(struct(order..., payload...))`` per key.
Struct max is a declarative aggregate, so Spark computes it partially before
the shuffle: a hot key reaches the exchange as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str],
    *,
    where: Column | None = None,
) -> DataFrame:
    """Per key, the row greatest by ``order`` (nulls lowest), with its ``payload`` columns.

    ``order`` entries name columns compared ascending; the greatest wins.
    """
    if where is not None:
        df = df.where(where)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(
        *keys, *[F.col(f"_best._p{i}").alias(p) for i, p in enumerate(payload)]
    )


def top_n_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Per key, the first ``n`` rows by ``order`` with a 1-based rank.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so no more than ``n`` rows per key and partition are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
