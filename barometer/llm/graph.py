"""Connected components of an edge list by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barometer.llm.columns import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Hang the upper neighbours of each node on its least neighbour, then each node's lower ones on theirs."""
    both = edges.select("node", "root").unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    upper = (edges.select(F.col("root").alias("node"), F.col("node").alias("above")).join(least, "node")
             .select(F.col("above").alias("node"), F.least("node", "least").alias("root")))
    upper = upper.distinct()
    least = upper.groupBy("node").agg(F.min("root").alias("least"))
    joined = upper.join(least, "node")
    return (joined.select("node", F.col("least").alias("root"))
            .unionAll(joined.select(F.col("root").alias("node"), F.col("least").alias("root")))
            .filter("node > root").distinct())


def components(edges: DataFrame) -> DataFrame:
    """For each linked node of ``edges`` (node > root) that is not the least of its component, that least node.

    Returns columns node and root. Each round is written to shared storage, so lineage stays short.
    The rounds end when one changes nothing; their number grows with the logarithm of the longest chain.
    """
    state = None
    edges = stored(edges.select("node", "root").filter("node > root").distinct(), "links")
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges
        state = found
        edges = stored(_stars(edges), "links")
