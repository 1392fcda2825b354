"""Removing redelivered messages from a stream with state that stays small.

A topic's offsets rise, so the messages seen make up few unbroken stretches. State holds the ends of these stretches for
each block of offsets instead of every offset: a block that has been read without a gap takes two numbers,
however many messages it had.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Offsets that share one state entry.
BLOCK = 1 << 20


def add_offset(ends: list[int], offset: int) -> bool:
    """Add an offset to stretches ``[first, last + 1, first, last + 1, ...]`` in rising order; False if it was there."""
    place = bisect_right(ends, offset)
    if place % 2:  # within a stretch
        return False
    joins_last, joins_next = place > 0 and ends[place - 1] == offset, place < len(ends) and ends[place] == offset + 1
    ends[place - joins_last : place + joins_next] = [*([] if joins_last else [offset]), *([] if joins_next else [offset + 1])]
    return True


def first_deliveries(envelopes: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stream without messages whose partition and offset came before, in the same micro-batch or an earlier one."""

    def keep_new(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ends = list(state.get[0]) if state.exists else []
        for batch in batches:
            yield batch[[add_offset(ends, offset) for offset in batch["offset"].tolist()]].drop(columns="block")
        state.update((ends,))

    keyed = envelopes.withColumn("block", F.floor(F.col("offset") / block))
    return keyed.groupBy("topic", "partition", "block").applyInPandasWithState(
        keep_new, envelopes.schema, "ends array<long>", "append", GroupStateTimeout.NoTimeout)
