"""Removal of redelivered messages from streams, with the state that it keeps."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barometer import schemas
from barometer.session import new_work_dir
from barometer.sources.topic import topic_stream
from barometer.streaming.copies import add_offset, first_deliveries
from barometer.streaming.runner import run_available


def test_stretches_hold_every_offset_once():
    draw = random.Random(1)
    ends, seen = [], set()
    for _ in range(3000):
        offset = draw.randrange(900)
        assert add_offset(ends, offset) == (offset not in seen)
        seen.add(offset)
        assert ends == sorted(set(ends)) and sum(ends[1::2]) - sum(ends[::2]) == len(seen)
    assert len(ends) < 100


def test_state_does_not_grow_with_messages(spark):
    root = new_work_dir(spark, "copies")
    now = dt.datetime(2024, 3, 1)
    order = list(range(4000))
    random.Random(2).shuffle(order)
    states = []
    for batch, offsets in enumerate([order[:2000], order[1000:], order + order]):
        rows = [(None, b"{}", "weather_obs", offset % 2, offset // 2, now, 0) for offset in offsets]
        spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(f"{root}/topic/{batch}")
        stream = first_deliveries(topic_stream(spark, path=f"{root}/topic"), block=500)
        run_available(stream.writeStream.format("parquet").option("path", f"{root}/kept").option("checkpointLocation", f"{root}/checkpoint"))
        state = spark.read.format("statestore").load(f"{root}/checkpoint")
        states.append(state.select(F.explode("value.groupState.ends")).count())
    kept = [(row["partition"], row["offset"]) for row in spark.read.parquet(f"{root}/kept").collect()]
    assert sorted(kept) == [(partition, offset) for partition in range(2) for offset in range(2000)]
    # Two partitions of four blocks, each read to its end: one stretch each, for 4000 messages.
    assert states[0] > 16 and states[1:] == [16, 16]
