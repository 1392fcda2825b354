"""The status of a live query that fails while it runs."""

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from barometer import schemas
from barometer.session import new_work_dir
from barometer.sources.topic import topic_stream
from barometer.streaming.live_state import LiveState, start_live_state
from barometer.streaming.watch import LiveStateListener


def _until(condition, seconds=60):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end, "waited too long"
        time.sleep(0.5)


def test_a_failure_between_polls_shows_until_the_restart(spark):
    root = new_work_dir(spark, "watched")
    envelope = [(None, b'{"CityName": "Rabat"}', "weather_obs", 0, 0, dt.datetime(2024, 3, 1), 0)]
    spark.createDataFrame(envelope, schemas.ENVELOPE).coalesce(1).write.parquet(f"{root}/topic")
    state = LiveState(spark, f"{root}/state")
    listener = LiveStateListener(state, "watched-board")
    spark.streams.addListener(listener)
    try:
        def start():
            return start_live_state(topic_stream(spark, path=f"{root}/topic"), state, f"{root}/checkpoint", name="watched-board")

        query = start()
        _until(lambda: state.tables.last_committed() == 0)
        assert state.source_error() is None
        broken = f"{root}/topic/late.parquet"
        with open(broken, "wb") as file:
            file.write(b"not a segment")
        with pytest.raises(StreamingQueryException):
            query.awaitTermination(60)
        _until(lambda: state.source_error() is not None)
        assert state.status().first()["messages_seen"] == 1  # the last state stays readable

        os.remove(broken)
        part = next(name for name in os.listdir(f"{root}/topic") if name.endswith(".parquet"))
        with open(f"{root}/topic/{part}", "rb") as whole, open(broken, "wb") as file:
            file.write(whole.read())
        query = start()
        _until(lambda: state.source_error() is None)
        query.stop()
        assert state.status().first()["messages_seen"] == 1  # the segment holds the same message again
    finally:
        spark.streams.removeListener(listener)
