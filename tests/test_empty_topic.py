"""Streaming queries over a topic without any message give their columns and no readings."""

import pytest

from barometer import schemas
from barometer.plans import streams


@pytest.fixture(scope="module")
def no_messages(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], schemas.ENVELOPE).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


@pytest.mark.parametrize("query", [
    streams.archive_stream, streams.topic_replay_from_time, streams.live_latest_by_key, streams.live_recent_rows,
    streams.live_board, streams.stream_city_counts, streams.stream_hourly_counts, streams.latest_state_upsert,
    streams.dedupe_resent_messages, streams.quarantine_bad_messages,
])
def test_no_message_gives_no_row_but_the_columns(spark, small, no_messages, query):
    empty = query(spark, no_messages)
    assert empty.collect() == []
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in query(spark, small).schema]


@pytest.mark.parametrize("query", [streams.live_counters, streams.live_error_status, streams.live_snapshot])
def test_no_message_leaves_the_status_at_zero(spark, no_messages, query):
    rows = query(spark, no_messages).collect()
    assert len(rows) == 1 and all(not value for value in rows[0])
