"""Streaming plans give the same answer however the topic is cut into micro-batches."""

import math
import os
import uuid

import pyarrow.parquet as pq
import pytest

from barometer.plans import streams

PLANS = ["stream_city_counts", "stream_hourly_counts", "latest_state_upsert", "dedupe_resent_messages",
         "quarantine_bad_messages", "archive_stream"]


def _norm(row):
    # Means may differ in the last bits with the order of summation.
    return tuple(("NaN" if math.isnan(v) else round(v, 9)) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module")
def segmented(spark, odd):
    """The odd topic cut into four segment files by row position, so late messages and
    repeated copies land in different micro-batches."""
    table = pq.read_table(f"{odd}/topic_messages.parquet")
    target = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"segments-{uuid.uuid4().hex[:8]}")
    idx = list(range(table.num_rows))
    for k in range(4):
        os.makedirs(f"{target}/seg{k}")
        pq.write_table(table.take([i for i in idx if i % 4 == k]), f"{target}/seg{k}/topic_messages.parquet")
    return target


@pytest.mark.parametrize("name", PLANS)
def test_same_answer_in_one_or_four_batches(spark, odd, segmented, name):
    plan = getattr(streams, name)
    once = sorted((_norm(r) for r in plan(spark, odd).collect()), key=repr)
    cut = sorted((_norm(r) for r in plan(spark, segmented, max_files_per_trigger=1).collect()), key=repr)
    assert cut == once


def _rows(df):
    return sorted((_norm(r) for r in df.collect()), key=repr)


def test_live_state_same_in_one_or_four_batches(spark, odd, segmented):
    once = streams._live_state(spark, odd)
    cut = streams._live_state(spark, segmented, 1)
    assert _rows(cut.latest()) == _rows(once.latest())
    assert _rows(cut.recent()) == _rows(once.recent())
    per_batch = ["batch_id", "batch_error"]
    assert _rows(cut.status().drop(*per_batch)) == _rows(once.status().drop(*per_batch))
    assert cut.status().first()["batch_id"] == 3
