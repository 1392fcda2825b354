"""Streaming jobs over topic segments: batch boundaries, replays and restarts."""

import collections
import datetime as dt
import os
import uuid

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barometer import schemas

from barometer.plans import streams
from barometer.sources.tables import read_topic
from barometer.sources.topic import topic_stream
from barometer.streaming.archive_job import ArchiveLayout, await_all, read_archive_folder, read_ledger, start_archive_job
from barometer.streaming.live_state import LiveState, start_live_state
from barometer.streaming.runner import run_available
from barometer.streaming.sinks import console_sink, leading_rows
from tests import brute_force as ref


def _fresh(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:8]}")


def _segments(spark, folder, target, parts=3):
    """Cut the topic into ``parts`` segment files by offset rank, one micro-batch each."""
    topic = read_topic(spark, folder)
    ranked = topic.withColumn("seg", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        ranked.where(F.col("seg") == i).drop("seg").coalesce(1).write.parquet(f"{target}/seg{i}")
    return topic


def _run_live(spark, topic_dir, root):
    state = LiveState(spark, f"{root}/state")
    stream = topic_stream(spark, "files", path=topic_dir, max_files_per_trigger=1)
    q = start_live_state(stream, state, f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    return state


@pytest.fixture(scope="module")
def segmented(spark, small):
    target = _fresh(spark, "segments")
    _segments(spark, small, target)
    return target


def _arrival(m):
    ts = m["timestamp"]
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return (ts, m["partition"], m["offset"])


def test_live_state_matches_batch_answer(spark, small, segmented):
    root = _fresh(spark, "live")
    state = _run_live(spark, segmented, root)
    accepted = ref.accepted_messages(small)
    latest = {}
    for m in accepted:
        if m["CityName"] not in latest or _arrival(m) > _arrival(latest[m["CityName"]]):
            latest[m["CityName"]] = m
    got = {r["CityName"]: (r["partition"], r["offset"]) for r in state.latest().collect()}
    assert got == {k: (m["partition"], m["offset"]) for k, m in latest.items()}
    recent = sorted(accepted, key=_arrival, reverse=True)[:200]
    got_recent = [(r["partition"], r["offset"]) for r in state.recent().orderBy("rank").collect()]
    assert got_recent == [(m["partition"], m["offset"]) for m in recent]
    status = state.status().first()
    assert status["messages_seen"] == len(accepted)
    assert status["keys_held"] == len(latest)
    assert status["batch_id"] == 2


def test_replayed_batch_is_not_counted_twice(spark, small, segmented):
    root = _fresh(spark, "replay")
    state = _run_live(spark, segmented, root)
    before = state.status().first()
    commits = f"{root}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    state = _run_live(spark, segmented, root)
    after = state.status().first()
    assert after["messages_seen"] == before["messages_seen"]
    assert after["rejected"] == before["rejected"]


def test_error_status_is_set_then_cleared(spark):
    topic_dir = _fresh(spark, "errors")
    root = _fresh(spark, "errors-state")
    ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    # Made-up messages: a batch with an undecodable value, then a clean batch.
    bad = [(None, b'{"CityName": "Rabat"', "weather_obs", 0, 1, ts, 0),
           (None, b'{"CityName": "Rabat"}', "weather_obs", 0, 2, ts, 0)]
    clean = [(None, b'{"CityName": "Fes"}', "weather_obs", 0, 3, ts + dt.timedelta(seconds=5), 0)]
    spark.createDataFrame(bad, schemas.ENVELOPE).coalesce(1).write.parquet(f"{topic_dir}/a")
    state = _run_live(spark, topic_dir, root)
    s = state.status().first()
    assert s["undecodable"] == 1 and s["batch_error"] is not None
    spark.createDataFrame(clean, schemas.ENVELOPE).coalesce(1).write.parquet(f"{topic_dir}/b")
    state = _run_live(spark, topic_dir, root)
    s = state.status().first()
    assert s["undecodable"] == 1 and s["batch_error"] is None and s["messages_seen"] == 2
    assert (s["last_undecodable"]["partition"], s["last_undecodable"]["offset"]) == (0, 1)


def test_archive_restart_is_exactly_once(spark, small):
    topic_dir = _fresh(spark, "arch-topic")
    staging = _fresh(spark, "arch-stage")
    topic = _segments(spark, small, staging)
    layout = ArchiveLayout(_fresh(spark, "arch"))

    def run():
        stream = topic_stream(spark, "files", path=topic_dir, max_files_per_trigger=1)
        await_all(start_archive_job(stream, layout, console=False, available_now=True))

    shutil.copytree(f"{staging}/seg1", f"{topic_dir}/seg1")
    run()
    shutil.copytree(f"{staging}/seg2", f"{topic_dir}/seg2")
    run()
    # Take back the last commit: its files stay on disk but are uncommitted.
    for sink, out in (("csv", layout.archive), ("ledger", layout.ledger)):
        for log in (f"{layout.checkpoint(sink)}/commits", f"{out}/_spark_metadata"):
            for name in ("1", ".1.crc"):
                if os.path.exists(f"{log}/{name}"):
                    os.remove(f"{log}/{name}")
    shutil.copytree(f"{staging}/seg3", f"{topic_dir}/seg3")
    run()
    ledger = read_ledger(spark, layout)
    keys = collections.Counter((r["partition"], r["offset"]) for r in ledger.collect())
    want = {(r["partition"], r["offset"]) for r in topic.where("topic = 'weather_obs'").collect()}
    assert set(keys) == want and max(keys.values()) == 1
    assert read_archive_folder(spark, layout).count() == len(want)


def test_a_topic_stored_as_a_directory_streams_like_a_file(spark, small, tmp_path):
    spark.read.parquet(f"{small}/topic_messages.parquet").repartition(4).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for query in (streams.stream_city_counts, streams.archive_stream):
        want, got = (sorted(map(repr, query(spark, folder).collect())) for folder in (small, str(tmp_path)))
        assert got == want and got


def test_the_console_prints_each_micro_batch_from_its_first_rows(spark, tmp_path, capsys):
    """Whole cells of 20 rows a batch; the other rows stay off the driver, but are known as seen in the next batch."""
    folder, long_text = str(tmp_path / "rows"), "x" * 100
    for last in (5000, 5003):  # the second file repeats all rows of the first
        spark.range(last).withColumn("text", F.lit(long_text)).coalesce(1).write.mode("append").parquet(folder)
        rows = spark.readStream.schema("id long, text string").parquet(folder).dropDuplicates(["id"])
        run_available(console_sink(rows, None).option("checkpointLocation", str(tmp_path / "checkpoint")))
    first, second = capsys.readouterr().out.split("Batch: 1")
    assert "Batch: 0" in first and first.count(long_text) == 20 and "only showing top 20 rows" in first
    assert second.count(long_text) == 3 and all(str(k) in second for k in (5000, 5001, 5002))
    assert leading_rows(spark.range(0, 5000, 1, 4), 21).count() == 4 * 21
