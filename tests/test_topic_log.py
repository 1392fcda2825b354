"""Publishing to a topic again and again, with repeated and interrupted runs."""

import collections
import uuid

from pyspark.sql import functions as F

from barometer.plans.api_reports import publish_in_runs, publish_readings
from barometer.session import new_work_dir
from barometer.sources.topic import topic_stream
from barometer.streaming.archive_job import ArchiveLayout, await_all, read_ledger, start_archive_job
from barometer.streaming.sinks import write_topic
from barometer.streaming.topic_log import TopicLog


def _messages(spark, names, key=None):
    rows = [(key, f'{{"CityName":"{name}","Temperature":1.5,"Humidity":2,"CreationTime":"2024-03-01 10:00:00"}}'.encode()) for name in names]
    return spark.createDataFrame(rows, "key binary, value binary").repartition(3)


def _places(messages):
    return sorted((m["partition"], m["offset"]) for m in messages.collect())


def _gapless(places):
    held = collections.defaultdict(list)
    for partition, offset in places:
        held[partition].append(offset)
    return all(offsets == list(range(len(offsets))) for offsets in held.values())


def test_offsets_go_on_and_every_message_is_archived(spark):
    root = new_work_dir(spark, "topic")
    for batch in range(2):
        write_topic(_messages(spark, [f"c{batch}{k}" for k in range(8)]), f"{root}/topic")
    places = _places(TopicLog(spark, f"{root}/topic").messages())
    assert len(set(places)) == 16 and _gapless(places)
    layout = ArchiveLayout(f"{root}/archive")
    await_all(start_archive_job(topic_stream(spark, path=f"{root}/topic"), layout, console=False, available_now=True))
    assert {r["CityName"] for r in read_ledger(spark, layout).collect()} == {f"c{b}{k}" for b in range(2) for k in range(8)}


def test_repeated_and_interrupted_runs(spark):
    root = new_work_dir(spark, "topic")
    log = TopicLog(spark, root, partitions=3)
    assert log.messages().count() == 0
    assert log.publish(_messages(spark, "abcde", b"k"), "first", "t") and not log.publish(_messages(spark, "abcde"), "first", "t")
    assert log.publish(_messages(spark, "").limit(0), "empty", "t") and not log.publish(_messages(spark, "z"), "empty", "t")
    assert len({m["partition"] for m in log.messages().collect()}) == 1  # one key, one partition

    # A run that wrote its segment but not its log entry: the messages stay where consumers may have seen them.
    log._numbered(_messages(spark, "fgh"), {0: 7, 1: 7, 2: 7}, "t").write.parquet(log._segment("third", 2))
    assert log.messages().count() == 5
    assert log.publish(_messages(spark, "fgh"), "third", "t")
    places = _places(log.messages())
    assert len(places) == 8 and {(0, 7), (1, 7), (2, 7)} <= set(places)
    assert TopicLog(spark, root, partitions=9).publish(_messages(spark, "ijk"), uuid.uuid4().hex, "t")
    assert _places(log.messages().where(F.col("offset") > 7)) == [(0, 8), (1, 8), (2, 8)]


def test_monthly_runs_hold_every_response_once(spark, odd, small):
    for folder in (odd, small):
        got = publish_in_runs(spark, folder).collect()
        want = publish_readings(spark, folder).collect()
        fields = ("CityName", "Temperature", "Humidity", "CreationTime")
        assert collections.Counter(tuple(r[f] for f in fields) for r in got) == collections.Counter(tuple(r[f] for f in fields) for r in want)
        assert _gapless(sorted((r["partition"], r["offset"]) for r in got))
        months = collections.defaultdict(list)
        for r in sorted(got, key=lambda r: (r["partition"], r["offset"])):
            months[r["partition"]].append(r["CreationTime"][:7])
        assert sum(held != sorted(held) for held in months.values()) == 0
