"""An archive begun on a topic already in use."""

import datetime as dt

import pytest

from barometer import schemas
from barometer.plans import streams
from barometer.session import new_work_dir
from barometer.sources.topic import topic_stream
from barometer.streaming.backfill import BackfilledArchive
from tests import brute_force as ref
from tests.test_more_topic_queries import _utc

START = dt.datetime(2024, 4, 1)


@pytest.mark.parametrize("name", ["small", "odd"])
def test_both_parts_meet_without_gap_or_overlap(spark, request, name):
    folder = request.getfixturevalue(name)
    border = {}
    messages = [m for m in ref.rows(folder, "topic_messages") if m["topic"] == "weather_obs"]
    for m in messages:
        if _utc(m["timestamp"]) < START:
            border[m["partition"]] = max(m["offset"], border.get(m["partition"], -1))
    want = {(m["partition"], m["offset"]): "backfill" if m["offset"] <= border.get(m["partition"], -1) else "live" for m in messages}
    rows = streams.archive_backfill(spark, folder)
    got = rows.collect()
    assert len(got) == len(want) and {(r["partition"], r["offset"]): r["loaded_by"] for r in got} == want
    assert set(want.values()) == {"live", "backfill"}
    whole = streams.archive_stream(spark, folder)
    assert rows.drop("loaded_by").exceptAll(whole).count() == whole.exceptAll(rows.drop("loaded_by")).count() == 0


def test_the_border_stays_and_repeated_jobs_add_nothing(spark):
    root = new_work_dir(spark, "backfilled")

    def arrive(name, *places):
        rows = [(None, b"{}", "weather_obs", partition, offset, time, 0) for partition, offset, time in places]
        spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(f"{root}/topic/{name}")

    later = START + dt.timedelta(hours=1)
    arrive("a", (0, 0, START - dt.timedelta(hours=1)), (0, 1, later), (0, 2, START - dt.timedelta(hours=2)), (0, 3, later))
    archive = BackfilledArchive(spark, root)
    for batch in range(2):
        messages = spark.read.schema(schemas.ENVELOPE).option("recursiveFileLookup", "true").parquet(f"{root}/topic")
        border = archive.border(messages, START if batch == 0 else later)
        assert border == {0: 2}
        for job in (archive.archive_live, archive.archive_earlier, archive.archive_earlier):
            job(topic_stream(spark, path=f"{root}/topic"), border)
        if batch == 0:
            arrive("b", (0, 4, START - dt.timedelta(days=1)), (1, 0, START - dt.timedelta(days=1)))
    found = sorted((r["partition"], r["offset"], r["loaded_by"]) for r in archive.rows().collect())
    assert found == [(0, 0, "backfill"), (0, 1, "backfill"), (0, 2, "backfill"), (0, 3, "live"), (0, 4, "live"), (1, 0, "live")]
