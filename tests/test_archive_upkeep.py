"""Compaction and repair of the archive."""

import collections
import datetime as dt
import json
import re

import pytest

from barometer import schemas
from barometer.plans import archive_upkeep
from barometer.sources.archive import part_file_rows, read_archive_listing
from tests import brute_force as ref
from tests.test_more_topic_queries import _utc


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _instant(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def test_archive_compaction(spark, folder):
    contents = {bytes(f["content"]): f for f in ref.rows(folder, "archive_files") if ref.usable_rows(f)}
    want = collections.Counter()
    for f in contents.values():
        for *reading, stored in ref.usable_rows(f):
            at = _instant(stored)
            want[(*reading, at, f"{at:%Y-%m}" if at else "unknown")] += 1
    got = collections.Counter((*r[:4], r["event_time"] and _utc(r["event_time"]), r["event_month"])
                              for r in archive_upkeep.archive_compaction(spark, folder).collect())
    assert got == want and want


def test_weekly_runs_take_in_new_files_once(spark, folder, tmp_path):
    root = str(tmp_path / "compacted")
    weeks, added = collections.defaultdict(lambda: [0, 0, 0, 0]), {}
    for f in sorted(ref.rows(folder, "archive_files"), key=lambda f: _utc(f["modificationTime"])):
        day = _utc(f["modificationTime"]).date()
        week = weeks[day - dt.timedelta(days=day.weekday())]
        rows = ref.usable_rows(f)
        if not rows:
            week[2] += 1
        elif bytes(f["content"]) in added:
            week[1] += 1
        else:
            added[bytes(f["content"])] = True
            week[0] += 1
            week[3] += len(rows)
    want, total = [], 0
    for week, counts in sorted(weeks.items()):
        total += counts[3]
        want.append((week, *counts, total))
    for _ in range(2):  # repeated runs change nothing
        assert sorted(tuple(r) for r in archive_upkeep.archive_compaction_runs(spark, folder, root).collect()) == want
    table = archive_upkeep.CompactedArchive(spark, root).readings().drop("run")
    whole = archive_upkeep.archive_compaction(spark, folder)
    assert table.count() == total and table.exceptAll(whole.select(table.columns)).count() == 0


def test_names_with_line_breaks_survive_archiving(spark, tmp_path):
    names = ["a\nb", "\n", 'say "x,\n\\', "", " plain ", None, "x\r"]
    rows = spark.createDataFrame([(name, 1.5, 2, None, None) for name in names], schemas.ARCHIVE_ROW)
    archive_upkeep.write_archive(rows.coalesce(1), str(tmp_path / "archive"))
    back = part_file_rows(read_archive_listing(spark, str(tmp_path / "archive"))).collect()
    assert [r["CityName"] for r in back] == names and {r["Temperature"] for r in back} == {1.5}


def _archived(value):
    try:
        doc = json.loads(bytes(value or b"").decode("utf-8"))
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * 4
    number, whole = doc.get("Temperature"), doc.get("Humidity")
    return (doc.get("CityName"), float(number) if isinstance(number, (int, float)) else None,
            whole if isinstance(whole, int) else None, doc.get("CreationTime"))


def test_archive_repair(spark, folder, tmp_path):
    first = {}
    for m in ref.rows(folder, "relay_messages"):
        arrival = (_utc(m["timestamp"]), m["partition"], m["offset"])
        if m["request_id"] not in first or arrival < first[m["request_id"]][0]:
            first[m["request_id"]] = (arrival, m["value"])
    expected = collections.Counter(_archived(value) for _, value in first.values())
    archived = collections.Counter(r[:4] for f in ref.rows(folder, "relay_archive") for r in ref.usable_rows(f))
    want = {(*k, expected[k], archived[k]) for k in expected | archived if expected[k] != archived[k]}
    target = str(tmp_path / "repaired")
    got = {tuple(r) for r in archive_upkeep.archive_repair(spark, folder, target).collect()}
    assert got == want and want
    repaired = part_file_rows(read_archive_listing(spark, target))
    readings = archive_upkeep.requested_readings(
        spark.read.schema(schemas.RELAY).parquet(f"{folder}/relay_messages.parquet"))
    assert repaired.count() == len(first)
    assert archive_upkeep.archive_differences(readings, repaired).count() == 0
