"""Reports whose rows or figures are open within bounds, published responses, and the board's table branch."""

import collections
import datetime as dt
import json
import math

import pytest

from barometer import schemas
from barometer.plans import api_reports, archive_reports, boards, topic_reports
from barometer.sources.archive import register_archive_table
from tests import brute_force as ref
from tests.test_more_topic_queries import _instant, _local, _utc


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def timed(folder):
    return [m for m in ref.accepted_messages(folder) if m["event"] is not None]


def test_archive_preview(spark, folder):
    shown = [f for f in ref.rows(folder, "archive_files") if f["path"].rsplit("/", 1)[-1][0] not in "._"]
    table = collections.Counter(ref.archive_row(x) for f in shown for x in ref.file_lines(f["content"]))
    rows = collections.Counter(tuple(r) for r in archive_reports.archive_preview(spark, folder).collect())
    assert rows.total() == min(20, table.total()) and rows <= table


def test_distinct_cities_approx(spark, folder, timed):
    names = collections.defaultdict(set)
    for m in timed:
        names[m["event"].date()].add(m["CityName"])
    got = dict(map(tuple, topic_reports.distinct_cities_approx(spark, folder).collect()))
    assert got.keys() == names.keys()
    assert all(abs(got[day] - len(seen)) <= 0.05 * len(seen) for day, seen in names.items())


def test_arrival_lag_quantiles(spark, folder, timed):
    lags = collections.defaultdict(list)
    for m in timed:
        at = _instant(m["event"])
        if at is not None:
            lags[m["city"]].append((_utc(m["timestamp"]) - at).total_seconds())
    rows = topic_reports.arrival_lag_quantiles(spark, folder).collect()
    assert {r["city"]: r["readings"] for r in rows} == {city: len(v) for city, v in lags.items()}
    for r in rows:
        ordered = sorted(lags[r["city"]])
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank, slack = math.ceil(q * len(ordered)), 0.01 * len(ordered)
            near = [v for i, v in enumerate(ordered, 1) if abs(i - rank) <= slack]
            assert any(math.isclose(r[name], v, abs_tol=1e-5) for v in near)


def _published(call):
    """City, temperature and humidity that are published for one API call."""
    try:
        doc = json.loads(call["body"] or "") if call["status_code"] == 200 else None
    except ValueError:
        doc = None
    main = doc.get("main") if isinstance(doc, dict) else None
    if isinstance(main, dict) and isinstance(doc.get("name"), str) and {"temp", "humidity"} <= main.keys():
        return doc["name"], main["temp"], main["humidity"]
    return "Rabat", 25.0, 50


def test_publish_then_archive(spark, folder):
    want = {}
    for call in ref.rows(folder, "api_responses"):
        name, temp, humidity = _published(call)
        time = _local(call["fetched_at"]).replace(microsecond=0)
        want[call["response_id"]] = (name, float(temp) if isinstance(temp, (int, float)) else None,
                                     humidity if isinstance(humidity, int) else None, str(time), time)
    rows = api_reports.publish_then_archive(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r["response_id"]: (*r[1:5], _utc(r["CreationDate"])) for r in rows} == want


def test_stored_board_reads_the_catalog_table_of_its_folder(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], schemas.FILE_LISTING).write.parquet(f"{folder}/archive_files.parquet")
    rows = [("Rabat,20.5,40,2024-03-01 10:00:00,",), ("rabat ,21.5,41,2024-03-02 10:00:00,",), ("Oran,1,1,,",)]
    spark.createDataFrame(rows, "line string").write.text(f"{folder}/weather_detail")
    assert boards.stored_board(spark, folder, "board_test.archive").collect() == []
    register_archive_table(spark, f"{folder}/weather_detail", "board_test", "archive")
    got = [tuple(r) for r in boards.stored_board(spark, folder, "board_test.archive").collect()]
    assert got == [(1, "Rabat", "2024-03-02", "2024-03-02 10:00:00", 41.0, 21.5)]
