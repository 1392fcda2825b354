"""City reports by event time and the page status, against brute-force versions."""

import collections
import datetime as dt
import math
from decimal import Decimal
import statistics

import pytest

from barometer.plans import city_reports, refresh_reports
from tests import brute_force as ref
from tests.test_more_topic_queries import _instant, _local, _utc


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(folder):
    return ref.accepted_messages(folder)


def _measured(accepted):
    return [m for m in accepted if m["event"] is not None and m["Temperature"] is not None
            and not (m["CityName"] == "Rabat" and m["Temperature"] == 25 and m["Humidity"] == 50)]


def test_abnormal_temperatures(spark, folder, accepted):
    per_city = collections.defaultdict(list)
    for m in _measured(accepted):
        per_city[m["city"]].append(m)
    want = {}
    for city, ms in per_city.items():
        for m in ms:
            day = [o["Temperature"] for o in ms if -90 <= o["Temperature"] <= 60
                   and m["event"] - dt.timedelta(days=1) <= o["event"] < m["event"]]
            mean, dev = (statistics.fmean(day), statistics.pstdev(day)) if day else (None, None)
            possible = -90 <= m["Temperature"] <= 60
            if not possible or (len(day) >= 10 and abs(m["Temperature"] - mean) > 3 * dev):
                want[m["partition"], m["offset"]] = ("deviates" if possible else "impossible", len(day), mean, dev)
    got = city_reports.abnormal_temperatures(spark, folder).collect()
    assert len(got) == len(want)
    # The smallest table has too few readings a day to flag any.
    assert want or folder.endswith("sf0.001")
    for r in got:
        reason, earlier, mean, dev = want[r["partition"], r["offset"]]
        assert (r["reason"], r["earlier"]) == (reason, earlier)
        assert (r["mean"], r["deviation"]) == (mean, dev) if mean is None else (
            math.isclose(r["mean"], mean, abs_tol=1e-5) and math.isclose(r["deviation"], dev, abs_tol=1e-5))


def test_equal_temperatures_have_no_deviation(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [("A", start + dt.timedelta(minutes=i), 25.3) for i in range(20)]
    rows += [("A", start + dt.timedelta(days=1), 25.3), ("A", start + dt.timedelta(days=1, seconds=1), None)]
    df = spark.createDataFrame(rows, "city string, event_ts timestamp, Temperature double")
    got = {_utc(r["event_ts"]): r for r in city_reports.trailing_day_sums(df).collect()}
    day_later, after = got[start + dt.timedelta(days=1)], got[start + dt.timedelta(days=1, seconds=1)]
    assert (day_later["n"], after["n"]) == (20, 20)
    assert day_later["n"] * day_later["q"] == day_later["s"] ** 2


def test_deviation_of_very_many_readings(spark):
    n, low, high = 10**11, 25_000_000, 25_000_002  # millionths of a degree
    sums = spark.createDataFrame([(n, n // 2 * (low + high), Decimal(n // 2 * (low**2 + high**2))), (0, 0, Decimal(0))],
                                 "n long, s long, q decimal(38,0)")
    some, none = sums.select(*city_reports.mean_and_deviation()).collect()
    assert math.isclose(some["mean"], 25.000001, rel_tol=1e-12) and math.isclose(some["deviation"], 1e-6)
    assert none["mean"] is None and none["deviation"] is None


def test_daily_report_restatements(spark, folder, accepted):
    reports = collections.defaultdict(lambda: ([], []))
    for m in accepted:
        if m["event"] is not None:
            day = m["event"].date()
            due = _instant(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1)))
            final, published = reports[m["city"], day]
            final.append(m["Temperature"])
            if _utc(m["timestamp"]) < due:
                published.append(m["Temperature"])

    def mean(values):
        known = [v for v in values if v is not None]
        return round(statistics.fmean(known), 6) if known else None

    want = {(*k, len(p), len(f), mean(p), mean(f)) for k, (f, p) in reports.items() if len(f) > len(p)}
    got = {tuple(round(v, 6) if isinstance(v, float) else v for v in r)
           for r in city_reports.daily_report_restatements(spark, folder).collect()}
    assert got == want and want


def test_forecast_beats_the_average_and_ignores_later_readings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = city_reports.temperature_forecast(spark, folder).collect()
    assert collections.Counter(r["city"] for r in rows) == {"Rabat": 168, "Casablanca": 168, "Marrakesh": 168}
    hourly = collections.defaultdict(list)
    for m in _measured(ref.accepted_messages(folder)):
        if m["city"] in ref.WATCHLIST and -90 <= m["Temperature"] <= 60:
            hourly[m["city"], m["event"].replace(minute=0, second=0)].append(m["Temperature"])
    start = dt.datetime(2024, 4, 24)
    level = {c: statistics.fmean(statistics.fmean(v) for (city, h), v in hourly.items() if city == c and h < start)
             for c in ref.WATCHLIST}
    known = [r for r in rows if r["actual"] is not None]
    assert all(math.isclose(r["actual"], statistics.fmean(hourly[r["city"], _utc(r["hour"])])) for r in known)
    error = statistics.fmean(abs(r["forecast"] - r["actual"]) for r in known)
    assert error <= 0.8 * statistics.fmean(abs(level[r["city"]] - r["actual"]) for r in known)


def test_board_page_status(spark, folder, accepted):
    stored = []
    for f in ref.rows(folder, "archive_files"):
        stored.extend((_utc(f["modificationTime"]), ref.canonical(r[0]), r[3]) for r in ref.usable_rows(f))
    want = {}
    for r in ref.rows(folder, "board_refreshes"):
        at, flag = _utc(r["refreshed_at"]), r["use_stream_flag"]
        if flag is None or flag.lower() in ("1", "true", "yes"):
            seen = [m for m in accepted if _utc(m["timestamp"]) <= at]
            cities = len({m["city"] for m in seen} & set(ref.WATCHLIST))
            last = max((_utc(m["timestamp"]) for m in seen), default=None)
            row = ("live" if cities else "waiting", cities, len(seen), last and f"{_local(last):%Y-%m-%d %H:%M:%S}")
        else:
            there = [s for s in stored if s[0] <= at]
            cities = len({city for _, city, time in there if time is not None} & set(ref.WATCHLIST))
            row = ("stored" if cities else "no_watched_city" if there else "no_data", cities, None, None)
        want[r["refresh_id"]] = row
    got = {r["refresh_id"]: tuple(r)[1:] for r in refresh_reports.board_page_status(spark, folder).collect()}
    assert got == want
