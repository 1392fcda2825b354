"""Topic queries against a brute-force version, on the small and odd tables."""

import collections
import datetime as dt

import pytest

from barometer.plans import boards, topic_reports
from tests import brute_force as ref

FOLDERS = ["small", "odd"]


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _arrival(m):
    return (_utc(m["timestamp"]), m["partition"], m["offset"])


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(folder):
    return ref.accepted_messages(folder)


def test_live_rows_match_brute_force(spark, folder, accepted):
    got = {(r["partition"], r["offset"]): r for r in topic_reports.live_rows_normalized(spark, folder).collect()}
    assert len(got) == len(accepted)
    for m in accepted:
        r = got[(m["partition"], m["offset"])]
        assert (r["CityName"], r["Temperature"], r["Humidity"], r["CreationTime"], r["CreationDate"]) == (
            m["CityName"], m["Temperature"], m["Humidity"], m["CreationTime"], m["CreationDate"])


def test_canonical_names_and_counts(spark, folder, accepted):
    want = collections.Counter(m["CityName"] for m in accepted)
    got = {r["raw_name"]: (r["canonical"], r["messages"])
           for r in topic_reports.canonical_city_names(spark, folder).collect()}
    assert {k: v[1] for k, v in got.items()} == dict(want)
    assert all(got[k][0] == ref.canonical(k) for k in got)


def test_live_board(spark, folder, accepted):
    best = {}
    for m in accepted:
        if m["city"] in ref.WATCHLIST and (m["city"] not in best or _arrival(m) > _arrival(best[m["city"]])):
            best[m["city"]] = m
    got = {r["position"]: r for r in boards.live_board(spark, folder).collect()}
    assert set(got) == {ref.WATCHLIST[c] for c in best}
    for c, m in best.items():
        r = got[ref.WATCHLIST[c]]
        assert (r["CityName"], r["CreationTime"], r["CreationDate"], r["Temperature"], r["Humidity"]) == (
            c, m["CreationTime"], m["CreationDate"], m["Temperature"], m["Humidity"])


def test_current_reading_all_keys(spark, folder, accepted):
    best = {}
    for m in accepted:
        if m["event"] is None:
            continue
        k = (m["event"], *_arrival(m))
        if m["city"] not in best or k > best[m["city"]][0]:
            best[m["city"]] = (k, m)
    got = {r["city"]: r for r in topic_reports.current_reading_all_keys(spark, folder).collect()}
    assert set(got) == set(best)
    for c, (_, m) in best.items():
        assert (got[c]["partition"], got[c]["offset"]) == (m["partition"], m["offset"])


def test_late_arrivals(spark, folder, accepted):
    per_city = collections.defaultdict(list)
    for m in accepted:
        if m["event"] is not None:
            per_city[m["city"]].append(m)
    want = {}
    for rows in per_city.values():
        newest = None
        for m in sorted(rows, key=_arrival):
            if newest is not None and m["event"] < newest:
                want[(m["partition"], m["offset"])] = int((newest - m["event"]).total_seconds())
            newest = m["event"] if newest is None else max(newest, m["event"])
    got = {(r["partition"], r["offset"]): r["behind_seconds"]
           for r in topic_reports.late_arrivals(spark, folder).collect()}
    assert got == want


def test_reading_gaps(spark, folder, accepted):
    want = set()
    times = collections.defaultdict(set)
    for m in accepted:
        if m["event"] is not None and m["city"] in ref.WATCHLIST:
            times[m["city"]].add(m["event"])
    for c, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 3600:
                want.add((c, a, b, int((b - a).total_seconds() // 60)))
    got = {(r["city"], r["gap_start"], r["gap_end"], r["minutes"])
           for r in topic_reports.reading_gaps(spark, folder).collect()}
    assert got == want


def test_readings_per_city_day(spark, folder, accepted):
    want = collections.Counter((m["city"], m["event"].date()) for m in accepted if m["event"] is not None)
    got = {(r["city"], r["day"]): r["readings"] for r in topic_reports.readings_per_city_day(spark, folder).collect()}
    assert got == dict(want)


def test_recent_readings_per_key(spark, folder, accepted):
    per_city = collections.defaultdict(list)
    for m in accepted:
        if m["event"] is not None:
            per_city[m["city"]].append(m)
    want = {}
    for c, rows in per_city.items():
        rows.sort(key=lambda m: (m["event"], *_arrival(m)), reverse=True)
        for i, m in enumerate(rows[:5], 1):
            want[(c, i)] = (m["partition"], m["offset"])
    got = {(r["city"], r["rank"]): (r["partition"], r["offset"])
           for r in topic_reports.recent_readings_per_key(spark, folder).collect()}
    assert got == want


def test_key_skew_report(spark, folder, accepted):
    counts = collections.Counter(m["CityName"] for m in accepted)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["raw_name"], r["messages"]) for r in
           topic_reports.key_skew_report(spark, folder).orderBy("rank").collect()]
    assert got == [(i, n, c) for i, (n, c) in enumerate(top, 1)]


def test_quantiles_are_within_one_percent(spark, folder, accepted):
    temps = collections.defaultdict(list)
    for m in accepted:
        if m["Temperature"] is not None:
            temps[m["city"]].append(m["Temperature"])
    for r in topic_reports.temperature_quantiles(spark, folder).collect():
        values = sorted(temps[r["city"]])
        n = len(values)
        assert r["readings"] == n
        for q, got in ((0.5, r["median"]), (0.95, r["p95"])):
            exact = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
