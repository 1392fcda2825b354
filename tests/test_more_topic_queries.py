"""More topic and board queries against a brute-force version."""

import collections
import datetime as dt
import math

import pytest

from barometer.plans import boards, topic_reports
from tests import brute_force as ref

CASABLANCA = dt.timezone(dt.timedelta(hours=1))


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _arrival(m):
    return (_utc(m["timestamp"]), m["partition"], m["offset"])


def _local(ts):
    """Casablanca wall clock of a UTC instant for the span of the data (2024)."""
    u = _utc(ts)
    back = dt.datetime(2024, 3, 10, 2) <= u < dt.datetime(2024, 4, 14, 2)
    return u + (dt.timedelta(0) if back else dt.timedelta(hours=1))


def _instant(wall):
    """Earliest UTC instant of a Casablanca wall clock, None when skipped."""
    for off in (1, 0):
        u = wall - dt.timedelta(hours=off)
        if _local(u) == wall:
            return u
    return None


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(folder):
    return ref.accepted_messages(folder)


def test_live_board_name_order(spark, folder, accepted):
    per_name = {}
    for m in accepted:
        if m["CityName"] not in per_name or _arrival(m) > _arrival(per_name[m["CityName"]]):
            per_name[m["CityName"]] = m
    best = {}
    for name, m in per_name.items():
        c = m["city"]
        if c in ref.WATCHLIST and (c not in best or name.encode() > best[c]["CityName"].encode()):
            best[c] = m
    got = {r["position"]: (r["CreationTime"], r["Temperature"])
           for r in boards.live_board_name_order(spark, folder).collect()}
    assert got == {ref.WATCHLIST[c]: (m["CreationTime"], m["Temperature"]) for c, m in best.items()}


def test_collapse_aliases(spark, folder, accepted):
    best, names = {}, collections.defaultdict(set)
    for m in accepted:
        names[m["city"]].add(m["CityName"])
        if m["city"] not in best or _arrival(m) > _arrival(best[m["city"]]):
            best[m["city"]] = m
    got = {r["city"]: (r["raw_name"], r["aliases"]) for r in boards.collapse_aliases(spark, folder).collect()}
    assert got == {c: (m["CityName"], len(names[c])) for c, m in best.items()}


def test_live_vs_stored_diff(spark, folder, accepted):
    live, timed = {}, {}
    for m in accepted:
        c = m["city"]
        if c not in ref.WATCHLIST:
            continue
        if c not in live or _arrival(m) > _arrival(live[c]):
            live[c] = m
        if m["event"] is not None and (c not in timed or (m["event"], *_arrival(m)) > (timed[c]["event"], *_arrival(timed[c]))):
            timed[c] = m
    got = {r["city"]: tuple(r)[1:] for r in topic_reports.live_vs_stored_diff(spark, folder).collect()}
    want = {}
    for c, m in live.items():
        t = timed.get(c)
        tp = (t["partition"], t["offset"]) if t else (None, None)
        want[c] = (m["partition"], m["offset"], *tp, (m["partition"], m["offset"]) != tp)
    assert got == want


def test_city_daily_extremes(spark, folder, accepted):
    days = collections.defaultdict(list)
    for m in accepted:
        if m["city"] in ref.WATCHLIST and m["event"] is not None and m["Temperature"] is not None:
            days[(m["city"], m["event"].date())].append(m)
    want = {}
    for k, ms in days.items():
        hi = min(ms, key=lambda m: (-m["Temperature"], m["event"]))
        lo = min(ms, key=lambda m: (m["Temperature"], m["event"]))
        want[k] = (hi["Temperature"], hi["CreationTime"], lo["Temperature"], lo["CreationTime"])
    got = {(r["city"], r["day"]): (r["max_temperature"], r["max_at"], r["min_temperature"], r["min_at"])
           for r in topic_reports.city_daily_extremes(spark, folder).collect()}
    assert got == want


def test_hourly_city_stats(spark, folder, accepted):
    groups = collections.defaultdict(list)
    for m in accepted:
        if m["event"] is not None:
            groups[(m["city"], m["event"].replace(minute=0, second=0))].append(m)
    got = {(r["city"], r["hour"]): r for r in topic_reports.hourly_city_stats(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, ms in groups.items():
        temps = [m["Temperature"] for m in ms if m["Temperature"] is not None]
        hums = [m["Humidity"] for m in ms if m["Humidity"] is not None]
        r = got[k]
        assert r["readings"] == len(ms)
        assert r["min_temperature"] == (min(temps) if temps else None)
        assert r["max_temperature"] == (max(temps) if temps else None)
        assert (r["mean_temperature"] is None) == (not temps)
        if temps:
            assert math.isclose(r["mean_temperature"], sum(temps) / len(temps), rel_tol=1e-9)
        if hums:
            assert math.isclose(r["mean_humidity"], sum(hums) / len(hums), rel_tol=1e-9)


def test_stale_and_first_seen(spark, folder, accepted):
    last, first = {}, {}
    for m in accepted:
        if m["event"] is None:
            continue
        last[m["city"]] = max(last.get(m["city"], m["event"]), m["event"])
        first[m["city"]] = min(first.get(m["city"], m["event"]), m["event"])
    top = max(last.values())
    want = {c: (t, int((top - t).total_seconds() // 3600)) for c, t in last.items()
            if t < top - dt.timedelta(hours=24)}
    got = {r["city"]: (r["last_seen"], r["hours_behind"]) for r in topic_reports.stale_keys(spark, folder).collect()}
    assert got == want
    new = collections.Counter(t.date() for t in first.values())
    got_new = {r["day"]: r["new_keys"] for r in topic_reports.first_seen_keys(spark, folder).collect()}
    assert got_new == dict(new)


def test_measure_range_check(spark, folder, accepted):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in accepted:
        w = want[m["city"]]
        t, h = m["Temperature"], m["Humidity"]
        w[0] += 1
        w[1] += t is not None and (t < -90 or t > 60)
        w[2] += h is not None and (h < 0 or h > 100)
        w[3] += t is None or h is None
    got = {r["city"]: list(tuple(r)[1:]) for r in topic_reports.measure_range_check(spark, folder).collect()}
    assert got == dict(want)


def test_invalid_time_rows(spark, folder):
    import re
    want = {}
    seen = set()
    for r in ref.rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        ok, doc = ref.strict_json(r["value"])
        if not ok or not isinstance(doc, dict) or not isinstance(doc.get("CityName"), str) or doc["CityName"] == "":
            continue
        t = doc.get("CreationTime")
        if ref.wall_clock(t) is not None:
            continue
        if t is None:
            reason = "missing"
        elif not isinstance(t, str):
            reason = "not_text"
        elif t == "":
            reason = "empty"
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            reason = "impossible_date"
        else:
            reason = "bad_format"
        want[(r["partition"], r["offset"])] = (t if isinstance(t, str) else None, reason)
    got = {(r["partition"], r["offset"]): (r["raw_time"], r["reason"])
           for r in topic_reports.invalid_time_rows(spark, folder).collect()}
    assert got == want


def test_utc_conversion_and_clock_changes(spark, folder, accepted):
    want_utc = {(m["partition"], m["offset"]): _instant(m["event"]) for m in accepted if m["event"] is not None}
    got_utc = {(r["partition"], r["offset"]): r["event_utc"]
               for r in topic_reports.creation_time_to_utc(spark, folder).collect()}
    assert got_utc == want_utc
    want_kind = {}
    for m in accepted:
        e = m["event"]
        if e is None:
            continue
        if dt.datetime(2024, 3, 10, 2) <= e < dt.datetime(2024, 3, 10, 3):
            want_kind[(m["partition"], m["offset"])] = "ambiguous"
        elif dt.datetime(2024, 4, 14, 2) <= e < dt.datetime(2024, 4, 14, 3):
            want_kind[(m["partition"], m["offset"])] = "nonexistent"
    got_kind = {(r["partition"], r["offset"]): r["kind"]
                for r in topic_reports.ambiguous_local_times(spark, folder).collect()}
    assert got_kind == want_kind


def test_live_rows_receive_stamp(spark, folder, accepted):
    want = {(m["partition"], m["offset"]): _local(m["timestamp"]).strftime("%Y-%m-%d %H:%M:%S") for m in accepted}
    got = {(r["partition"], r["offset"]): r["received_local"]
           for r in topic_reports.live_rows_normalized(spark, folder).collect()}
    assert got == want


def test_board_as_of_refresh_and_staleness(spark, folder, accepted):
    refreshes = ref.rows(folder, "board_refreshes")
    by_city = collections.defaultdict(list)
    for m in accepted:
        if m["city"] in ref.WATCHLIST:
            by_city[m["city"]].append(m)
    want = {}
    for r in refreshes:
        at = _utc(r["refreshed_at"])
        for c, ms in by_city.items():
            seen = [m for m in ms if _utc(m["timestamp"]) <= at]
            if seen:
                m = max(seen, key=_arrival)
                want[(r["refresh_id"], ref.WATCHLIST[c])] = (m["CreationTime"], m["Temperature"])
    got = {(r["refresh_id"], r["position"]): (r["CreationTime"], r["Temperature"])
           for r in boards.board_as_of_refresh(spark, folder).collect()}
    assert got == want
    times = sorted(_utc(m["timestamp"]) for m in accepted)
    import bisect
    want_age = {}
    for r in refreshes:
        at = _utc(r["refreshed_at"])
        i = bisect.bisect_right(times, at)
        last = times[i - 1] if i else None
        want_age[r["refresh_id"]] = (last, int((at - last).total_seconds() // 1) if last else None)
    got_age = {r["refresh_id"]: (r["last_arrival"], r["age_seconds"])
               for r in boards.refresh_staleness(spark, folder).collect()}
    assert got_age == want_age


def test_late_rate_by_arrival_hour(spark, folder, accepted):
    want = collections.defaultdict(lambda: [0, 0])
    for m in accepted:
        hour = _utc(m["timestamp"]).replace(minute=0, second=0, microsecond=0)
        w = want[(m["city"], hour)]
        w[0] += 1
        inst = _instant(m["event"]) if m["event"] is not None else None
        w[1] += inst is not None and (_utc(m["timestamp"]) - inst).total_seconds() > 3600
    got = {(r["city"], r["arrival_hour"]): [r["readings"], r["late"]]
           for r in topic_reports.late_rate_by_arrival_hour(spark, folder).collect()}
    assert got == dict(want)


def test_board_flaps(spark, folder, accepted):
    refreshes = sorted(ref.rows(folder, "board_refreshes"), key=lambda r: (_utc(r["refreshed_at"]), r["refresh_id"]))
    by_city = collections.defaultdict(list)
    for m in accepted:
        if m["city"] in ref.WATCHLIST:
            by_city[m["city"]].append(m)
    shown = collections.defaultdict(list)
    for r in refreshes:
        at = _utc(r["refreshed_at"])
        for c, ms in by_city.items():
            seen = [m for m in ms if _utc(m["timestamp"]) <= at]
            if seen:
                m = max(seen, key=_arrival)
                shown[(r["instance"], ref.WATCHLIST[c])].append((m["partition"], m["offset"]))
    want = {k: (len(v), sum(a != b for a, b in zip(v, v[1:])), len(set(v))) for k, v in shown.items()}
    got = {(r["instance"], r["position"]): (r["refreshes"], r["changes"], r["messages_shown"])
           for r in boards.board_flaps(spark, folder).collect()}
    assert got == want


def test_default_reading_streaks(spark, folder, accepted):
    per_part = collections.defaultdict(list)
    for m in accepted:
        per_part[m["partition"]].append(m)
    want = set()
    for p, ms in per_part.items():
        ms.sort(key=lambda m: (_utc(m["timestamp"]), m["offset"]))
        run = []
        for m in ms + [None]:
            if m is not None and (m["CityName"], m["Temperature"], m["Humidity"]) == ("Rabat", 25.0, 50.0):
                run.append(m)
                continue
            if len(run) >= 2:
                want.add((p, run[0]["offset"], run[-1]["offset"], len(run)))
            run = []
    got = {(r["partition"], r["first_offset"], r["last_offset"], r["readings"])
           for r in topic_reports.default_reading_streaks(spark, folder).collect()}
    assert got == want


def test_sequence_numbers_match_a_global_count(spark):
    from barometer.operators.sequences import sequence_numbers
    from pyspark.sql import functions as F
    rows = [(k % 3, i, f"2024-01-01 00:{i % 7:02d}:00") for k in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "key int, i int, t string").withColumn("ts", F.to_timestamp("t"))
    got = sequence_numbers(df, ["key"], ["ts", "i"], F.date_trunc("minute", "ts"), "seq")
    for r in got.collect():
        same_key = sorted((x[2], x[1]) for x in rows if x[0] == r["key"])
        assert same_key.index((r["t"], r["i"])) + 1 == r["seq"]
