"""Archive decoding, API responses and the remaining live outputs against a brute-force version."""

import ast
import datetime as dt
import json
import math

import pytest

from barometer.plans import api_reports, archive_reports, streams
from tests import brute_force as ref


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _archive_row(value):
    """The archive job's typed row for one message value (lenient JSON)."""
    if value is None:
        return (None,) * 5
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return (None,) * 5
    strict_ok, doc = ref.strict_json(value)
    lenient = False
    if not strict_ok:
        try:
            doc = json.loads(text)          # bare NaN
            lenient = True
        except ValueError:
            try:
                doc = ast.literal_eval(text)  # single-quoted strings
                lenient = True
            except (ValueError, SyntaxError):
                return (None,) * 5
    if not isinstance(doc, dict):
        return (None,) * 5
    def text_field(k):
        v = doc.get(k)
        return v if isinstance(v, str) else None
    t = doc.get("Temperature")
    temp = float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None
    h = doc.get("Humidity")
    hum = h if isinstance(h, int) and not isinstance(h, bool) and -2**31 <= h < 2**31 else None
    ct = text_field("CityName"), temp, hum, text_field("CreationTime")
    return (*ct, ref.wall_clock(ct[3]))


def test_archive_stream_rows(spark, folder):
    want, seen = {}, set()
    for r in ref.rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        want[(r["partition"], r["offset"])] = _archive_row(r["value"])
    got = {(r["partition"], r["offset"]): tuple(r)[2:] for r in streams.archive_stream(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert all(_same(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


def test_replay_keeps_the_span_only(spark, folder):
    start = dt.datetime(2024, 4, 1)
    want = {(r["partition"], r["offset"]) for r in ref.rows(folder, "topic_messages")
            if r["topic"] == "weather_obs" and _utc(r["timestamp"]) >= start}
    got = {(r["partition"], r["offset"]) for r in streams.topic_replay_from_time(spark, folder).collect()}
    assert got == want


def _outcome(r):
    if r["status_code"] is None:
        return "no_response", None
    if r["status_code"] != 200:
        return "http_error", None
    ok, doc = ref.strict_json(r["body"].encode() if r["body"] is not None else None)
    if not ok or not isinstance(doc, dict):
        return "bad_body", None
    main = doc.get("main")
    if not isinstance(doc.get("name"), str) or not isinstance(main, dict) or "temp" not in main or "humidity" not in main:
        return "incomplete", doc
    return "ok", doc


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def test_published_readings(spark, folder):
    want = {}
    for r in {r["response_id"]: r for r in ref.rows(folder, "api_responses")}.values():
        outcome, doc = _outcome(r)
        if outcome == "ok":
            want[r["response_id"]] = (doc["name"], _num(doc["main"]["temp"]), _num(doc["main"]["humidity"]), False)
        else:
            want[r["response_id"]] = ("Rabat", 25.0, 50.0, True)
    got = {r["response_id"]: (r["CityName"], r["Temperature"], r["Humidity"], r["is_default"])
           for r in api_reports.publish_readings(spark, folder).collect()}
    assert got == want


def test_extract_response_fields(spark, folder):
    want = {}
    for r in {r["response_id"]: r for r in ref.rows(folder, "api_responses")}.values():
        if r["status_code"] != 200:
            continue
        outcome, doc = _outcome(r)
        if doc is None:
            ok, doc = ref.strict_json(r["body"].encode() if r["body"] is not None else None)
            doc = doc if ok and isinstance(doc, dict) else None
        if doc is None:
            want[r["response_id"]] = (None, None, None, False)
            continue
        main = doc.get("main") if isinstance(doc.get("main"), dict) else {}
        name = doc.get("name") if isinstance(doc.get("name"), str) else None
        want[r["response_id"]] = (name, _num(main.get("temp")), _num(main.get("humidity")), outcome == "ok")
    got = {r["response_id"]: tuple(r)[1:] for r in api_reports.extract_response_fields(spark, folder).collect()}
    assert got == want


def test_live_outputs(spark, folder):
    accepted = ref.accepted_messages(folder)
    arrival = lambda m: (_utc(m["timestamp"]), m["partition"], m["offset"])
    counters = streams.live_counters(spark, folder).first()
    assert counters["messages_seen"] == len(accepted)
    assert _utc(counters["last_received_at"]) == max(_utc(m["timestamp"]) for m in accepted)
    recent = [(r["partition"], r["offset"]) for r in streams.live_recent_rows(spark, folder).orderBy("rank").collect()]
    assert recent == [(m["partition"], m["offset"]) for m in sorted(accepted, key=arrival, reverse=True)[:200]]
    latest = {}
    for m in accepted:
        if m["CityName"] not in latest or arrival(m) > arrival(latest[m["CityName"]]):
            latest[m["CityName"]] = m
    got = {r["CityName"]: (r["partition"], r["offset"], r["CreationDate"])
           for r in streams.live_latest_by_key(spark, folder).collect()}
    assert got == {n: (m["partition"], m["offset"], m["CreationDate"]) for n, m in latest.items()}


def test_error_status_and_quarantine(spark, folder):
    bad, non_object, quarantine, seen = [], 0, {}, set()
    for r in ref.rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        key = (r["partition"], r["offset"])
        v = r["value"]
        ok, doc = ref.strict_json(v)
        if v is None:
            reason = "tombstone"
        else:
            try:
                bytes(v).decode("utf-8")
                reason = None if ok else "not_json"
            except UnicodeDecodeError:
                reason = "bad_utf8"
        if reason is not None:
            bad.append((_utc(r["timestamp"]), r["partition"], r["offset"]))
        elif not isinstance(doc, dict):
            reason = "not_object"
            non_object += 1
        elif not isinstance(doc.get("CityName"), str) or doc["CityName"] == "":
            reason = "no_city"
        elif ref.wall_clock(doc.get("CreationTime")) is None:
            reason = "bad_time"
        if reason:
            quarantine[key] = reason
    status = streams.live_error_status(spark, folder).first()
    assert status["undecodable"] == len(bad) and status["non_object"] == non_object
    last = max(bad) if bad else (None, None, None)
    assert (status["last_partition"], status["last_offset"]) == last[1:]
    got = {(r["partition"], r["offset"]): r["reason"] for r in streams.quarantine_bad_messages(spark, folder).collect()}
    assert got == quarantine


def test_top_recent_matches_brute_force(spark, folder):
    rows = []
    for r in ref.rows(folder, "archive_files"):
        if not r["path"].rsplit("/", 1)[-1].startswith((".", "_")):
            rows.extend(ref.archive_row(x) for x in ref.file_lines(r["content"]))
    def key(row):
        name, temp, hum, ctime, _ = row
        return (ctime is not None, ctime or "", temp is not None, temp or 0.0, hum is not None, hum or 0,
                name is not None, name or "")
    want = sorted(rows, key=key, reverse=True)[:500]
    got = [tuple(r)[1:] for r in archive_reports.top_recent_readings(spark, folder).orderBy("rank").collect()]
    assert [key(g) for g in got] == [key(w) for w in want]


def test_requested_vs_returned_city(spark, folder):
    import collections
    want = collections.Counter()
    for r in {r["response_id"]: r for r in ref.rows(folder, "api_responses")}.values():
        if r["status_code"] != 200:
            continue
        ok, doc = ref.strict_json(r["body"].encode() if r["body"] is not None else None)
        if ok and isinstance(doc, dict) and isinstance(doc.get("name"), str):
            want[(r["requested_city"], doc["name"])] += 1
    got = {(x["requested_city"], x["returned_name"]): (x["responses"], x["same_canonical"])
           for x in api_reports.requested_vs_returned_city(spark, folder).collect()}
    assert got == {k: (v, ref.canonical(k[0]) == ref.canonical(k[1])) for k, v in want.items()}


def test_archive_topic_reconciliation(spark, folder):
    import collections
    expected, seen = collections.Counter(), set()
    for r in ref.rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        row = _archive_row(r["value"])
        if row[4] is not None:
            expected[row[4].date()] += 1
    archived = collections.defaultdict(list)
    for row in ref.part_rows(folder):
        t = ref.wall_clock(row[3])
        if t is not None:
            archived[t.date()].append(row)
    got = {r["day"]: tuple(r)[1:] for r in archive_reports.archive_topic_reconciliation(spark, folder).collect()}
    days = set(expected) | set(archived)
    assert got == {d: (expected[d], len(archived[d]), len(set(archived[d])), len(archived[d]) - expected[d])
                   for d in days}
