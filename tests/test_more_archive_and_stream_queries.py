"""Archive boards and streaming plans against a brute-force version."""

import collections
import datetime as dt
import math

import pytest

from barometer.plans import archive_reports, boards, streams, topic_reports
from tests import brute_force as ref


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _key(row):
    """Order key of an archive row: CreationTime, Temperature, Humidity, name; nulls lowest."""
    name, temp, hum, ctime, cdate = row
    return (ctime, temp is not None, temp or 0.0, hum is not None, hum or 0, name is not None, name or "")


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def part_rows(folder):
    return ref.part_rows(folder)


def test_stored_board_name_order(spark, folder, part_rows):
    per_name = {}
    for row in part_rows:
        if row[0] is None or row[3] is None or ref.canonical(row[0]) not in ref.WATCHLIST:
            continue
        if row[0] not in per_name or _key(row)[:5] > _key(per_name[row[0]])[:5]:
            per_name[row[0]] = row
    best = {}
    for name, row in per_name.items():
        c = ref.canonical(name)
        if c not in best or name.encode() > best[c][0].encode():
            best[c] = row
    got = {r["position"]: (r["CreationTime"], r["Temperature"])
           for r in boards.stored_board_name_order(spark, folder).collect()}
    assert got == {ref.WATCHLIST[c]: (row[3], row[1]) for c, row in best.items()}


def test_sort_latest_by_name(spark, folder, part_rows):
    per_name = {}
    for row in part_rows:
        if row[0] is None or row[3] is None:
            continue
        if row[0] not in per_name or _key(row)[:5] > _key(per_name[row[0]])[:5]:
            per_name[row[0]] = row
    names = sorted(per_name, key=lambda n: n.encode())
    got = [(r["position"], r["CityName"], r["CreationTime"])
           for r in boards.sort_latest_by_name(spark, folder).orderBy("position").collect()]
    assert got == [(i, n, per_name[n][3]) for i, n in enumerate(names, 1)]


def test_board_daily_history(spark, folder, part_rows):
    valid = [(row, ref.wall_clock(row[3])) for row in part_rows]
    valid = [(row, t) for row, t in valid if t is not None]
    days = sorted({t.date() for _, t in valid})
    want = {}
    for day in days:
        for c, pos in ref.WATCHLIST.items():
            rows = [row for row, t in valid if ref.canonical(row[0]) == c and t.date() <= day]
            if rows:
                best = max(rows, key=_key)
                want[(day, pos)] = (best[3], best[1])
    got = {(r["day"], r["position"]): (r["CreationTime"], r["Temperature"])
           for r in boards.board_daily_history(spark, folder).collect()}
    assert got == want


def test_archive_readings_per_city_day(spark, folder, part_rows):
    rows = collections.defaultdict(list)
    for row in part_rows:
        t = ref.wall_clock(row[3])
        if t is not None:
            rows[(ref.canonical(row[0]), t.date())].append(row)
    got = {(r["city"], r["day"]): (r["rows"], r["distinct_rows"])
           for r in archive_reports.archive_readings_per_city_day(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in rows.items()}


def test_metric_series_reshapes_the_board(spark, folder):
    board = {r["position"]: r for r in boards.stored_board(spark, folder).collect()}
    got = {(r["position"], r["metric"]): r["value"] for r in boards.metric_series(spark, folder).collect()}
    want = {}
    for p, r in board.items():
        want[(p, "Temperature")] = r["Temperature"]
        want[(p, "Humidity")] = r["Humidity"]
    assert got == want


def test_classify_and_partition_counts(spark, folder):
    kinds, per_part = {}, collections.defaultdict(list)
    for r in ref.rows(folder, "topic_messages"):
        key = (r["topic"], r["partition"], r["offset"])
        if key in kinds:
            continue
        v = r["value"]
        ok, doc = ref.strict_json(v)
        if v is None:
            kind = "tombstone"
        else:
            try:
                bytes(v).decode("utf-8")
                utf8 = True
            except UnicodeDecodeError:
                utf8 = False
            if not utf8:
                kind = "bad_utf8"
            elif not ok:
                kind = "not_json"
            elif not isinstance(doc, dict):
                kind = "not_object"
            elif not isinstance(doc.get("CityName"), str) or doc["CityName"] == "":
                kind = "no_city"
            else:
                kind = "reading"
        kinds[key] = (kind, None if v is None else len(bytes(v)))
        per_part[key[:2]].append((r["offset"], _utc(r["timestamp"]), kind == "reading"))
    got = {(r["topic"], r["partition"], r["offset"]): (r["kind"], r["value_bytes"])
           for r in topic_reports.classify_message_values(spark, folder).collect()}
    assert got == kinds
    got_p = {(r["topic"], r["partition"]): tuple(r)[2:] for r in topic_reports.messages_per_partition(spark, folder).collect()}
    want_p = {k: (len(v), min(o for o, _, _ in v), max(o for o, _, _ in v), min(t for _, t, _ in v),
                  max(t for _, t, _ in v), sum(a for _, _, a in v)) for k, v in per_part.items()}
    assert {k: (v[0], v[1], v[2], _utc(v[3]), _utc(v[4]), v[5]) for k, v in got_p.items()} == want_p


def test_alias_inventory_and_near_misses(spark, folder):
    accepted = ref.accepted_messages(folder)
    counts = collections.Counter(m["CityName"] for m in accepted)
    per_city = collections.Counter()
    for n, c in counts.items():
        per_city[ref.canonical(n)] += c
    got = {(r["city"], r["raw_name"]): (r["messages"], r["share"])
           for r in topic_reports.alias_inventory(spark, folder).collect()}
    assert set(got) == {(ref.canonical(n), n) for n in counts}
    for (c, n), (msgs, share) in got.items():
        assert msgs == counts[n] and math.isclose(share, counts[n] / per_city[c])
    near = {n for n in counts if ref.canonical(n) not in ref.WATCHLIST
            and any(s in n.lower() for s in ("rabat", "casa", "marr"))}
    assert {r["raw_name"] for r in topic_reports.near_miss_names(spark, folder).collect()} == near


def test_stream_counts_equal_brute_force(spark, folder):
    accepted = ref.accepted_messages(folder)
    want = collections.defaultdict(lambda: [0, None])
    for m in accepted:
        w = want[m["city"]]
        w[0] += 1
        w[1] = max(w[1], _utc(m["timestamp"])) if w[1] else _utc(m["timestamp"])
    got = {r["city"]: [r["readings"], _utc(r["last_arrival"])] for r in streams.stream_city_counts(spark, folder).collect()}
    assert got == dict(want)
    hourly = collections.defaultdict(list)
    for m in accepted:
        if m["event"] is not None:
            hourly[(m["city"], m["event"].strftime("%Y-%m-%d %H:00:00"))].append(m["Temperature"])
    got_h = {(r["city"], r["hour"]): r["readings"] for r in streams.stream_hourly_counts(spark, folder).collect()}
    assert got_h == {k: len(v) for k, v in hourly.items()}


def test_upsert_and_dedupe_streams(spark, folder):
    accepted = ref.accepted_messages(folder)
    best = {}
    for m in accepted:
        if m["event"] is None:
            continue
        k = (m["event"], _utc(m["timestamp"]), m["partition"], m["offset"])
        if m["CityName"] not in best or k > best[m["CityName"]][0]:
            best[m["CityName"]] = (k, m)
    got = {r["CityName"]: (r["partition"], r["offset"]) for r in streams.latest_state_upsert(spark, folder).collect()}
    assert got == {n: (m["partition"], m["offset"]) for n, (_, m) in best.items()}
    first, seen = {}, set()
    for r in ref.rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or r["value"] is None or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        k = (_utc(r["timestamp"]), r["partition"], r["offset"])
        v = bytes(r["value"])
        if v not in first or k < first[v]:
            first[v] = k
    got_d = {(r["partition"], r["offset"]) for r in streams.dedupe_resent_messages(spark, folder).collect()}
    assert got_d == {(p, o) for _, p, o in first.values()}


def test_live_stream_queries(spark, folder):
    accepted = ref.accepted_messages(folder)
    snap = streams.live_snapshot(spark, folder).first()
    assert snap["messages_seen"] == len(accepted)
    assert snap["keys_held"] == len({m["CityName"] for m in accepted})
    assert snap["recent_rows"] == min(200, len(accepted))
    board = {r["position"]: r["CreationTime"] for r in streams.live_board(spark, folder).collect()}
    batch = {r["position"]: r["CreationTime"] for r in boards.live_board(spark, folder).collect()}
    assert board == batch
