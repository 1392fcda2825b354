"""Archive queries against a brute-force version, and file-level rules."""

import collections
import re

import pytest

from barometer import schemas
from barometer.plans import archive_reports, boards
from barometer.sources.archive import archive_table_rows, file_profile, part_file_rows, scan_part_files
from barometer.sources.tables import read_table
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _listing(spark, folder):
    return read_table(spark, folder, "archive_files", schemas.FILE_LISTING)


def test_part_rows_match_brute_force(spark, folder):
    got = collections.Counter(tuple(r) for r in part_file_rows(_listing(spark, folder)).collect())
    assert got == collections.Counter(ref.part_rows(folder))


def test_table_rows_count_every_line_of_visible_files(spark, folder):
    want = 0
    for r in ref.rows(folder, "archive_files"):
        name = r["path"].rsplit("/", 1)[-1]
        if not name.startswith((".", "_")):
            want += len(ref.file_lines(r["content"]))
    assert archive_reports.archive_row_count(spark, folder).first()["rows"] == want
    assert archive_table_rows(_listing(spark, folder)).count() == want


def test_file_inventory(spark, folder):
    files = ref.rows(folder, "archive_files")
    copies = collections.Counter(bytes(r["content"]) for r in files)
    got = {r["path"]: r for r in archive_reports.archive_file_inventory(spark, folder).collect()}
    assert set(got) == {r["path"] for r in files}
    for r in files:
        name = r["path"].rsplit("/", 1)[-1]
        g = got[r["path"]]
        assert g["lines"] == bytes(r["content"]).count(b"\n")
        assert g["copies"] == copies[bytes(r["content"])]
        kind = "hidden" if name.startswith((".", "_")) else "part" if re.fullmatch(r"part-.*\.csv", name) else "other"
        assert g["kind"] == kind
        if kind != "hidden":
            widest = max((len(ref.split_csv_line(x)) for x in ref.file_lines(r["content"])), default=0)
            assert g["max_fields"] == widest


def test_file_scan_caps_names_before_usability(spark, folder):
    listing = _listing(spark, folder)
    parts = sorted(r["path"] for r in ref.rows(folder, "archive_files")
                   if re.fullmatch(r"part-.*\.csv", r["path"].rsplit("/", 1)[-1]))
    keep = set(parts[-5:])
    usable = {r["path"] for r in file_profile(listing).where("usable").collect()}
    want = sum(len(ref.file_lines(r["content"])) for r in ref.rows(folder, "archive_files")
               if r["path"] in keep and r["path"] in usable)
    assert scan_part_files(listing, 5).count() == want


def test_stored_board(spark, folder):
    best = {}
    for row in ref.part_rows(folder):
        name, temp, hum, ctime, cdate = row
        city = ref.canonical(name)
        if city not in ref.WATCHLIST or ctime is None:
            continue
        key = (ctime, temp is not None, temp or 0.0, hum is not None, hum or 0, name is not None, name or "")
        if city not in best or key > best[city][0]:
            best[city] = (key, row)
    got = {r["position"]: r for r in boards.stored_board(spark, folder).collect()}
    assert set(got) == {ref.WATCHLIST[c] for c in best}
    for c, (_, row) in best.items():
        r = got[ref.WATCHLIST[c]]
        assert (r["CreationTime"], r["Temperature"]) == (row[3], row[1])
        assert r["CreationDate"] == (row[4] if row[4] else row[3][:10])


def test_top_recent_is_ordered_and_bounded(spark, folder):
    rows = archive_reports.top_recent_readings(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) <= 500
    times = [r["CreationTime"] for r in rows if r["CreationTime"] is not None]
    assert times == sorted(times, reverse=True)


def test_dedupe_archive_rows_keeps_counts(spark, folder):
    want = collections.Counter(ref.part_rows(folder))
    got = {tuple(r)[:5]: r["copies"] for r in archive_reports.dedupe_archive_rows(spark, folder).collect()}
    assert got == dict(want)


def test_encode_reading_json_round_trips(spark, folder):
    import json
    got = collections.Counter()
    for r in archive_reports.encode_reading_json(spark, folder).collect():
        doc = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(doc) == ["CityName", "Temperature", "Humidity", "CreationTime"]
        got[(doc["CityName"], doc["Temperature"], doc["Humidity"], doc["CreationTime"])] += 1
    want = collections.Counter((n, t, h, c) for n, t, h, c, _ in ref.part_rows(folder))
    assert got == want


def test_file_scan_by_modification_time(spark, folder):
    listing = _listing(spark, folder)
    parts = [r for r in ref.rows(folder, "archive_files")
             if re.fullmatch(r"part-.*\.csv", r["path"].rsplit("/", 1)[-1])]
    keep = {r["path"] for r in sorted(parts, key=lambda r: (r["modificationTime"], r["path"]))[-5:]}
    usable = {r["path"] for r in file_profile(listing).where("usable").collect()}
    want = sum(len(ref.file_lines(r["content"])) for r in parts if r["path"] in keep and r["path"] in usable)
    assert scan_part_files(listing, 5, newest_by="modificationTime").count() == want


def test_board_modes(spark, folder):
    live = {r["position"] for r in boards.board(spark, folder, "live").collect()}
    stored = {r["position"] for r in boards.board(spark, folder, "stored").collect()}
    auto = boards.board(spark, folder, "auto").collect()
    assert live and stored and {r["source"] for r in auto} == {"live"}
    with pytest.raises(ValueError):
        boards.board(spark, folder, "sideways")
