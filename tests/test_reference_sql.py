"""Spark plans against their reference SQL, run by DuckDB over the same tables."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from barometer.plans import api_reports, refresh_reports, reference_sql, topic_reports

PLANS = {
    "board_source_select": refresh_reports.board_source_select,
    "instance_usage": refresh_reports.instance_usage,
    "offset_gaps": topic_reports.offset_gaps,
    "duplicate_payloads": topic_reports.duplicate_payloads,
    "local_time_stamp": api_reports.local_time_stamp,
    "response_error_summary": api_reports.response_error_summary,
    "default_rows_by_request": api_reports.default_rows_by_request,
}
TABLES = ["topic_messages", "api_responses", "archive_files", "board_refreshes"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def test_every_reference_has_a_plan():
    assert set(reference_sql.all_queries()) == set(PLANS)


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_plan_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    want = collections.Counter(_duck(folder, reference_sql.all_queries()[name]))
    got = collections.Counter(tuple(_norm(v) for v in r) for r in PLANS[name](spark, folder).collect())
    assert got == want
