"""Physical plans: built-in expressions only, pushed-down filters, partial limits."""

import contextlib
import io

import pytest

from barometer.plans import archive_reports, boards, topic_reports


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLANS = {
    "live_board": boards.live_board,
    "stored_board": boards.stored_board,
    "late_arrivals": topic_reports.late_arrivals,
    "recent_readings_per_key": topic_reports.recent_readings_per_key,
    "hourly_city_stats": topic_reports.hourly_city_stats,
    "archive_file_inventory": archive_reports.archive_file_inventory,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_evaluation(spark, small, name):
    plan = _plan(PLANS[name](spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_topic_filter_reaches_the_scan(spark, small):
    plan = _plan(topic_reports.hourly_city_stats(spark, small))
    assert "EqualTo(topic,weather_obs)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_top_n_per_key_limits_before_the_shuffle(spark, small):
    plan = _plan(topic_reports.recent_readings_per_key(spark, small))
    assert "WindowGroupLimit" in plan


def test_latest_per_key_aggregates_partially(spark, small):
    plan = _plan(boards.stored_board(spark, small))
    assert "partial_max" in plan


@pytest.mark.parametrize("plan", [topic_reports.hourly_city_stats, topic_reports.classify_message_values,
                                  topic_reports.messages_per_partition])
def test_copy_removal_is_hash_based(spark, small, plan):
    text = _plan(plan(spark, small))
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("query", [
    topic_reports.late_arrivals, topic_reports.reading_gaps, topic_reports.offset_gaps,
    topic_reports.default_reading_streaks, boards.board_as_of_refresh, boards.refresh_staleness, boards.board_flaps])
def test_ordered_scans_read_the_topic_once(spark, small, query):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("FileScan" in line and "offset#" in line for line in plan.splitlines()) == 1
