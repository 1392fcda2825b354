"""Column functions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from barometer.functions import (
    ambiguous_local_time,
    canonical_city,
    event_time,
    local_text,
    local_to_utc,
    nonexistent_local_time,
)
from barometer.operators.messages import READING_FIELDS, archive_rows, decoded, is_accepted, value_kind, with_fields
from barometer.plans import api_reports
from barometer.streaming.live_state import decode_batch


def test_canonical_city_rules(spark):
    names = ["Rabat", " rabat ", " Rabat", "​Rabat", "Rabat-Sale", "Grand Casablanca",
             "CASABLANCA", "Marrakech", "marrakesh ", "Fes", "", "   ", None, "Marrakesh"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(canonical_city(F.col("n"))).collect()]
    assert got == ["Rabat", "Rabat", "Rabat", "​Rabat", "Rabat-Sale", "Casablanca", "Casablanca",
                   "Marrakesh", "Marrakesh", "Fes", "Unknown", "Unknown", "Unknown", "Marrakesh"]


def test_canonical_city_is_idempotent(spark):
    df = spark.createDataFrame([(n,) for n in ["  Grand Casablanca", "x ", "Marrakech"]], "n string")
    once = df.select(canonical_city(F.col("n")).alias("c"))
    twice = once.select(canonical_city(F.col("c")).alias("c2"), "c")
    assert all(r["c"] == r["c2"] for r in twice.collect())


def test_event_time_is_exact(spark):
    texts = ["2024-01-15 13:00:00", "2024-02-30 10:00:00", "2024-01-15T13:00:00Z",
             "2024-01-15 13:00:00.123", "", None, "2024-1-5 1:2:3", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 15, 13), None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_local_time_text_in_casablanca(spark):
    # Instants around the 2024 clock changes of the display zone.
    cases = [("2024-01-15 12:00:00", "2024-01-15 13:00:00"),
             ("2024-03-10 01:30:00", "2024-03-10 02:30:00"),
             ("2024-03-10 02:30:00", "2024-03-10 02:30:00"),
             ("2024-04-14 01:59:59", "2024-04-14 01:59:59"),
             ("2024-04-14 02:00:00", "2024-04-14 03:00:00")]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(u), want) for u, want in cases], "u timestamp, want string")
    for r in df.select(local_text(F.col("u")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_local_to_utc_and_clock_change_flags(spark):
    df = spark.createDataFrame([(t,) for t in ["2024-01-15 13:00:00", "2024-03-10 02:30:00",
                                               "2024-04-14 02:30:00", "2024-04-14 03:00:00"]], "t string")
    wall = event_time(F.col("t"))
    got = df.select(local_to_utc(wall).alias("u"), ambiguous_local_time(wall).alias("a"),
                    nonexistent_local_time(wall).alias("n")).collect()
    assert [r["u"] for r in got] == [dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 3, 10, 1, 30), None,
                                     dt.datetime(2024, 4, 14, 2)]
    assert [r["a"] for r in got] == [False, True, False, False]
    assert [r["n"] for r in got] == [False, False, True, False]


ODD_VALUES = [
    # Made-up message values covering each decode outcome.
    (b'{"CityName": "Rabat", "Temperature": 25.0, "Humidity": 50, "CreationTime": "2024-01-15 13:00:00"}', "reading"),
    (b"{'CityName': 'Rabat'}", "not_json"),
    (b'{"CityName": "X", "Temperature": NaN}', "not_json"),
    (b'{"CityName": "X"', "not_json"),
    (b"[1]", "not_object"),
    (b"7", "not_object"),
    (b"null", "not_object"),
    (b"{}", "no_city"),
    (b"", "not_json"),
    (None, "tombstone"),
    (b'\xff\xfe{"CityName": "A"}', "bad_utf8"),
    (b'{"CityName": ""}', "no_city"),
    (b'{"CityName": " "}', "reading"),
    (b'{"CityName": 12}', "no_city"),
    (b'{"CityName": "A"} trailing', "not_json"),
    (b'{"CityName": "A"} x}', "not_json"),
    (b'{"CityName": "A"},{"CityName": "B"}', "not_json"),
    (b'{"CityName": "A"}],[{"CityName": "B"}', "not_json"),
    (b'{"CityName": "A", "_end": 5} ', "reading"),
    (b'{"CityName": "A"},{"_end": 1}]', "not_json"),
    (b'1,0]', "not_json"),
    (b'1,{"_end": ""}]', "not_json"),
    (b'{"a": 1, "a": 2}', "no_city"),
    (b'[1] x', "not_json"),
    (b'7 8', "not_json"),
    (b'7,8', "not_json"),
    (b' [1, 2]', "not_object"),
]


def test_value_kinds(spark):
    df = spark.createDataFrame([(v, "weather_obs") for v, _ in ODD_VALUES], "value binary, topic string")
    d = decoded(df)
    got = [r[0] for r in d.select(value_kind(F.col("text"), F.col("payload"), F.col("value"))).collect()]
    assert got == [k for _, k in ODD_VALUES]
    acc = [r[0] for r in d.select(F.coalesce(is_accepted(F.col("text"), F.col("payload")), F.lit(False))).collect()]
    assert acc == [k == "reading" for _, k in ODD_VALUES]


def test_live_status_counts_the_same_values_as_undecodable(spark):
    rows = [(v, "weather_obs", 0, k, None) for k, (v, _) in enumerate(ODD_VALUES)]
    batch = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    flags = {r["offset"]: (r["ok"], r["bad"], r["non_object"]) for r in decode_batch(batch).collect()}
    kinds = [k for _, k in ODD_VALUES]
    assert flags == {at: (k == "reading", k in ("tombstone", "bad_utf8", "not_json"), k == "not_object")
                     for at, k in enumerate(kinds)}


def test_archive_takes_liberties_within_one_object_only(spark):
    # Made-up message values.
    values = {b"{'CityName': 'A', 'Temperature': NaN}": "A", b'{"CityName": "A"}': "A", b'{"CityName": "A"} x': None,
              b"{'CityName': 'A'},{'_end': 1}]": None, b"{'CityName': 'A'} {'CityName': 'B'}": None, b"{'CityName': 'A'": None}
    rows = spark.createDataFrame([(0, k, value) for k, value in enumerate(values)], "partition int, offset long, value binary")
    assert [r["CityName"] for r in archive_rows(rows).orderBy("offset").collect()] == list(values.values())


def test_response_bodies_are_not_shuffled(spark, small):
    for query in (api_reports.extract_response_fields, api_reports.response_error_summary, api_reports.default_rows_by_request):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        copies = [line for line in plan.splitlines() if "Aggregate [response_id" in line]
        assert copies and not any(" body#" in line for line in copies)


def test_live_measures_accept_numeric_strings(spark):
    vals = [b'{"CityName":"A","Temperature":"25.5","Humidity":50.5}',
            b'{"CityName":"A","Temperature":"warm","Humidity":"NaN"}',
            b'{"CityName":"A","Temperature":null,"Humidity":true}',
            b'{"CityName":"A","Temperature":-3,"Humidity":"60"}']
    df = spark.createDataFrame([(v, "weather_obs") for v in vals], "value binary, topic string")
    d = with_fields(decoded(df))
    got = d.select(READING_FIELDS["Temperature"](), READING_FIELDS["Humidity"]()).collect()
    assert [tuple(r) for r in got] == [(25.5, 50.5), (None, None), (None, None), (-3.0, 60.0)]


def test_live_time_and_date_defaults(spark):
    vals = [b'{"CityName":"A","CreationTime":"2024-02-30 10:00:00"}',
            b'{"CityName":"A"}',
            b'{"CityName":"A","CreationTime":"2024-01-15 13:00:00","CreationDate":"2024-01-14"}',
            b'{"CityName":"A","CreationTime":5,"CreationDate":""}']
    df = spark.createDataFrame([(v, "weather_obs") for v in vals], "value binary, topic string")
    d = with_fields(decoded(df))
    got = d.select(READING_FIELDS["CreationTime"](), READING_FIELDS["CreationDate"]()).collect()
    assert [tuple(r) for r in got] == [("2024-02-30 10:00:00", "2024-02-30"), ("", ""),
                                       ("2024-01-15 13:00:00", "2024-01-14"), ("", "")]


def test_archived_names_and_times_keep_numbers_as_text(spark):
    vals = [b'{"CityName":5,"CreationTime":true}', b"{'CityName':5,'CreationTime':true}",
            b'{"CityName":5,"CreationTime":true,"Temperature":NaN}', b'{"CityName":null}', b'[5]']
    df = spark.createDataFrame([(i, i, v) for i, v in enumerate(vals)], "partition int, offset long, value binary")
    got = {r["offset"]: (r["CityName"], r["CreationTime"]) for r in archive_rows(df).collect()}
    assert got == {0: ("5", "true"), 1: ("5", "true"), 2: ("5", "true"), 3: (None, None), 4: (None, None)}
