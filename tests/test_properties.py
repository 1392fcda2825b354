"""Property tests: canonical names and the JSON encode/decode round trip."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barometer.functions import canonical_city
from barometer.operators.messages import READING_FIELDS, decoded, with_fields
from tests import brute_force as ref

# Names built from city fragments, Unicode white space and arbitrary text.
FRAGMENTS = ["Rabat", "rabat", "CASABLANCA", "Grand Casablanca", "Marrakech", "marrakesh", "Fes", "Sale"]
SPACES = [" ", "\t", " ", " ", "​", "　", "\n"]
names = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.sampled_from(SPACES), st.text(max_size=4)),
                 max_size=4).map("".join)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=40))
def test_canonical_matches_the_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    rows = df.select("n", canonical_city(F.col("n")).alias("c")).select(
        "n", "c", canonical_city(F.col("c")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == ref.canonical(r["n"])
        assert r["cc"] == r["c"]


readings = st.tuples(
    st.one_of(st.none(), names),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1)),
    st.one_of(st.none(), st.text(max_size=20)),
)


@SLOW
@given(st.lists(readings, min_size=1, max_size=30))
def test_encoded_readings_decode_to_the_same_values(spark, rows):
    df = spark.createDataFrame(rows, "CityName string, Temperature double, Humidity int, CreationTime string")
    value = F.encode(F.to_json(F.struct("CityName", "Temperature", "Humidity", "CreationTime"),
                               {"ignoreNullFields": "false"}), "UTF-8")
    msgs = df.select(value.alias("value"), F.lit("weather_obs").alias("topic"))
    back = with_fields(decoded(msgs)).select(
        READING_FIELDS["CityName"]().alias("n"), READING_FIELDS["Temperature"]().alias("t"),
        READING_FIELDS["Humidity"]().alias("h"), READING_FIELDS["event_text"]().alias("c")).collect()
    for (name, temp, hum, ctime), r in zip(rows, back):
        assert r["n"] == name and r["c"] == ctime
        assert (r["t"] is None) == (temp is None) and (temp is None or math.isclose(r["t"], temp, rel_tol=1e-15, abs_tol=0.0))
        assert r["h"] == (None if hum is None else float(hum))
