"""Properties of the models and decoders on small hand-made inputs."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions import payload as P
from stratus.operators import decode, marts, staging
from stratus.schemas import RAW_SCHEMA

BASE = datetime(2016, 1, 1, tzinfo=timezone.utc)

measure = st.one_of(st.none(), st.integers(-200, 200).map(lambda v: v * 0.25))
temperature = st.one_of(st.none(), st.integers(-240, 240).map(lambda v: v * 0.25))
raw_row = st.tuples(
    st.integers(1, 3),  # location
    st.integers(1, 6),  # load stamp
    st.integers(0, 24 * 70),  # hour offset
    temperature,
    measure,
    measure,
    st.sampled_from([None, 0.0, 3.0, 61.0, 77.0, 95.0]),
    measure,
)


def _frame(spark, rows):
    # Rows sharing (location, load, hour) are made equal, as loads promise.
    first = {}
    for loc, seq, hour, t, rain, snow, code, hum in rows:
        first.setdefault((loc, seq, hour), (t, rain, snow, code, hum))
    data = [
        (loc, seq, BASE + timedelta(hours=hour), *first[(loc, seq, hour)][:4], 0.0, first[(loc, seq, hour)][4], 0.0)
        for loc, seq, hour, *_ in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def _mart_rows(df):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_row, min_size=1, max_size=40))
def test_staging_is_unique_and_partitioning_free(spark, rows):
    raw = _frame(spark, rows)
    staged = staging.stg_weather_data(raw)
    keys = staged.groupBy("location_id", "date").count()
    assert keys.filter("count > 1").count() == 0
    reshuffled = staging.stg_weather_data(raw.repartition(7, "ingest_seq"))
    assert _mart_rows(marts.dm_monthly_weather(staged)) == _mart_rows(marts.dm_monthly_weather(reshuffled))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_row, min_size=1, max_size=30))
def test_appending_a_load_twice_leaves_the_mart_unchanged(spark, rows):
    raw = _frame(spark, rows)
    once = marts.dm_monthly_weather(staging.stg_weather_data(raw))
    twice = marts.dm_monthly_weather(staging.stg_weather_data(raw.unionByName(raw)))
    assert _mart_rows(once) == _mart_rows(twice)


def _blocks(spark, blocks, hourly):
    df = spark.createDataFrame(
        [(i, 1, 60.0, 25.0, 8.0, "UTC", "UTC", 0, s, e, step, v) for i, (s, e, step, v) in enumerate(blocks)],
        "block_id long, request_id long, latitude double, longitude double, elevation double, timezone string, "
        "timezone_abbreviation string, utc_offset_seconds int, time_start long, time_end long, interval_seconds long, "
        "variables array<array<double>>",
    )
    req = spark.createDataFrame([(1, hourly)], "request_id long, hourly array<string>")
    return decode.decode_positional(df, req)


def test_time_axis_cases(spark):
    hourly = ["temperature_2m"]
    rows = _blocks(spark, [(1420070400, 1420081200, 3600, [[1.0, float("nan"), 3.0]])], hourly).orderBy("hour_index").collect()
    assert [str(r.date) for r in rows] == ["2015-01-01 00:00:00", "2015-01-01 01:00:00", "2015-01-01 02:00:00"]
    assert [r.temperature_2m for r in rows] == [1.0, None, 3.0]
    six = _blocks(spark, [(1420070400, 1420156800, 21600, [[1.0, 2.0, 3.0, 4.0]])], hourly).collect()
    assert len(six) == 4
    assert _blocks(spark, [(1420070400, 1420070400, 3600, [[]])], hourly).count() == 0
    assert _blocks(spark, [(1420070400, 1420081200, 3600, [[1.0, 2.0]])], hourly).count() == 0


def test_eight_variable_order(spark):
    order = ["temperature_2m", "rain", "snowfall", "sunshine_duration", "soil_temperature_0_to_7cm", "weather_code",
             "relative_humidity_2m", "precipitation"]
    values = [[float(i)] for i in range(8)]
    row = _blocks(spark, [(1420070400, 1420074000, 3600, values)], order).first()
    assert row.weather_code == 5.0 and row.sunshine_duration == 3.0


def test_envelope_reasons(spark):
    # Made-up envelopes, one per rejection rule.
    body = '{\\"hourly\\": {\\"time\\": [\\"2024-01-01T00:00\\", \\"2024-01-01T01:00\\"], \\"rain\\": [0.1, null]}}'
    cases = {
        1: ('{"status": 200, "body": "' + body + '"}', None),
        2: ('{"status": 429, "body": "<html>busy</html>"}', P.HTTP_ERROR),
        3: ('{"status": 200, "body": "{\\"hourly\\": {"}', P.INVALID_JSON),
        4: ('{"status": 200, "body": "{\\"hourly\\": ', P.INVALID_JSON),
        5: ('{"status": 200}', P.MISSING_HOURLY),
        6: ('{"status": 200, "body": "{}"}', P.MISSING_HOURLY),
        7: ('{"status": 200, "body": "{\\"hourly\\": {\\"time\\": [\\"2024-01-01T00:00\\"]}}"}', P.MISSING_VARIABLE),
        8: ('{"status": 200, "body": "{\\"hourly\\": {\\"time\\": [\\"2024-01-01T00:00\\"], \\"rain\\": [1, 2]}}"}', P.LENGTH_MISMATCH),
        9: ('{"status": 200, "body": "{\\"hourly\\": {\\"time\\": [\\"2024-01-01T00:00\\"], \\"rain\\": [\\"n/a\\"]}}"}', P.INVALID_JSON),
        10: ('{"status": 200, "body": "{\\"hourly\\": {\\"time\\": [\\"2024-1-01T00:00\\"], \\"rain\\": [1]}}"}', P.INVALID_TIME),
    }
    responses = spark.createDataFrame([(k, 1, v[0]) for k, v in cases.items()], "response_id long, request_id long, payload string")
    requests = spark.createDataFrame([(1, ["rain"])], "request_id long, hourly array<string>")
    got = {r.response_id: r.reason for r in decode.triage(decode.with_requests(responses, requests, ["hourly"])).collect()}
    assert got == {k: v[1] for k, v in cases.items()}
    entries = decode.triage_report(decode.triage(decode.with_requests(responses, requests, ["hourly"])))
    assert entries.filter(F.col("response_id") == 1).first().entries == 2
