"""Loads and reports over landed responses, against plain-Python decoding."""

import json
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stratus.operators import staging
from stratus.plans import landings, loads, single_city
from stratus.plans.ingest import POSITIONAL_BACKFILL_SQL
from stratus.sources import tables
from tests.brute import load, local_to_utc, triage_one
from tests.oracle import _norm, _same, _sort_key, assert_same

RESPONSES = """
SELECT r.response_id, r.landed_at, r.payload, q.location_id, q.hourly, q.timezone
FROM '{folder}/api_responses.parquet' r JOIN '{folder}/fetch_requests.parquet' q USING (request_id)
"""


def accepted(folder):
    """Each accepted response with its UTC times and its arrays by variable."""
    for response, landed, payload, location, hourly, zone in load(folder, RESPONSES):
        if triage_one(payload, hourly)[1] is None:
            body = json.loads(json.loads(payload)["body"])["hourly"]
            times = [local_to_utc(t, zone) for t in body["time"]]
            yield response, landed, location, times, {v: body[v] for v in hourly}


def assert_rows(df, expected):
    found = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected, strict=True):
        assert all(_same(x, y) for x, y in zip(a, b, strict=True)), (a, b)


def test_all_variables(spark, odd, tmp_path):
    rows = landings.load_all_variables(spark, odd, str(tmp_path))
    assert_rows(
        rows,
        [
            (response, i, v, location, t, None if values[i] is None else float(values[i]))
            for response, _, location, times, arrays in accepted(odd)
            for v, values in arrays.items()
            for i, t in enumerate(times)
        ],
    )
    rejects = spark.read.parquet(f"{tmp_path}/landed=rejects")
    assert rejects.filter("reason IS NULL").isEmpty()
    assert rejects.count() == len(load(odd, RESPONSES)) - len(list(accepted(odd)))


def test_reconciliation(spark, odd):
    present = duckdb.connect()
    present.execute("SET TimeZone='UTC'")
    held = {(a, _norm(b)) for a, b in present.execute(f"SELECT DISTINCT location_id, date FROM '{odd}/observations.parquet'").fetchall()}
    expected = []
    for response, _, location, times, _ in accepted(odd):
        missing = [t for t in set(times) if (location, t) not in held]
        expected.append((response, location, len(set(times)), len(missing), min(missing, default=None)))
    assert_rows(landings.load_reconciliation(spark, odd), expected)


def test_wind_and_pressure(spark, odd):
    latest = {}
    for response, landed, location, times, arrays in accepted(odd):
        if set(landings.WIND_VARIABLES) <= set(arrays):
            for i, t in enumerate(times):
                version = (landed, response, i)
                if (location, t) not in latest or latest[location, t][0] < version:
                    latest[location, t] = version, [arrays[v][i] for v in landings.WIND_VARIABLES]
    days = defaultdict(list)
    for (location, t), (_, values) in sorted(latest.items()):
        days[location, _norm(t.date())].append(values)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    expected = []
    for key, hours in days.items():
        strongest = max((h for h in hours if h[1] is not None), key=lambda h: h[1], default=[None] * 4)
        expected.append((*key, mean(h[0] for h in hours), mean(h[3] for h in hours), strongest[1], strongest[2], len(hours)))
    assert_rows(landings.wind_pressure_daily(spark, odd), expected)


def test_saved_files(spark, tmp_path):
    # Made-up files: a good answer, the same one again, a refusal, and an answer to nothing planned.
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "rain": [1.5, None]}})
    texts = {(1, 10): (200, body), (1, 11): (200, body), (1, 12): (429, ""), (7, 13): (200, body)}
    for (request, response), (status, text) in texts.items():
        folder = tmp_path / f"files/request_id={request}/response_id={response}"
        folder.mkdir(parents=True)
        (folder / "answer.json").write_text(json.dumps({"status": status, "body": text}))
    requests = spark.createDataFrame(
        [(1, 5, ["rain"], "UTC")], "request_id long, location_id long, hourly array<string>, timezone string"
    )
    rows = landings.load_saved_files(spark, str(tmp_path / "files"), requests, str(tmp_path / "raw"))
    found = sorted((r.response_id, r.location_id, r.hour_index, r.rain, r.temperature_2m) for r in rows.collect())
    assert [r[:3] for r in found] == [(10, 5, 0), (10, 5, 1), (11, 5, 0), (11, 5, 1)]
    assert [r[3:] for r in found] == [(1.5, None), (None, None)] * 2
    rejects = spark.read.parquet(str(tmp_path / "raw/landed=rejects")).collect()
    assert {(r.response_id, r.reason) for r in rejects} == {(12, "http_error"), (13, "unknown_request")}
    assert all(f"response_id={r.response_id}/" in r.file for r in rejects)
    landings.load_saved_files(spark, str(tmp_path / "files"), requests, str(tmp_path / "raw"))
    raw = spark.read.schema(tables.SCHEMAS["observations"]).parquet(str(tmp_path / "raw/landed=observations"))
    assert raw.count() == 8


@pytest.mark.parametrize("location", [None, 1])
def test_single_city(spark, odd, tmp_path, location):
    chosen = location or "(SELECT min(location_id) FROM valid)"
    sql = f"""
    WITH valid AS (
      SELECT * FROM ({POSITIONAL_BACKFILL_SQL})
      WHERE temperature_2m BETWEEN -50 AND 50 AND date >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
    ), latest AS (
      SELECT v.* FROM valid v JOIN (
        SELECT request_id, max(block_id) AS block_id FROM ({BLOCKS_WITH_ROWS}) GROUP BY 1
      ) USING (request_id)
      WHERE location_id = {chosen}
      QUALIFY row_number() OVER (PARTITION BY date ORDER BY block_id DESC) = 1
    )
    SELECT timezone('UTC', date_trunc('month', timezone('UTC', date))) AS date_month,
           sum(rain) AS total_rain, sum(snowfall) AS totalsnowfall, max(weather_code) AS max_weather_code,
           avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity
    FROM latest GROUP BY 1
    """
    assert_same(single_city.single_city_setup(spark, odd, location, str(tmp_path)), odd, sql)
    for name in ("observations", "fact_weather_data", "dm_monthly_weather"):
        assert "location_id" not in spark.read.parquet(f"{tmp_path}/{name}").columns


#: The blocks that can be decoded: one array per variable, one value per step.
BLOCKS_WITH_ROWS = """
SELECT request_id, block_id FROM positional_blocks JOIN fetch_requests USING (request_id)
WHERE len(variables) = len(hourly) AND coalesce(list_bool_and(list_transform(variables, lambda a:
  len(a) = greatest(0, ceil((time_end - time_start) / interval_seconds)))), true)
"""


def test_first_city_equals_decoded_one(spark, sf001, odd):
    for folder in (sf001, odd):
        blocks, requests = tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder)
        rows = staging.filter_valid(loads.positional_backfill_rows(blocks, requests))
        cities = sorted(r[0] for r in rows.select("location_id").distinct().collect())
        for skipped in range(len(cities) + 1):
            rest = requests.filter(~F.col("location_id").isin(cities[:skipped]))
            assert single_city.first_city(blocks, rest) == (cities[skipped] if skipped < len(cities) else None)


def test_reconciliation_looks_hours_up_by_day(spark, tmp_path):
    # A made-up answer whose last two times lie half an hour apart; the raw table holds one of them, twice.
    times = ["2024-05-01T10:00", "2024-05-01T11:00", "2024-05-01T11:30"]
    payload = json.dumps({"status": 200, "body": json.dumps({"hourly": {"time": times, "rain": [0.0, 0.1, 0.2]}})})
    made = {
        "fetch_requests": ([(1, 7, ["rain"], "UTC")], "request_id long, location_id long, hourly array<string>, timezone string"),
        "api_responses": ([(5, 1, payload)], "response_id long, request_id long, payload string"),
        "observations": ([(7, times[2]), (7, times[2]), (8, times[0])], "location_id long, date string"),
    }
    for name, (rows, schema) in made.items():
        table = spark.createDataFrame(rows, schema)
        if name == "observations":
            table = table.withColumn("date", F.col("date").cast("timestamp"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = landings.load_reconciliation(spark, str(tmp_path))
    assert [(r.response_id, r.hours, r.missing_hours, str(r.first_missing)) for r in found.collect()] == [(5, 3, 2, "2024-05-01 10:00:00")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or(" in plan and not re.search(r"Aggregate \[location_id#\d+L, date#", plan)
