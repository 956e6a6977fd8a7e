"""Fetching: what is sent, tried again, landed and loaded."""

import json
import urllib.parse
from collections import defaultdict
from http.client import IncompleteRead

import duckdb
import pytest

from stratus.plans import fetch
from stratus.sources import archive
from tests.brute import load, local_to_utc, triage_one
from tests.oracle import _norm, _same, _sort_key


def final_replies(folder, retries=5):
    """The try that counts of every request, as a client sees it: (attempt, status, body)."""
    tries = {(r, a): (s, b) for r, a, s, b in load(folder, "SELECT request_id, attempt, status, body FROM '{folder}/archive_replies.parquet'")}
    found = {}
    for (request,) in load(folder, "SELECT request_id FROM '{folder}/fetch_requests.parquet'"):
        for attempt in range(1, retries + 2):
            status, body = tries.get((request, attempt), (None, None))
            found[request] = attempt, status, body
            if status is not None and not 500 <= status < 600:
                break
    return found


@pytest.fixture(autouse=True)
def no_pauses(monkeypatch):
    monkeypatch.setattr(archive, "BACKOFF_FACTOR", 0.0)


def test_every_request_lands_its_last_try(spark, odd, tmp_path):
    rows = fetch.fetch_archive(spark, odd, str(tmp_path / "landing"))
    assert {r.request_id: (r.attempt, r.status, r.body) for r in rows.collect()} == final_replies(odd)


def test_pauses_grow_and_tries_end(spark, tmp_path):
    requests = spark.createDataFrame([(1,), (2,)], "request_id long")
    replies = spark.createDataFrame([(1, 2, 429, "slow down"), (1, 3, 200, "never read")], "request_id long, attempt long, status int, body string")
    waits = []
    sent = archive.send(requests, archive.recorded_service(replies), str(tmp_path / "tries"), 5, 0.2, waits.append)
    assert waits == [0.2, 0.4, 0.8, 1.6, 3.2]
    assert sent == 2 + 2 + 4  # the first request twice, the second six times
    last = {r.request_id: (r.attempt, r.status) for r in spark.read.parquet(str(tmp_path / "tries")).filter("last").collect()}
    assert last == {1: (2, 429), 2: (6, None)}


def test_http_replies_and_broken_transfers(spark, tmp_path):
    # A made-up archive that breaks off its replies for the first place and answers for the second.
    def answer(url, timeout):
        query = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        if query["latitude"] == ["1.0"]:
            raise IncompleteRead(b"{")
        return 200, json.dumps({"asked": query["hourly"][0]})

    requests = spark.sql("SELECT id AS request_id, double(id) AS latitude, 0D AS longitude, date'2024-01-01' AS start_date, date'2024-01-02' AS end_date, array('rain', 'snowfall') AS hourly, 'UTC' AS timezone, string(null) AS temporal_resolution FROM range(1, 3)")
    archive.send(requests, archive.http_service("http://archive.invalid", answer, 2), str(tmp_path / "tries"), backoff=0)
    last = {r.request_id: (r.attempt, r.status, r.body) for r in spark.read.parquet(str(tmp_path / "tries")).filter("last").collect()}
    assert last == {1: (6, None, None), 2: (1, 200, '{"asked": "rain,snowfall"}')}


def test_a_stopped_backfill_goes_on_where_it_was(spark, odd, tmp_path):
    asked = []

    def service(requests, attempt):
        if attempt == 1:
            asked.append({r.request_id for r in requests.select("request_id").collect()})
        return recorded(requests, attempt)

    recorded = archive.recorded_service(spark.read.parquet(f"{odd}/archive_replies.parquet"))
    whole = fetch.fetch_backfill_range(spark, odd, "2014-01-01", "2025-12-31", landing=str(tmp_path / "whole"), service=service).count()
    all_asked = set().union(*asked)
    assert whole == len(all_asked) > 3
    asked.clear()
    fetch.fetch_backfill_range(spark, odd, "2014-01-01", "2025-12-31", landing=str(tmp_path / "parts"), service=service, chunk_requests=2, budget=3)
    first = set().union(*asked)
    assert 0 < len(first) < len(all_asked)
    hourly = dict(load(odd, "SELECT request_id, hourly FROM '{folder}/fetch_requests.parquet'"))
    fine = {r for r, (_, status, body) in final_replies(odd).items() if triage_one(json.dumps({"status": status, "body": body}), hourly[r])[1] is None}
    asked.clear()
    fetch.fetch_backfill_range(spark, odd, "2014-01-01", "2025-12-31", landing=str(tmp_path / "parts"), service=service, chunk_requests=3)
    assert set().union(*asked) == all_asked - (first & fine) and max(map(len, asked)) <= 3


def test_archive_to_mart(spark, odd, tmp_path):
    replies, hours = final_replies(odd), {}
    plan = load(odd, "SELECT request_id, location_id, hourly, timezone, created_at FROM '{folder}/fetch_requests.parquet' WHERE temporal_resolution IS NULL ORDER BY created_at, request_id")
    rejects = 0
    for request, location, hourly, zone, _ in plan:
        _, status, body = replies[request]
        if triage_one(json.dumps({"status": status, "body": body}), hourly)[1] is not None:
            rejects += 1
            continue
        found = json.loads(body)["hourly"]
        for i, text in enumerate(found["time"]):
            at = local_to_utc(text, zone)
            value = {v: found[v][i] for v in hourly}
            if value.get("temperature_2m") is not None and -50 <= value["temperature_2m"] <= 50 and at.year >= 2015:
                hours[location, at] = value
    months = defaultdict(list)
    for (location, at), value in hours.items():
        months[location, at.replace(day=1, hour=0, minute=0)].append(value)

    def of(values, name, how):
        known = [float(v[name]) for v in values if v.get(name) is not None]
        return how(known) if known else None

    mean = lambda x: sum(x) / len(x)
    measures = [("rain", sum), ("snowfall", sum), ("weather_code", max), ("temperature_2m", mean), ("relative_humidity_2m", mean)]
    want = sorted(((*key, *(of(values, *m) for m in measures)) for key, values in months.items()), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in fetch.archive_to_mart(spark, odd, str(tmp_path)).collect()), key=_sort_key)
    assert len(got) == len(want) > 0 and all(_same(x, y) for a, b in zip(got, want, strict=True) for x, y in zip(a, b, strict=True))
    assert duckdb.sql(f"SELECT count(*) FROM '{tmp_path}/loads/landed=rejects/*.parquet'").fetchall()[0][0] == rejects
