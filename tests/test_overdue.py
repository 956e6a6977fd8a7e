"""Overdue requests from a stream, against plain Python over the whole table."""

from datetime import timedelta

from stratus.streaming import overdue
from stratus.streaming.sources import stream_files
from tests.brute import load, triage_one
from tests.test_streaming import _split


def expected(folder):
    requests = load(folder, "SELECT request_id, location_id, created_at, hourly FROM '{folder}/fetch_requests.parquet' WHERE run_date IS NOT NULL")
    responses = load(folder, "SELECT request_id, landed_at, payload FROM '{folder}/api_responses.parquet'")
    clock = max(r[1] for r in responses)
    found = set()
    for request, location, created, hourly in requests:
        deadline = created + timedelta(hours=24)
        landed = [p for r, at, p in responses if r == request and at <= deadline]
        if deadline < clock and all(triage_one(p, hourly)[1] is not None for p in landed):
            found.add((request, location, deadline.replace(tzinfo=None), len(landed)))
    return found


def test_each_overdue_request_is_reported_once(spark, odd, sf001, tmp_path):
    for folder in (odd, sf001):
        rows = [tuple(r) for r in overdue.overdue_requests(spark, folder).collect()]
        assert len(rows) == len(set(rows)) and {r[0] for r in rows} == {r[0] for r in expected(folder)}
        assert {(r[0], r[3]) for r in rows} == {(r[0], r[3]) for r in expected(folder)}


def test_restarts_neither_repeat_nor_lose_reports(spark, odd, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    whole = spark.read.parquet(f"{odd}/api_responses.parquet")
    requests = lambda: spark.read.parquet(f"{odd}/fetch_requests.parquet")
    for path in _split(f"{odd}/api_responses.parquet", tmp_path / "staged", 3, "response_id"):
        path.rename(landing / path.name)
        stream = stream_files(spark, str(landing), "api_responses", 1)
        overdue.run_overdue_watch(spark, stream, lambda: whole, requests, target, f"{target}/_checkpoint")
    rows = [r.request_id for r in overdue.reported(spark, target).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {r[0] for r in expected(odd)}
