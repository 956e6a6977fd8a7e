import datetime as dt

import pytest

from stratus.plans import ingest
from tests import brute
from tests.oracle import _norm, _same, _sort_key, assert_same, plan_text


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_triage_matches_python_decoder(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = brute.triage_table(folder)
    got = {r.response_id: (r.request_id, r.status, r.reason, r.entries) for r in ingest.triage_responses(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_json_decode_matches_python_decoder(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = sorted((tuple(_norm(v) for v in r) for r in brute.json_hourly_rows(folder)), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in ingest.decode_json_hourly(spark, folder).collect()), key=_sort_key)
    assert len(got) == len(expected) > 0
    for a, b in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_local_times_across_daylight_saving(spark):
    from pyspark.sql import functions as F

    from stratus.functions.payload import local_to_utc

    cases = [
        ("2025-04-04T00:00", "Europe/Helsinki", "2025-04-03 21:00"),
        ("2025-03-30T03:00", "Europe/Helsinki", "2025-03-30 01:00"),
        ("2025-03-30T03:30", "Europe/Helsinki", "2025-03-30 01:00"),
        ("2025-03-30T04:00", "Europe/Helsinki", "2025-03-30 01:00"),
        ("2025-10-26T03:00", "Europe/Helsinki", "2025-10-26 00:00"),
        ("2025-10-26T04:00", "Europe/Helsinki", "2025-10-26 02:00"),
        ("2024-03-10T02:30", "America/St_Johns", "2024-03-10 05:30"),
    ]
    df = spark.createDataFrame([(t, z) for t, z, _ in cases], "t string, z string")
    got = [r.u for r in df.select(local_to_utc(F.col("t"), F.col("z")).alias("u")).collect()]
    want = [dt.datetime.fromisoformat(u) for _, _, u in cases]
    assert got == want
    assert [brute.local_to_utc(t, z) for t, z, _ in cases] == want


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_positional_decode_matches_reference_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert assert_same(ingest.decode_positional(spark, folder), folder, ingest.POSITIONAL_STEPS_SQL) > 0
    assert_same(ingest.response_metadata(spark, folder), folder, ingest.BLOCK_METADATA_SQL)


def test_payload_is_parsed_once(spark, sf001):
    plan = plan_text(ingest.decode_json_hourly(spark, sf001))
    assert plan.count("parseJson(payload") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rejects_summary_and_pending(spark, odd):
    triage = brute.triage_table(odd)
    import duckdb

    con = duckdb.connect()
    run_dates = dict(con.execute(f"SELECT request_id, run_date FROM '{odd}/fetch_requests.parquet'").fetchall())
    want = {}
    for rid, (req, status, reason, entries) in triage.items():
        if run_dates.get(req) is None:
            continue
        key = (run_dates[req], reason or "ok")
        want[key] = want.get(key, 0) + 1
    got = {(r.run_date, r.outcome): r.responses for r in ingest.rejects_summary(spark, odd).collect()}
    assert got == want
    answered = {req for req, status, reason, entries in triage.values() if reason is None}
    blocks = {r.request_id for r in ingest.decode_positional(spark, odd).select("block_id").join(
        spark.read.parquet(f"{odd}/positional_blocks.parquet").select("block_id", "request_id"), "block_id").collect()}
    all_requests = {r[0] for r in con.execute(f"SELECT request_id FROM '{odd}/fetch_requests.parquet'").fetchall()}
    pending = {r.request_id for r in ingest.pending_requests(spark, odd).collect()}
    assert pending == all_requests - answered - blocks
