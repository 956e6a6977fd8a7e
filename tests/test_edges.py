"""Inputs at the edges of what the jobs accept, all made up for these tests."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stratus.functions.payload import local_to_utc
from stratus.operators import decode
from stratus.plans import loads, models, reports
from stratus.schemas import RAW_SCHEMA
from stratus.sources import csv_lines, tables
from stratus.streaming.jobs import read_live_mart, run_monthly_mart_stream
from stratus.streaming.sources import stream_files


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def raw(spark, *rows):
    """Raw rows from (location, stamp, hour, temperature)."""
    return spark.createDataFrame([(*r, 0.0, 0.0, 0.0, 0.0, 50.0, 0.0) for r in rows], RAW_SCHEMA)


def write_tables(spark, folder, observations, source):
    observations.write.mode("overwrite").parquet(f"{folder}/observations.parquet")
    spark.read.parquet(f"{source}/condition_codes.parquet").write.mode("overwrite").parquet(f"{folder}/condition_codes.parquet")
    return folder


def test_very_long_body_is_accepted(spark):
    hourly = {"time": ["2024-01-01T00:00"], "rain": [1.5]}
    body = json.dumps({"hourly": hourly}) + " " * 20_100_000
    payload = json.dumps({"status": 200, "body": body})
    rows = [(1, payload, ["rain"]), (2, payload[:-5], ["rain"])]
    triaged = decode.triage(spark.createDataFrame(rows, "response_id long, payload string, hourly array<string>"))
    assert {r.response_id: r.reason for r in triaged.collect()} == {1: None, 2: "invalid_json"}


@pytest.mark.parametrize(
    ("zone", "local", "expected"),
    [
        ("Antarctica/Troll", "2024-03-31T02:30", "2024-03-31 01:00"),  # the clock jumps by two hours
        ("Europe/Berlin", "2024-03-31T02:30", "2024-03-31 01:00"),
        ("Australia/Lord_Howe", "2024-10-06T02:10", "2024-10-05 15:30"),  # by half an hour
        ("Europe/Berlin", "2024-10-27T02:30", "2024-10-27 00:30"),
    ],
)
def test_local_times_around_clock_changes(spark, zone, local, expected):
    df = spark.createDataFrame([(local, zone)], "t string, zone string")
    shown = df.select(F.date_format(local_to_utc(F.col("t"), F.col("zone")), "yyyy-MM-dd HH:mm")).first()[0]
    assert shown == expected


def test_second_carriage_return_is_rejected(spark):
    line = "2012-01-01 00:00:00+00:00,1,,,,,,,2"
    lines = spark.createDataFrame([("f", 2, line + "\r"), ("f", 3, line + "\r\r")], "file_name string, line_no long, line string")
    reasons = {r.line_no: r.reason for r in csv_lines.parse_export_lines(lines).collect()}
    assert reasons[2] is None and reasons[3] is not None


def test_reports_see_new_rows_beside_a_stored_fact(spark, sf0001, tmp_path):
    folder = write_tables(spark, str(tmp_path), raw(spark, (1, 1, utc(2024, 1, 5), 3.0)), sf0001)
    models.refresh_models(spark, folder, folder)
    raw(spark, (1, 2, utc(2024, 2, 5), 4.0)).write.mode("append").parquet(f"{folder}/observations.parquet")
    assert reports.trend_monthly(spark, folder).count() == 2


def test_models_without_valid_rows(spark, sf0001, tmp_path):
    folder = write_tables(spark, f"{tmp_path}/in", raw(spark, (1, 1, utc(2024, 1, 5), 99.0)), sf0001)
    assert models.refresh_models(spark, folder, f"{tmp_path}/models").count() == 0
    assert loads.upsert_fact(spark, folder, warehouse=f"{tmp_path}/upsert").count() == 0
    live = f"{tmp_path}/live"
    for load, temperature in enumerate([99.0, 4.0], start=1):
        raw(spark, (1, load, utc(2024, 1, 5), temperature)).write.parquet(f"{tmp_path}/landing/{load}")
        run_monthly_mart_stream(spark, stream_files(spark, f"{tmp_path}/landing/*", "observations"), live, f"{live}/_checkpoint")
    assert [r.avg_temperature for r in read_live_mart(spark, live).collect()] == [4.0]


def test_resumed_backfill_takes_up_late_blocks(spark, odd, tmp_path):
    blocks, requests = tables.positional_blocks(spark, odd), tables.fetch_requests(spark, odd)
    early = blocks.filter("request_id % 2 = 0")
    loads.resume_positional_backfill(spark, early, requests, f"{tmp_path}/late")
    late = loads.resume_positional_backfill(spark, blocks, requests, f"{tmp_path}/late")
    whole = loads.resume_positional_backfill(spark, blocks, requests, f"{tmp_path}/whole")
    assert late.count() == whole.count() and late.exceptAll(whole).isEmpty()


def test_later_run_dates_get_higher_stamps(spark, sf0001, tmp_path):
    days = [r[0] for r in tables.fetch_requests(spark, sf0001).select("run_date").dropna().distinct().orderBy("run_date").collect()]
    highest = []
    for day in (days[0], days[-1]):
        loads.daily_update(spark, sf0001, day, f"{tmp_path}/wh")
        added = spark.read.parquet(f"{tmp_path}/wh/loads/landed=observations/run_date={day}")
        highest.append(added.agg(F.min("ingest_seq"), F.max("ingest_seq")).first())
    assert highest[1][0] > highest[0][1]
