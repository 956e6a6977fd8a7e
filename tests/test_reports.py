import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import requests as request_ops
from stratus.plans import reports, requests
from tests.oracle import assert_same, plan_text

CASES = [
    (reports.trend_monthly, reports.MONTHLY_TREND_SQL, 1e-9),
    (reports.trend_yearly, reports.YEARLY_TREND_SQL, 1e-9),
    (reports.filter_date_range, reports.FACT_IN_RANGE_SQL, 1e-9),
    (reports.temperature_extremes, reports.TEMPERATURE_EXTREMES_IN_RANGE_SQL, 1e-9),
    (reports.humidity_scorecard, reports.HUMIDITY_IN_RANGE_SQL, 1e-9),
    (reports.daily_summary, reports.DAILY_SUMMARY_SQL, 1e-9),
    (reports.seasonal_summary, reports.SEASONAL_SUMMARY_SQL, 1e-9),
    (reports.hourly_climatology, reports.HOURLY_CLIMATOLOGY_SQL, 1e-9),
    (reports.temperature_anomalies, reports.TEMPERATURE_ANOMALIES_SQL, 1e-7),
    (reports.condition_frequency, reports.CONDITION_FREQUENCY_SQL, 1e-9),
    (reports.storm_episodes, reports.STORM_EPISODES_SQL, 1e-9),
    (reports.snow_seasons, reports.SNOW_SEASONS_SQL, 1e-9),
    (reports.temperature_trend, reports.TEMPERATURE_TREND_SQL, 1e-6),
    (reports.degree_days, reports.DEGREE_DAYS_SQL, 1e-9),
    (reports.dry_spells, reports.DRY_SPELLS_SQL, 1e-9),
    (reports.climate_indices, reports.CLIMATE_INDICES_SQL, 1e-9),
    (reports.mart_revisions, reports.REVISED_MONTHS_SQL, 1e-9),
    (reports.filled_hourly_series, reports.FILLED_SERIES_SQL, 1e-9),
    (requests.plan_requests, requests.BACKFILL_PLAN_SQL, 1e-9),
    (requests.daily_requests, requests.DAILY_REQUESTS_SQL, 1e-9),
    (requests.refetch_gap_requests, requests.GAP_REFETCH_SQL, 1e-9),
    (requests.late_responses, requests.LATE_RESPONSES_SQL, 1e-9),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_reference_sql(spark, request, folder_fixture, job, sql, rel):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), folder, sql, rel=rel)


def test_quantiles_lie_within_one_percent_of_exact_rank(spark, sf001):
    approx = reports.approx_temperature_quantiles(spark, sf001)
    staged = reports._staged(spark, sf001)
    values = (
        staged.groupBy("location_id", F.date_trunc("month", "date").alias("date_month"))
        .agg(F.sort_array(F.collect_list("temperature")).alias("v"))
    )
    rows = approx.join(values, ["location_id", "date_month"]).collect()
    assert rows
    for r in rows:
        v, n = r["v"], r["n"]
        assert n == len(v)
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (got, q)
            assert ranks[0] - 0.01 * n <= rank + 1e-9 and ranks[-1] + 0.01 * n >= rank - 1e-9


def test_locations_reporting_estimate_is_close(spark, odd):
    approx = reports.approx_locations_reporting(spark, odd)
    raw = spark.read.parquet(f"{odd}/observations.parquet")
    exact = raw.groupBy(F.to_date("date").alias("day")).agg(
        F.countDistinct("location_id").alias("exact"), F.count(F.lit(1)).alias("exact_rows")
    )
    rows = approx.join(exact, "day", "full").collect()
    for r in rows:
        assert r["rows"] == r["exact_rows"]
        if r["exact"] < 20:
            assert r["locations"] == r["exact"]
        else:
            assert abs(r["locations"] - r["exact"]) <= 0.05 * r["exact"]


def test_plan_requests_edges(spark):
    locs = spark.createDataFrame(
        [(1, "Europe/Berlin", True), (2, "Asia/Kolkata", False)], "location_id long, timezone string, active boolean"
    )
    rows = request_ops.plan_requests(locs, "2024-01-01", "2024-01-10", 4).orderBy("start_date").collect()
    assert [(str(r.start_date), str(r.end_date)) for r in rows] == [
        ("2024-01-01", "2024-01-04"),
        ("2024-01-05", "2024-01-08"),
        ("2024-01-09", "2024-01-10"),
    ]
    assert request_ops.plan_requests(locs, "2024-01-10", "2024-01-01", 4).count() == 0
    daily = request_ops.daily_requests(locs, "2025-03-01").collect()
    assert [(r.location_id, str(r.start_date), str(r.end_date)) for r in daily] == [(1, "2025-02-27", "2025-02-27")]


def test_date_range_reaches_the_scan(spark, sf001):
    pushed = plan_text(reports.filter_date_range(spark, sf001)).split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(date,2020-01-01" in pushed and "LessThan(date,2021-01-01" in pushed
