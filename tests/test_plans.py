"""Every read-only job plans without Python UDFs: the work stays in the JVM."""

import pytest

from stratus.plans import ingest, models, quality, reports, requests
from tests.oracle import plan_text

READ_ONLY = [
    models.stg_weather_data,
    models.dedup_observations,
    models.fact_weather_data,
    models.dm_monthly_weather,
    *[getattr(quality, n) for n in ("missing_data_check", "min_max_profile", "table_profile", "top_temperatures",
                                    "preview_earliest", "preview_latest", "duplicate_report", "gap_report",
                                    "unknown_code_report", "revision_report", "location_coverage", "model_tests")],
    *[getattr(reports, n) for n in ("trend_monthly", "trend_yearly", "filter_date_range", "temperature_extremes",
                                    "humidity_scorecard", "daily_summary", "seasonal_summary", "hourly_climatology",
                                    "temperature_anomalies", "condition_frequency", "storm_episodes", "snow_seasons",
                                    "temperature_trend", "approx_temperature_quantiles", "approx_locations_reporting",
                                    "degree_days", "dry_spells", "climate_indices")],
    *[getattr(requests, n) for n in ("plan_requests", "daily_requests", "refetch_gap_requests", "late_responses")],
    *[getattr(ingest, n) for n in ("triage_responses", "decode_json_hourly", "decode_positional", "response_metadata",
                                   "rejects_summary", "pending_requests")],
]


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_no_python_in_plan(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [quality.gap_report, quality.location_coverage, quality.model_tests, requests.refetch_gap_requests])
def test_raw_table_is_read_once(spark, sf0001, job):
    assert plan_text(job(spark, sf0001)).count("observations.parquet]") == 1
