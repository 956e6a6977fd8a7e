"""Every runnable job by name; each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from stratus.plans import exports, fetch, ingest, landings, learning, loads, models, profiles, quality, reports, requests, single_city, surveys
from stratus.streaming import jobs as streaming
from stratus.streaming import overdue

JOBS = {
    # models
    "stg_weather_data": models.stg_weather_data,
    "dedup_observations": models.dedup_observations,
    "code_lookup_load": models.code_lookup_load,
    "fact_weather_data": models.fact_weather_data,
    "dm_monthly_weather": models.dm_monthly_weather,
    "refresh_models": models.refresh_models,
    "bucketed_staging": models.bucketed_staging,
    # data quality
    "missing_data_check": quality.missing_data_check,
    "min_max_profile": quality.min_max_profile,
    "table_profile": quality.table_profile,
    "top_temperatures": quality.top_temperatures,
    "preview_earliest": quality.preview_earliest,
    "preview_latest": quality.preview_latest,
    "duplicate_report": quality.duplicate_report,
    "gap_report": quality.gap_report,
    "unknown_code_report": quality.unknown_code_report,
    "revision_report": quality.revision_report,
    "location_coverage": quality.location_coverage,
    "model_tests": quality.model_tests,
    # dashboards and climate analytics
    "trend_monthly": reports.trend_monthly,
    "trend_yearly": reports.trend_yearly,
    "filter_date_range": reports.filter_date_range,
    "temperature_extremes": reports.temperature_extremes,
    "humidity_scorecard": reports.humidity_scorecard,
    "daily_summary": reports.daily_summary,
    "date_range_summary": reports.date_range_summary,
    "seasonal_summary": reports.seasonal_summary,
    "hourly_climatology": reports.hourly_climatology,
    "temperature_anomalies": reports.temperature_anomalies,
    "condition_frequency": reports.condition_frequency,
    "storm_episodes": reports.storm_episodes,
    "snow_seasons": reports.snow_seasons,
    "temperature_trend": reports.temperature_trend,
    "approx_temperature_quantiles": reports.approx_temperature_quantiles,
    "approx_locations_reporting": reports.approx_locations_reporting,
    "degree_days": reports.degree_days,
    "dry_spells": reports.dry_spells,
    "climate_indices": reports.climate_indices,
    "mart_revisions": reports.mart_revisions,
    "filled_hourly_series": reports.filled_hourly_series,
    "wind_pressure_daily": landings.wind_pressure_daily,
    # surveys of the raw table
    "neighbour_outliers": surveys.neighbour_outliers,
    "series_breaks": surveys.series_breaks,
    "period_profile": profiles.period_profile,
    "answer_agreement": surveys.answer_agreement,
    "compact_raw_table": surveys.compact_raw_table,
    # fetching
    "fetch_archive": fetch.fetch_archive,
    "fetch_backfill_range": fetch.fetch_backfill_range,
    "archive_to_mart": fetch.archive_to_mart,
    # request planning
    "plan_requests": requests.plan_requests,
    "daily_requests": requests.daily_requests,
    "refetch_gap_requests": requests.refetch_gap_requests,
    "late_responses": requests.late_responses,
    # landed responses
    "triage_responses": ingest.triage_responses,
    "decode_json_hourly": ingest.decode_json_hourly,
    "decode_positional": ingest.decode_positional,
    "response_metadata": ingest.response_metadata,
    "rejects_summary": ingest.rejects_summary,
    "pending_requests": ingest.pending_requests,
    "load_reconciliation": landings.load_reconciliation,
    "answer_variables": landings.answer_variables,
    # loads
    "load_all_variables": landings.load_all_variables,
    "single_city_setup": single_city.single_city_setup,
    "backfill_positional": loads.backfill_positional,
    "backfill_resume": loads.backfill_resume,
    "backfill_json": loads.backfill_json,
    "daily_ingest": loads.daily_ingest,
    "daily_update": loads.daily_update,
    "outlier_cleanup": loads.outlier_cleanup,
    "upsert_fact": loads.upsert_fact,
    "notebook_export_csv": exports.notebook_export_csv,
    "csv_chunked_load": exports.csv_chunked_load,
    # streaming
    "overdue_requests": overdue.overdue_requests,
    "daily_ingest_stream": streaming.daily_ingest_stream,
    "streaming_monthly_mart": streaming.streaming_monthly_mart,
    "streaming_rejects_monitor": streaming.streaming_rejects_monitor,
    # learning
    "temperature_forecast": learning.temperature_forecast,
    "weather_code_classifier": learning.weather_code_classifier,
    "rain_nowcast": learning.rain_nowcast,
    "location_climate_clusters": learning.location_climate_clusters,
}
