"""Fragments for the DuckDB reference SQL kept beside the jobs."""

from __future__ import annotations


def utc_trunc(unit: str, col: str) -> str:
    """Truncate a UTC instant to a UTC calendar ``unit``, staying an instant."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {col})))"


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Valid raw rows: temperature present, not NaN, within [-50, 50]; dated 2015 or later (UTC).
VALID_RAW_SQL = """
SELECT * FROM observations
WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
  AND temperature_2m BETWEEN -50 AND 50
  AND date >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
"""

# Latest valid load per location and hour, every raw column.
DEDUP_OBSERVATIONS_SQL = f"""
SELECT location_id, ingest_seq, date, temperature_2m, rain, snowfall, weather_code,
       soil_temperature_0_to_7cm, relative_humidity_2m, precipitation
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) AS rn
  FROM ({VALID_RAW_SQL})
)
WHERE rn = 1
"""

# The staging model: renamed columns, NaN measures as null.
STAGING_SQL = f"""
SELECT location_id, date,
       {no_nan('temperature_2m')} AS temperature,
       {no_nan('rain')} AS rain,
       {no_nan('snowfall')} AS snowfall,
       {no_nan('weather_code')} AS weather_code,
       {no_nan('relative_humidity_2m')} AS humidity,
       {no_nan('precipitation')} AS precipitation
FROM ({DEDUP_OBSERVATIONS_SQL})
"""

# The fact model: staging left-joined to the lookup by numeric code value.
FACT_SQL = f"""
SELECT s.location_id, s.date, s.temperature, s.rain, s.snowfall, s.weather_code,
       s.humidity, s.precipitation, c.code, c.description
FROM ({STAGING_SQL}) s
LEFT JOIN condition_codes c ON s.weather_code = CAST(c.code AS DOUBLE)
"""

# The monthly mart over staging.
MONTHLY_MART_SQL = f"""
SELECT location_id, {utc_trunc('month', 'date')} AS date_month,
       sum(rain) AS total_rain, sum(snowfall) AS totalsnowfall,
       max(weather_code) AS max_weather_code,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM ({STAGING_SQL})
GROUP BY 1, 2
"""
