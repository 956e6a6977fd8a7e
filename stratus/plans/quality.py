"""Data-quality jobs over the raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import codes as code_ops
from stratus.operators import quality, staging
from stratus.plans.sqltext import FACT_SQL, STAGING_SQL, no_nan
from stratus.schemas import MEASURES, RAW_COLUMNS
from stratus.session import use_utc
from stratus.sources import tables

# Reference SQL (DuckDB) for the jobs below.
MISSING_VALUE_COUNTS_SQL = f"""
SELECT count(*) AS total_records,
       count({no_nan('temperature_2m')}) AS valid_temperature,
       count({no_nan('rain')}) AS valid_rain,
       count({no_nan('snowfall')}) AS valid_snowfall
FROM observations
"""

MEASURE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS \"column\", min({no_nan(m)}) AS min_value, max({no_nan(m)}) AS max_value FROM observations"
    for m in MEASURES
)

_SPARK_TYPES = {"location_id": "bigint", "ingest_seq": "bigint", "date": "timestamp"}
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_SPARK_TYPES.get(c, 'double')}' AS data_type, "
    f"count(*) AS rows, count({c}) AS non_null FROM observations"
    for c in RAW_COLUMNS
)

HIGHEST_TEMPERATURES_SQL = f"""
SELECT temperature_2m FROM observations
ORDER BY {no_nan('temperature_2m')} DESC NULLS LAST
LIMIT 10
"""

EARLIEST_ROWS_SQL = "SELECT * FROM observations ORDER BY date, location_id, ingest_seq LIMIT 5"
LATEST_ROWS_SQL = "SELECT * FROM observations ORDER BY date DESC, location_id, ingest_seq DESC LIMIT 5"

_DIFFERS = " OR ".join(f"count(DISTINCT coalesce(CAST({m} AS VARCHAR), '<null>')) > 1" for m in MEASURES)
REPEATED_HOURS_SQL = f"""
SELECT location_id, date, count(*) AS copies, count(DISTINCT ingest_seq) AS loads,
       ({_DIFFERS}) AS conflicting
FROM observations
GROUP BY location_id, date
HAVING count(*) >= 2
"""

MISSING_HOURS_SQL = """
WITH hours AS (
  SELECT DISTINCT location_id, date_trunc('hour', timezone('UTC', date)) AS h FROM observations
), per_day AS (
  SELECT location_id, CAST(h AS DATE) AS day, count(*) AS n FROM hours GROUP BY 1, 2
), span AS (
  SELECT location_id, min(day) AS lo, max(day) AS hi FROM per_day GROUP BY 1
), calendar AS (
  SELECT location_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
)
SELECT c.location_id, c.day,
       CAST(coalesce(p.n, 0) AS INTEGER) AS hours_present,
       CAST(24 - coalesce(p.n, 0) AS INTEGER) AS hours_missing
FROM calendar c LEFT JOIN per_day p ON p.location_id = c.location_id AND p.day = c.day
WHERE coalesce(p.n, 0) < 24
"""

UNKNOWN_CODE_HOURS_SQL = f"""
SELECT weather_code, count(*) AS hours, count(DISTINCT location_id) AS locations
FROM ({STAGING_SQL}) s
WHERE weather_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM condition_codes c WHERE CAST(c.code AS DOUBLE) = s.weather_code)
GROUP BY weather_code
"""

TEMPERATURE_REVISIONS_SQL = f"""
WITH g AS (
  SELECT location_id, date, min(ingest_seq) AS e, max(ingest_seq) AS l
  FROM observations GROUP BY 1, 2 HAVING min(ingest_seq) <> max(ingest_seq)
), v AS (
  SELECT DISTINCT location_id, date, ingest_seq, {no_nan('temperature_2m')} AS t FROM observations
)
SELECT g.location_id, g.date, g.e AS earliest_seq, g.l AS latest_seq,
       a.t AS earliest_temperature, b.t AS latest_temperature
FROM g
JOIN v a ON a.location_id = g.location_id AND a.date = g.date AND a.ingest_seq = g.e
JOIN v b ON b.location_id = g.location_id AND b.date = g.date AND b.ingest_seq = g.l
WHERE a.t IS DISTINCT FROM b.t
"""

LOCATION_COVERAGE_SQL = f"""
SELECT l.location_id, r.first_hour, r.last_hour,
       coalesce(r.raw_rows, 0) AS raw_rows,
       coalesce(r.distinct_hours, 0) AS distinct_hours,
       coalesce(s.staged_hours, 0) AS staged_hours
FROM locations l
LEFT JOIN (
  SELECT location_id, min(date) AS first_hour, max(date) AS last_hour,
         count(*) AS raw_rows, count(DISTINCT date) AS distinct_hours
  FROM observations GROUP BY 1
) r ON r.location_id = l.location_id
LEFT JOIN (SELECT location_id, count(*) AS staged_hours FROM ({STAGING_SQL}) GROUP BY 1) s
  ON s.location_id = l.location_id
"""

MODEL_TEST_FAILURES_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT 'unique_location_date' AS test,
       (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY location_id, date HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null_date', (SELECT count(*) FROM fact WHERE date IS NULL)
UNION ALL SELECT 'code_relationship', (SELECT count(*) FROM fact WHERE weather_code IS NOT NULL AND code IS NULL)
UNION ALL SELECT 'temperature_range', (SELECT count(*) FROM fact WHERE temperature < -50 OR temperature > 50)
UNION ALL SELECT 'unique_lookup_code',
       (SELECT count(*) FROM (SELECT code FROM condition_codes GROUP BY code HAVING count(*) > 1))
"""


def missing_data_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_data_check(tables.observations(spark, folder))


def min_max_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.min_max_profile(tables.observations(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(tables.observations(spark, folder))


def top_temperatures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return quality.top_temperatures(tables.observations(spark, folder), k)


def preview_earliest(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return quality.preview_earliest(tables.observations(spark, folder), n)


def preview_latest(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return quality.preview_latest(tables.observations(spark, folder), n)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_report(tables.observations(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return quality.gap_report(tables.observations(spark, folder))


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    staged = staging.stg_weather_data(tables.observations(spark, folder))
    return quality.unknown_code_report(staged, tables.condition_codes(spark, folder))


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revision_report(tables.observations(spark, folder))


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return quality.location_coverage(tables.locations(spark, folder), tables.observations(spark, folder))


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model tests on a fact built without the lookup check, so a repeated code shows as failures."""
    use_utc(spark)
    codes = tables.condition_codes(spark, folder)
    fact = code_ops.fact_weather_data(staging.stg_weather_data(tables.observations(spark, folder)), codes)
    return quality.model_tests(fact, codes)
