"""Dashboard and climate-analytics jobs over the staged series.

Trends, extremes and humidity can also be read from stored ``summaries`` by day, month and year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import analytics, marts, periods, staging
from stratus.plans.sqltext import FACT_SQL, STAGING_SQL, VALID_RAW_SQL, no_nan, utc_day, utc_trunc
from stratus.plans.common import fact_rows, staged_rows
from stratus.session import new_run_dir, use_utc
from stratus.sources import tables

# Default dashboard window: calendar year 2020, both end days whole.
DASHBOARD_START = date(2020, 1, 1)
DASHBOARD_END = date(2020, 12, 31)
_RANGE = "date >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2021-01-01 00:00:00+00'"

# Reference SQL (DuckDB) for the jobs below.
MONTHLY_TREND_SQL = f"""
SELECT location_id, {utc_trunc('month', 'date')} AS period,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(rain) AS avg_rain, avg(snowfall) AS avg_snowfall
FROM ({STAGING_SQL}) GROUP BY 1, 2
"""

YEARLY_TREND_SQL = f"""
SELECT location_id, {utc_trunc('year', 'date')} AS period,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(rain) AS avg_rain, avg(snowfall) AS avg_snowfall
FROM ({STAGING_SQL}) GROUP BY 1, 2
"""

FACT_IN_RANGE_SQL = f"SELECT * FROM ({FACT_SQL}) WHERE {_RANGE}"

TEMPERATURE_EXTREMES_IN_RANGE_SQL = f"""
SELECT location_id, max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM ({STAGING_SQL}) WHERE {_RANGE} GROUP BY 1
"""

RANGE_SUMMARY_SQL = f"""
SELECT location_id, count(*) AS hours, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       sum(rain) AS total_rain, sum(snowfall) AS total_snowfall, sum(precipitation) AS total_precipitation
FROM ({STAGING_SQL}) WHERE {_RANGE} GROUP BY 1
"""
HUMIDITY_IN_RANGE_SQL = f"""
SELECT location_id, avg(humidity) AS avg_humidity FROM ({STAGING_SQL}) WHERE {_RANGE} GROUP BY 1
"""

DAILY_SUMMARY_SQL = f"""
SELECT location_id, {utc_day('date')} AS day,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, sum(rain) AS total_rain,
       sum(snowfall) AS total_snowfall, sum(precipitation) AS total_precipitation,
       count(*) AS hours
FROM ({STAGING_SQL}) GROUP BY 1, 2
"""

SEASONAL_SUMMARY_SQL = f"""
WITH s AS (
  SELECT *, month(timezone('UTC', date)) AS m, year(timezone('UTC', date)) AS y FROM ({STAGING_SQL})
)
SELECT location_id,
       CAST(y + CASE WHEN m = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
       CASE WHEN m IN (12, 1, 2) THEN 'winter' WHEN m IN (3, 4, 5) THEN 'spring'
            WHEN m IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       avg(temperature) AS avg_temperature, sum(precipitation) AS total_precipitation,
       sum(snowfall) AS total_snowfall, count(*) AS hours
FROM s GROUP BY 1, 2, 3
"""

HOURLY_CLIMATOLOGY_SQL = f"""
SELECT location_id, CAST(month(timezone('UTC', date)) AS INTEGER) AS month,
       CAST(hour(timezone('UTC', date)) AS INTEGER) AS hour,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, count(*) AS hours
FROM ({STAGING_SQL}) GROUP BY 1, 2, 3
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH s AS (SELECT *, month(timezone('UTC', date)) AS m FROM ({STAGING_SQL})),
b AS (SELECT location_id, m, avg(temperature) AS bm, stddev_samp(temperature) AS bs FROM s GROUP BY 1, 2)
SELECT s.location_id, s.date, s.temperature, b.bm AS baseline_mean, b.bs AS baseline_std,
       (s.temperature - b.bm) / b.bs AS z
FROM s JOIN b ON b.location_id = s.location_id AND b.m = s.m
WHERE b.bs > 0 AND abs(s.temperature - b.bm) > 3 * b.bs
"""

CONDITION_FREQUENCY_SQL = f"""
SELECT s.location_id, CAST(year(timezone('UTC', s.date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', s.date)) AS INTEGER) AS month,
       c.code, c.description, count(*) AS hours
FROM ({STAGING_SQL}) s LEFT JOIN condition_codes c ON s.weather_code = CAST(c.code AS DOUBLE)
GROUP BY 1, 2, 3, 4, 5
"""

STORM_EPISODES_SQL = f"""
WITH s AS (
  SELECT location_id, date, weather_code,
         date - lag(date) OVER (PARTITION BY location_id ORDER BY date) = INTERVAL 1 HOUR AS follows
  FROM ({STAGING_SQL}) WHERE weather_code IN (95, 96, 99)
), st AS (
  SELECT location_id, date, weather_code,
         sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY location_id ORDER BY date) AS grp
  FROM s
)
SELECT location_id, min(date) AS start_hour, max(date) AS end_hour, count(*) AS hours,
       max(weather_code) AS max_weather_code
FROM st GROUP BY location_id, grp
"""

SNOW_SEASONS_SQL = f"""
WITH s AS (
  SELECT location_id, {utc_day('date')} AS d, snowfall,
         CAST(year(timezone('UTC', date)) - CASE WHEN month(timezone('UTC', date)) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season
  FROM ({STAGING_SQL})
)
SELECT location_id, season AS season_start_year,
       min(CASE WHEN snowfall > 0 THEN d END) AS first_snow_day,
       max(CASE WHEN snowfall > 0 THEN d END) AS last_snow_day,
       count(DISTINCT CASE WHEN snowfall > 0 THEN d END) AS snow_days,
       sum(snowfall) AS total_snowfall
FROM s GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN snowfall > 0 THEN d END) > 0
"""

TEMPERATURE_TREND_SQL = f"""
SELECT location_id, regr_slope(temperature, epoch(date) / 31557600.0) AS slope_per_year,
       avg(temperature) AS mean_temperature, count(*) AS hours
FROM ({STAGING_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""


DEGREE_DAYS_SQL = f"""
WITH d AS (
  SELECT location_id, {utc_day('date')} AS day, avg(temperature) AS m FROM ({STAGING_SQL}) GROUP BY 1, 2
)
SELECT location_id, timezone('UTC', date_trunc('month', CAST(day AS TIMESTAMP))) AS date_month,
       sum(greatest(18.0 - m, 0.0)) AS heating_degree_days,
       sum(greatest(m - 18.0, 0.0)) AS cooling_degree_days,
       count(*) AS days
FROM d GROUP BY 1, 2
"""

DRY_SPELLS_SQL = f"""
WITH d AS (
  SELECT location_id, {utc_day('date')} AS day, sum(precipitation) AS total, count(precipitation) AS measured
  FROM ({STAGING_SQL}) GROUP BY 1, 2
), dry AS (
  SELECT location_id, day,
         day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS grp
  FROM d WHERE measured > 0 AND total = 0
)
SELECT location_id, min(day) AS start_day, max(day) AS end_day, count(*) AS days
FROM dry GROUP BY location_id, grp HAVING count(*) >= 7
"""


CLIMATE_INDICES_SQL = f"""
WITH d AS (
  SELECT location_id, {utc_day('date')} AS day, min(temperature) AS tmin, max(temperature) AS tmax,
         sum(precipitation) AS precip
  FROM ({STAGING_SQL}) GROUP BY 1, 2
)
SELECT location_id, CAST(year(day) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE tmin < 0) AS frost_days,
       count(*) FILTER (WHERE tmax < 0) AS ice_days,
       count(*) FILTER (WHERE tmax > 25) AS summer_days,
       count(*) FILTER (WHERE tmin > 20) AS tropical_nights,
       count(*) FILTER (WHERE precip >= 1) AS wet_days,
       max(precip) AS max_daily_precipitation
FROM d GROUP BY 1, 2
"""


def _staged(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return staged_rows(spark, folder, fact=fact)


def trend_monthly(spark: SparkSession, folder: str, fact: str | None = None, summaries: str | None = None) -> DataFrame:
    if summaries:
        use_utc(spark)
        return periods.trend_of_level(periods.read_summaries(spark, summaries), "month")
    return marts.trend(_staged(spark, folder, fact), "month")


def trend_yearly(spark: SparkSession, folder: str, fact: str | None = None, summaries: str | None = None) -> DataFrame:
    if summaries:
        use_utc(spark)
        return periods.trend_of_level(periods.read_summaries(spark, summaries), "year")
    return marts.trend(_staged(spark, folder, fact), "year")


def filter_date_range(
    spark: SparkSession, folder: str, start: date = DASHBOARD_START, end: date = DASHBOARD_END, fact: str | None = None
) -> DataFrame:
    """Fact rows of the dashboard window.

    On a stored fact, months outside the window are pruned as partitions.
    Built from raw, ``date`` is a partition key of the dedup window, so
    Catalyst pushes the range below the window into the Parquet scan, where
    row groups outside the window are skipped."""
    return marts.filter_date_range(fact_rows(spark, folder, start, end, fact), start, end)


def temperature_extremes(
    spark: SparkSession,
    folder: str,
    start: date = DASHBOARD_START,
    end: date = DASHBOARD_END,
    fact: str | None = None,
    summaries: str | None = None,
) -> DataFrame:
    if summaries:
        return date_range_summary(spark, folder, start, end, summaries).select("location_id", "max_temperature", "min_temperature")
    return marts.temperature_extremes(staged_rows(spark, folder, start, end, fact), start, end)


def humidity_scorecard(
    spark: SparkSession,
    folder: str,
    start: date = DASHBOARD_START,
    end: date = DASHBOARD_END,
    fact: str | None = None,
    summaries: str | None = None,
) -> DataFrame:
    if summaries:
        return date_range_summary(spark, folder, start, end, summaries).select("location_id", "avg_humidity")
    return marts.humidity_scorecard(staged_rows(spark, folder, start, end, fact), start, end)


def date_range_summary(
    spark: SparkSession, folder: str, start: date = DASHBOARD_START, end: date = DASHBOARD_END, summaries: str | None = None
) -> DataFrame:
    """Hours, extremes, means and totals per location over any range of days, from stored summaries.

    Without the path of stored ``summaries`` they are first made from the whole raw table.
    """
    use_utc(spark)
    if summaries is None:
        summaries = new_run_dir(spark, "period-summaries")
        periods.write_summaries(_staged(spark, folder), summaries)
    return periods.summarize_range(periods.read_summaries(spark, summaries), start, end)


def daily_summary(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return marts.daily_summary(_staged(spark, folder, fact))


def seasonal_summary(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return marts.seasonal_summary(_staged(spark, folder, fact))


def hourly_climatology(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return marts.hourly_climatology(_staged(spark, folder, fact))


def temperature_anomalies(spark: SparkSession, folder: str, k: float = 3.0, fact: str | None = None) -> DataFrame:
    return analytics.temperature_anomalies(_staged(spark, folder, fact), k)


def condition_frequency(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.condition_frequency(_staged(spark, folder, fact), tables.condition_codes(spark, folder))


def storm_episodes(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.storm_episodes(_staged(spark, folder, fact))


def snow_seasons(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.snow_seasons(_staged(spark, folder, fact))


def temperature_trend(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.temperature_trend(_staged(spark, folder, fact))


def approx_temperature_quantiles(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.approx_temperature_quantiles(_staged(spark, folder, fact))


def approx_locations_reporting(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return analytics.approx_locations_reporting(tables.observations(spark, folder))


def degree_days(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.degree_days(_staged(spark, folder, fact))


def dry_spells(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.dry_spells(_staged(spark, folder, fact))


def climate_indices(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return analytics.climate_indices(_staged(spark, folder, fact))


_FIRST_AND_LATEST = ", ".join(
    f"{pick}({no_nan(m)}, ingest_seq) AS {age}_{m}"
    for m in ("rain", "snowfall", "weather_code", "temperature_2m", "relative_humidity_2m")
    for age, pick in (("old", "arg_min_null"), ("new", "arg_max_null"))
)
_FIGURE_SOURCES = {
    "total_rain": "sum({}_rain)",
    "totalsnowfall": "sum({}_snowfall)",
    "max_weather_code": "max({}_weather_code)",
    "avg_temperature": "avg({}_temperature_2m)",
    "avg_humidity": "avg({}_relative_humidity_2m)",
}
_BOTH_FIGURES = ", ".join(f"{sql.format(age)} AS {age}_{c}" for c, sql in _FIGURE_SOURCES.items() for age in ("old", "new"))
_CHANGED = " OR ".join(
    f"abs(old_{c} - new_{c}) > 0.000001 OR (old_{c} IS NULL) <> (new_{c} IS NULL)" for c in _FIGURE_SOURCES
)
REVISED_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT location_id, {utc_trunc('month', 'date')} AS date_month, {_BOTH_FIGURES}
  FROM (SELECT location_id, date, {_FIRST_AND_LATEST} FROM ({VALID_RAW_SQL}) GROUP BY 1, 2)
  GROUP BY 1, 2
)
WHERE {_CHANGED}
"""

FILLED_SERIES_SQL = f"""
WITH s AS (
  SELECT location_id, date, temperature, lead(date) OVER w AS d2, lead(temperature) OVER w AS t2
  FROM ({STAGING_SQL}) WINDOW w AS (PARTITION BY location_id ORDER BY date)
), g AS (
  SELECT *, (epoch_us(d2) - epoch_us(date)) / 3600000000.0 AS n FROM s
)
SELECT location_id, date, temperature, false AS filled FROM s
UNION ALL
SELECT location_id, date + to_hours(CAST(k AS INTEGER)), temperature + (t2 - temperature) * k / n, true
FROM g, range(1, 4) AS r(k)
WHERE n IN (2, 3, 4) AND k < n
"""


def mart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures that later loads have changed, before and after."""
    use_utc(spark)
    return marts.mart_revisions(staging.filter_valid(tables.observations(spark, folder)))


def filled_hourly_series(spark: SparkSession, folder: str, longest_gap: int = 3, fact: str | None = None) -> DataFrame:
    """Hourly temperatures per location with short gaps filled."""
    return analytics.filled_hourly_series(staged_rows(spark, folder, fact=fact), longest_gap)
