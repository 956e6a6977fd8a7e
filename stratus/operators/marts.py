"""Aggregated marts over staged (or fact) rows.

All groupings are per location and UTC calendar unit.  Each is a single
hash aggregate: partial aggregation runs before the shuffle, so a location
holding a large share of rows costs only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import day_range_filter, nan_to_null

#: Raw measure and aggregate behind each figure of the monthly mart.
MONTHLY_FIGURES = {
    "total_rain": ("rain", F.sum),
    "totalsnowfall": ("snowfall", F.sum),
    "max_weather_code": ("weather_code", F.max),
    "avg_temperature": ("temperature_2m", F.avg),
    "avg_humidity": ("relative_humidity_2m", F.avg),
}


def dm_monthly_weather(staged: DataFrame, keys: Sequence[str] = ("location_id",)) -> DataFrame:
    """Monthly mart: rain and snowfall totals, highest code, mean temperature and humidity.

    ``totalsnowfall`` keeps the published column name.  No rounding and no rows
    for months without staged hours; an all-null sum stays null.  A single
    series has no ``keys``.
    """
    return (
        staged.groupBy(*keys, F.date_trunc("month", "date").alias("date_month"))
        .agg(
            F.sum("rain").alias("total_rain"),
            F.sum("snowfall").alias("totalsnowfall"),
            F.max("weather_code").alias("max_weather_code"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def mart_revisions(valid: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Months whose figures differ between the first and the latest valid load of each hour.

    One pass over the valid raw rows: an hour keeps its first and latest values side by side, and
    both versions of a month are summed up together.
    """
    measures = {m for m, _ in MONTHLY_FIGURES.values()}
    hours = valid.groupBy("location_id", "date").agg(
        *[F.min_by(nan_to_null(m), "ingest_seq").alias(f"old_{m}") for m in sorted(measures)],
        *[F.max_by(nan_to_null(m), "ingest_seq").alias(f"new_{m}") for m in sorted(measures)],
    )
    pairs = [(f"old_{c}", f"new_{c}") for c in MONTHLY_FIGURES]
    months = hours.groupBy("location_id", F.date_trunc("month", "date").alias("date_month")).agg(
        *[f(f"{age}_{m}").alias(f"{age}_{c}") for c, (m, f) in MONTHLY_FIGURES.items() for age in ("old", "new")]
    )
    differs = [F.coalesce(F.abs(F.col(a) - F.col(b)) > tolerance, F.col(a).isNull() != F.col(b).isNull()) for a, b in pairs]
    return months.filter(F.exists(F.array(*differs), lambda d: d))


def trend(staged: DataFrame, grain: str) -> DataFrame:
    """Dashboard trend per location and UTC ``grain`` ('month' or 'year')."""
    if grain not in ("month", "year"):
        raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
    return staged.groupBy("location_id", F.date_trunc(grain, "date").alias("period")).agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("rain").alias("avg_rain"),
        F.avg("snowfall").alias("avg_snowfall"),
    )


def filter_date_range(rows: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Rows dated from ``start`` 00:00 UTC to before ``end`` + 1 day; empty when end < start."""
    return rows.filter(day_range_filter("date", start, end))


def temperature_extremes(staged: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Highest and lowest staged temperature per location inside the date range."""
    return (
        filter_date_range(staged, start, end)
        .groupBy("location_id")
        .agg(F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"))
    )


def humidity_scorecard(staged: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Mean relative humidity per location inside the date range."""
    return filter_date_range(staged, start, end).groupBy("location_id").agg(F.avg("humidity").alias("avg_humidity"))


def daily_summary(staged: DataFrame) -> DataFrame:
    """Per location and UTC day: temperature range and mean, totals, hours present."""
    return staged.groupBy("location_id", F.to_date("date").alias("day")).agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("rain").alias("total_rain"),
        F.sum("snowfall").alias("total_snowfall"),
        F.sum("precipitation").alias("total_precipitation"),
        F.count(F.lit(1)).alias("hours"),
    )


def season_columns(ts: str = "date") -> list:
    """Meteorological season of a UTC instant; December counts toward the next year's winter."""
    m = F.month(ts)
    season = (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )
    season_year = (F.year(ts) + F.when(m == 12, 1).otherwise(0)).cast("int")
    return [season_year.alias("season_year"), season.alias("season")]


def seasonal_summary(staged: DataFrame) -> DataFrame:
    """Per location, season year and season: mean temperature, precipitation and snowfall totals."""
    return staged.groupBy("location_id", *season_columns()).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.sum("snowfall").alias("total_snowfall"),
        F.count(F.lit(1)).alias("hours"),
    )


def hourly_climatology(staged: DataFrame) -> DataFrame:
    """Per location, calendar month and UTC hour of day, over all years."""
    return staged.groupBy(
        "location_id",
        F.month("date").cast("int").alias("month"),
        F.hour("date").cast("int").alias("hour"),
    ).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("hours"),
    )
