"""Learning jobs: next-day forecast, condition classifier, rain nowcast, climate clusters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import learn
from stratus.plans.common import staged_rows
from stratus.sources import tables


def _staged(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return staged_rows(spark, folder, fact=fact)


def temperature_forecast(spark: SparkSession, folder: str, cutoff: date | None = None, fact: str | None = None) -> DataFrame:
    return learn.temperature_forecast(_staged(spark, folder, fact), cutoff)


def weather_code_classifier(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return learn.weather_code_classifier(_staged(spark, folder, fact), tables.condition_codes(spark, folder))


def rain_nowcast(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return learn.rain_nowcast(_staged(spark, folder, fact))


def location_climate_clusters(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    return learn.location_climate_clusters(_staged(spark, folder, fact), tables.locations(spark, folder))
