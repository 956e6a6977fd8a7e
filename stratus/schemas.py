"""Declared schemas, column lists and thresholds shared by the operators."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The seven hourly measures of the raw table, in the archive's default request order.
MEASURES = [
    "temperature_2m",
    "rain",
    "snowfall",
    "weather_code",
    "soil_temperature_0_to_7cm",
    "relative_humidity_2m",
    "precipitation",
]

# Default variable list of an archive request (same order as MEASURES).
DEFAULT_HOURLY = list(MEASURES)

# Variables of the six-hourly export, in the order of its CSV header.
EXPORT_VARIABLES = [
    "temperature_2m",
    "rain",
    "snowfall",
    "sunshine_duration",
    "soil_temperature_0_to_7cm",
    "weather_code",
    "relative_humidity_2m",
    "precipitation",
]
EXPORT_HEADER = "date," + ",".join(EXPORT_VARIABLES)

RAW_COLUMNS = ["location_id", "ingest_seq", "date", *MEASURES]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("date", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

STAGING_COLUMNS = [
    "location_id",
    "date",
    "temperature",
    "rain",
    "snowfall",
    "weather_code",
    "humidity",
    "precipitation",
]

FACT_COLUMNS = [*STAGING_COLUMNS, "code", "description"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in STAGING_COLUMNS[2:]],
        T.StructField("code", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

MART_COLUMNS = [
    "location_id",
    "date_month",
    "total_rain",
    "totalsnowfall",
    "max_weather_code",
    "avg_temperature",
    "avg_humidity",
]

MART_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date_month", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in MART_COLUMNS[2:]],
    ]
)

CODE_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType()), T.StructField("description", T.StringType())]
)

# Validity rule of the staging model: temperature within [-50, 50] (inclusive)
# and observation hour on or after 2015-01-01 00:00 UTC.
TEMPERATURE_MIN = -50.0
TEMPERATURE_MAX = 50.0
VALID_FROM = datetime(2015, 1, 1, tzinfo=timezone.utc)

# Weather codes counted as thunderstorm hours.
STORM_CODES = [95.0, 96.0, 99.0]
