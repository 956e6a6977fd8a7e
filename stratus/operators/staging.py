"""Staging model: validity filter, latest-load dedup, renamed projection.

The filter runs before the dedup, so an invalid newer load never hides a
valid older one.  Dedup keeps, per series key and hour, the row of the highest
``ingest_seq``; rows that agree on key, hour and ``ingest_seq`` are copies of
one load, so any of them serves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import nan_to_null, utc_lit
from stratus.schemas import TEMPERATURE_MAX, TEMPERATURE_MIN, VALID_FROM

SERIES_KEYS = ("location_id",)


def filter_valid(
    raw: DataFrame,
    low: float = TEMPERATURE_MIN,
    high: float = TEMPERATURE_MAX,
    valid_from: datetime = VALID_FROM,
) -> DataFrame:
    """Rows with a non-null, non-NaN temperature inside ``[low, high]`` dated on or after ``valid_from``."""
    return raw.filter(is_valid(low, high, valid_from))


def is_valid(low: float = TEMPERATURE_MIN, high: float = TEMPERATURE_MAX, valid_from: datetime = VALID_FROM) -> Column:
    """The condition of ``filter_valid``.

    Written as plain comparisons so the bounds reach the Parquet scan as
    pushed filters.
    """
    t = F.col("temperature_2m")
    return t.isNotNull() & (t >= F.lit(low)) & (t <= F.lit(high)) & ~F.isnan(t) & (F.col("date") >= utc_lit(valid_from))


def dedup_latest(
    rows: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "date",
    order_col: str = "ingest_seq",
) -> DataFrame:
    """One row per ``(*keys, time_col)``: the one with the highest ``order_col``.

    Where rows still know their place ``hour_index`` in a load that holds an
    hour twice, the later one counts.

    Planned as a shuffle on ``(keys, hour)`` with a per-partition top-1
    (``WindowGroupLimit``) before the exchange, so repeated loads of a hot
    location are thinned map-side and the hour key spreads them evenly.
    """
    order = [F.col(c).desc() for c in (order_col, "hour_index") if c in rows.columns]
    w = Window.partitionBy(*keys, time_col).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def project_staging(deduped: DataFrame, keys: Sequence[str] = SERIES_KEYS, keep_nan: bool = False) -> DataFrame:
    """Rename and project to the staging columns.

    NaN measures become null, as every aggregate over staging ignores them, unless ``keep_nan``.
    """
    value = F.col if keep_nan else nan_to_null
    return deduped.select(
        *keys,
        F.col("date").cast("timestamp").alias("date"),
        value("temperature_2m").alias("temperature"),
        value("rain").alias("rain"),
        value("snowfall").alias("snowfall"),
        value("weather_code").alias("weather_code"),
        value("relative_humidity_2m").alias("humidity"),
        value("precipitation").alias("precipitation"),
    )


def dedup_observations(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Valid raw rows, one per location and hour, with every raw column unchanged."""
    return dedup_latest(filter_valid(raw), keys)


def stg_weather_data(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The staging model: ``filter_valid`` then ``dedup_latest`` then ``project_staging``."""
    return project_staging(dedup_observations(raw, keys), keys)
