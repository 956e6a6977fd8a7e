"""Archive request planning: backfill chunks, daily requests, refetches, pending work."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import as_date
from stratus.operators.quality import incomplete_days
from stratus.schemas import DEFAULT_HOURLY

REQUEST_COLUMNS = ["location_id", "start_date", "end_date", "hourly", "timezone"]


def hourly_list(variables: list[str] = DEFAULT_HOURLY) -> Column:
    return F.array(*[F.lit(v) for v in variables])


def plan_requests(locations: DataFrame, start: date | str, end: date | str, chunk_days: int) -> DataFrame:
    """Requests for every active location over ``[start, end]`` in chunks of ``chunk_days`` days.

    Chunk starts are generated per location row with ``sequence``; nothing is
    built on the driver beyond the two bound dates.
    """
    if chunk_days < 1:
        raise ValueError("chunk_days must be at least 1")
    s, e = as_date(start), as_date(end)
    starts = F.sequence(F.lit(s), F.lit(e), F.expr(f"INTERVAL {int(chunk_days)} DAYS")) if e >= s else F.array().cast("array<date>")
    chunked = locations.filter(F.col("active")).select("location_id", "timezone", F.explode(starts).alias("start_date"))
    return chunked.select(
        "location_id",
        "start_date",
        F.least(F.date_add("start_date", chunk_days - 1), F.lit(e)).alias("end_date"),
        hourly_list().alias("hourly"),
        "timezone",
    )


def daily_requests(locations: DataFrame, run_date: date | str, lag_days: int = 2) -> DataFrame:
    """The one-day request of every active location for ``run_date``: the day ``lag_days`` before it."""
    day = F.date_sub(F.lit(as_date(run_date)), lag_days)
    return locations.filter(F.col("active")).select(
        "location_id", day.alias("start_date"), day.alias("end_date"), hourly_list().alias("hourly"), "timezone"
    )


def refetch_gap_requests(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """One request per maximal run of consecutive incomplete days of each location.

    Consecutive days share ``day - row_number``; the window runs over
    incomplete days only, one row per location-day.
    """
    days = incomplete_days(raw).select("location_id", "day")
    w = Window.partitionBy("location_id").orderBy("day")
    keyed = days.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = keyed.groupBy("location_id", "_run").agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
    zones = locations.select("location_id", "timezone")
    return runs.join(zones, "location_id", "left").select(
        "location_id", "start_date", "end_date", hourly_list().alias("hourly"), "timezone"
    )


def late_responses(responses: DataFrame, requests: DataFrame, max_hours: int = 24) -> DataFrame:
    """Daily responses landed more than ``max_hours`` after their run date began (UTC)."""
    daily = requests.filter(F.col("run_date").isNotNull()).select("request_id", "run_date")
    joined = responses.select("response_id", "request_id", "landed_at").join(daily, "request_id")
    start = F.to_timestamp(F.col("run_date"))
    late_micros = F.unix_micros("landed_at") - F.unix_micros(start)
    hour = 3_600_000_000
    return joined.filter(late_micros > F.lit(max_hours * hour)).select(
        "response_id",
        "request_id",
        "run_date",
        "landed_at",
        F.floor(late_micros / F.lit(hour)).cast("long").alias("hours_late"),
    )
