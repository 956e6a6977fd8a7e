"""Request-planning jobs: backfill chunks, daily requests, refetches of gaps, late landings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import requests
from stratus.plans.quality import MISSING_HOURS_SQL
from stratus.schemas import DEFAULT_HOURLY
from stratus.session import use_utc
from stratus.sources import tables

# Default backfill plan: 2015-01-01 to 2025-04-06 in 90-day chunks.
BACKFILL_START = date(2015, 1, 1)
BACKFILL_END = date(2025, 4, 6)
BACKFILL_CHUNK_DAYS = 90
# Default run date of the daily job and its lag in days.
RUN_DATE = date(2025, 3, 1)
LAG_DAYS = 2

_HOURLY_SQL = "[" + ", ".join(f"'{v}'" for v in DEFAULT_HOURLY) + "]"

# Reference SQL (DuckDB) for the jobs below.
BACKFILL_PLAN_SQL = f"""
SELECT l.location_id, CAST(g.s AS DATE) AS start_date,
       least(CAST(g.s AS DATE) + {BACKFILL_CHUNK_DAYS - 1}, DATE '{BACKFILL_END}') AS end_date,
       {_HOURLY_SQL} AS hourly, l.timezone
FROM locations l,
     (SELECT unnest(generate_series(TIMESTAMP '{BACKFILL_START}', TIMESTAMP '{BACKFILL_END}',
                                    INTERVAL {BACKFILL_CHUNK_DAYS} DAY)) AS s) g
WHERE l.active
"""

DAILY_REQUESTS_SQL = f"""
SELECT location_id, DATE '{RUN_DATE}' - {LAG_DAYS} AS start_date, DATE '{RUN_DATE}' - {LAG_DAYS} AS end_date,
       {_HOURLY_SQL} AS hourly, timezone
FROM locations WHERE active
"""

GAP_REFETCH_SQL = f"""
WITH inc AS (SELECT location_id, day FROM ({MISSING_HOURS_SQL})),
r AS (
  SELECT location_id, day,
         day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS grp
  FROM inc
)
SELECT r.location_id, min(r.day) AS start_date, max(r.day) AS end_date, {_HOURLY_SQL} AS hourly, l.timezone
FROM r LEFT JOIN locations l ON l.location_id = r.location_id
GROUP BY r.location_id, r.grp, l.timezone
"""

LATE_RESPONSES_SQL = """
SELECT r.response_id, r.request_id, q.run_date, r.landed_at,
       CAST(floor((epoch_us(r.landed_at) - epoch_us(CAST(q.run_date AS TIMESTAMP))) / 3600000000) AS BIGINT) AS hours_late
FROM api_responses r JOIN fetch_requests q ON q.request_id = r.request_id
WHERE q.run_date IS NOT NULL
  AND epoch_us(r.landed_at) - epoch_us(CAST(q.run_date AS TIMESTAMP)) > 86400000000
"""


def plan_requests(
    spark: SparkSession,
    folder: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
    chunk_days: int = BACKFILL_CHUNK_DAYS,
) -> DataFrame:
    return requests.plan_requests(tables.locations(spark, folder), start, end, chunk_days)


def daily_requests(spark: SparkSession, folder: str, run_date: date = RUN_DATE, lag_days: int = LAG_DAYS) -> DataFrame:
    return requests.daily_requests(tables.locations(spark, folder), run_date, lag_days)


def refetch_gap_requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return requests.refetch_gap_requests(tables.observations(spark, folder), tables.locations(spark, folder))


def late_responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return requests.late_responses(tables.api_responses(spark, folder), tables.fetch_requests(spark, folder))
