"""Read-only jobs over landed responses: triage, decoding, metadata, monitoring, pending work.

Given the path of stored ``answers``, jobs over JSON responses read these instead of parsing the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import decode
from stratus.plans.common import landed_answers
from stratus.schemas import MEASURES
from stratus.session import use_utc
from stratus.sources import tables

_POS = "list_position(hourly, '{m}')"


def _positional_value(m: str) -> str:
    v = f"variables[{_POS.format(m=m)}][i + 1]"
    return f"CASE WHEN {_POS.format(m=m)} > 0 THEN (CASE WHEN isnan({v}) THEN NULL ELSE {v} END) END AS {m}"



def _positional_sql(select_keys: str, measures: list[str], where: str = "true", latest_only: bool = False) -> str:
    chosen = (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY block_id DESC) AS rn FROM ok) "
        "WHERE rn = 1"
        if latest_only
        else "SELECT * FROM ok"
    )
    return f"""
WITH b AS (
  SELECT p.*, q.hourly, q.location_id,
         CASE WHEN p.time_end > p.time_start AND p.interval_seconds > 0
              THEN CAST(ceil((p.time_end - p.time_start) / p.interval_seconds) AS BIGINT) ELSE 0 END AS n
  FROM positional_blocks p JOIN fetch_requests q ON q.request_id = p.request_id
  WHERE {where}
), ok AS (
  SELECT * FROM b
  WHERE len(variables) = len(hourly)
    AND coalesce(list_bool_and(list_transform(variables, lambda a: a IS NOT NULL AND len(a) = n)), true)
), chosen AS ({chosen})
SELECT {select_keys}, CAST(i AS INTEGER) AS hour_index, to_timestamp(time_start + i * interval_seconds) AS date,
       {", ".join(_positional_value(m) for m in measures)}
FROM chosen, range(n) AS r(i)
"""


# Reference SQL (DuckDB): every decodable block, one row per step.
POSITIONAL_STEPS_SQL = _positional_sql("block_id", decode.POSITIONAL_MEASURES)

# Reference SQL (DuckDB): rows of the latest valid block of each hourly backfill request.
POSITIONAL_BACKFILL_SQL = _positional_sql(
    "request_id, location_id", MEASURES, "q.temporal_resolution IS NULL", latest_only=True
)

BLOCK_METADATA_SQL = """
SELECT block_id, request_id, latitude, longitude,
       CASE WHEN isnan(elevation) THEN NULL ELSE elevation END AS elevation,
       timezone, timezone_abbreviation, utc_offset_seconds
FROM positional_blocks
"""


def triage_responses(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Every landed JSON response: status, first failing check (null when accepted), entries."""
    responses = landed_answers(spark, folder, answers)
    requests = tables.fetch_requests(spark, folder)
    triaged = decode.triage(decode.with_requests(responses, requests, ["hourly"], "left"))
    return decode.triage_report(triaged)


def decode_json_hourly(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    use_utc(spark)
    return decode.decode_json_hourly(landed_answers(spark, folder, answers), tables.fetch_requests(spark, folder))


def decode_positional(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_positional(tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder))


def response_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return decode.response_metadata(tables.positional_blocks(spark, folder))


def rejects_summary(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Landed daily responses per run date and outcome (``ok`` or the failing check)."""
    requests = tables.fetch_requests(spark, folder).filter(F.col("run_date").isNotNull())
    triaged = decode.triage(decode.with_requests(landed_answers(spark, folder, answers), requests, ["hourly", "run_date"]))
    return (
        decode.outcome_of(triaged)
        .groupBy("run_date", "outcome")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def answered_requests(responses: DataFrame, blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Request ids holding an accepted JSON response or a valid positional block."""
    by_json = decode.accepted(decode.triage(decode.with_requests(responses, requests, ["hourly"]))).select("request_id")
    by_block = decode.check_blocks(blocks, requests).filter(F.col("problem").isNull()).select("request_id")
    return by_json.unionByName(by_block)


def pending_requests(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Planned requests still lacking a usable answer; failed landings do not count as answers."""
    requests = tables.fetch_requests(spark, folder)
    done = answered_requests(landed_answers(spark, folder, answers), tables.positional_blocks(spark, folder), requests)
    return requests.join(done, "request_id", "left_anti").select("request_id", "location_id", "start_date", "end_date")
