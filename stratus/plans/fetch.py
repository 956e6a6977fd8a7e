"""Fetch jobs: land the archive's answers to planned requests, and set up the models from them.

Without a service of its own, a job replays the replies recorded in the folder's ``archive_replies``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_date
from stratus.operators import decode
from stratus.operators.stamps import load_stamps
from stratus.plans.fact_store import stored_mart
from stratus.plans.ingest import answered_requests
from stratus.plans.models import build_models
from stratus.plans.requests import BACKFILL_END, BACKFILL_START
from stratus.schemas import RAW_COLUMNS
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import path_exists, read_back, replace_loads, replace_table
from stratus.sources import archive, tables


def chosen_service(spark: SparkSession, folder: str, service: archive.Service | None) -> tuple[archive.Service, float]:
    """The given service, or the recorded replies, with the pause that it needs between tries."""
    if service is not None:
        return service, archive.BACKOFF_FACTOR
    return archive.recorded_service(tables.archive_replies(spark, folder)), 0.0


def located_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Planned requests with the coordinates of their place."""
    places = tables.locations(spark, folder).select("location_id", "latitude", "longitude", "active")
    return tables.fetch_requests(spark, folder).join(places, "location_id", "left")


def landed_replies(spark: SparkSession, landing: str) -> DataFrame:
    return archive.as_landed(read_back(spark, landing, archive.TRY_SCHEMA))


def unanswered(spark: SparkSession, requests: DataFrame, landing: str) -> DataFrame:
    """Requests for which ``landing`` holds no accepted answer yet."""
    if not path_exists(spark, landing):
        return requests
    triaged = decode.triage(decode.with_requests(landed_replies(spark, landing), requests, ["hourly"]))
    return requests.join(decode.accepted(triaged).select("request_id"), "request_id", "left_anti")


def fetch_archive(spark: SparkSession, folder: str, landing: str | None = None, service: archive.Service | None = None) -> DataFrame:
    """Send every planned request and land its reply with its status: one row for each request.

    A run over the same ``landing`` sends only what has no accepted answer there.
    """
    use_utc(spark)
    landing = landing or new_run_dir(spark, "archive-replies")
    service, pause = chosen_service(spark, folder, service)
    archive.send(unanswered(spark, located_requests(spark, folder), landing), service, landing, backoff=pause)
    tries = read_back(spark, landing, archive.TRY_SCHEMA).filter("last")
    newest = tries.groupBy("request_id").agg(F.max_by(F.struct("status", "attempt", "landed_at", "body"), "landed_at").alias("reply"))
    return newest.select("request_id", "reply.*")


def fetch_backfill_range(
    spark: SparkSession,
    folder: str,
    start: date | str = BACKFILL_START,
    end: date | str = BACKFILL_END,
    landing: str | None = None,
    service: archive.Service | None = None,
    chunk_requests: int = 10_000,
    budget: int | None = None,
) -> DataFrame:
    """Fetch the requests of all active places that touch ``[start, end]``, chunk by chunk.

    Requests already answered by a landed response, a positional block or an earlier run over the
    same ``landing`` are skipped, so a run that was stopped continues with what it had not finished.
    No new chunk starts once ``budget`` tries have been sent, for archives that count them.
    Returns the landed replies, as the decoding jobs read them.
    """
    use_utc(spark)
    landing = landing or new_run_dir(spark, "backfill-replies")
    service, pause = chosen_service(spark, folder, service)
    in_range = (F.col("start_date") <= F.lit(as_date(end))) & (F.col("end_date") >= F.lit(as_date(start)))
    wanted = located_requests(spark, folder).filter(F.col("active") & in_range & (F.col("start_date") <= F.col("end_date")))
    answered = answered_requests(tables.api_responses(spark, folder), tables.positional_blocks(spark, folder), wanted)
    todo = unanswered(spark, wanted.join(answered, "request_id", "left_anti"), landing)
    work = new_run_dir(spark, "backfill-work-list")
    replace_table(todo, work)
    todo, sent, done = read_back(spark, work, todo.schema), 0, None
    while budget is None or sent < budget:
        rest = todo if done is None else todo.filter(F.col("request_id") > done)
        size = chunk_requests if budget is None else min(chunk_requests, budget - sent)
        chunk = rest.orderBy("request_id").limit(size)
        until = chunk.agg(F.max("request_id")).first()[0]
        if until is None:
            break
        sent += archive.send(rest.filter(F.col("request_id") <= until), service, landing, backoff=pause)
        done = until
    if not path_exists(spark, landing):
        return tables.api_responses(spark, folder).limit(0)
    return landed_replies(spark, landing)


def archive_to_mart(spark: SparkSession, folder: str, warehouse: str | None = None, service: archive.Service | None = None) -> DataFrame:
    """First-time setup: fetch all hourly requests, load their answers and build every model.

    Of answers to several requests for the same hour, that of the request planned last counts.
    """
    use_utc(spark)
    wh = warehouse or new_run_dir(spark, "archive-to-mart")
    service, pause = chosen_service(spark, folder, service)
    requests = located_requests(spark, folder).filter(F.col("temporal_resolution").isNull())
    archive.send(requests, service, f"{wh}/replies", backoff=pause)
    stamps = load_stamps(requests, time="created_at", key="request_id").drop("created_at")
    planned = requests.join(stamps, "request_id").select("request_id", "location_id", "hourly", "timezone", "ingest_seq")
    triaged = decode.triage(landed_replies(spark, f"{wh}/replies").join(planned, "request_id"))
    rows = decode.hourly_or_reason(triaged, ["request_id", "location_id", "ingest_seq"])
    # Two local times of one answer can be the same instant where clocks go forward; the later entry counts.
    raw = replace_loads(rows, f"{wh}/loads").select(*RAW_COLUMNS, "hour_index")
    paths = build_models(spark, raw, tables.condition_codes(spark, folder), f"{wh}/models")
    return stored_mart(spark, paths["dm_monthly_weather"])
