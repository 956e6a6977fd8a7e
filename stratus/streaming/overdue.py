"""Reports daily requests that got no usable answer in time, as responses land.

The newest landing time is the clock. Whenever it moves on, the requests whose deadline it has passed
since are judged once, from everything that has landed for them by then. A batch only has to keep
its clock, so a request comes due in one batch alone, also across restarts, and a batch that is done
again writes the same report again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import decode
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import path_exists, read_back, replace_table
from stratus.sources import tables
from stratus.streaming.jobs import run_query
from stratus.streaming.sources import stream_table

PATIENCE_HOURS = 24
REPORT_SCHEMA = "request_id long, location_id long, deadline timestamp, failed_responses long"
CLOCK_SCHEMA = "clock timestamp, batch_id long"


def overdue(requests: DataFrame, responses: DataFrame, since: datetime | None, until: datetime, patience_hours: int = PATIENCE_HOURS) -> DataFrame:
    """Daily requests due from ``since`` up to before ``until`` without an accepted answer by then."""
    deadline = F.col("created_at") + F.expr(f"INTERVAL {int(patience_hours)} HOURS")
    due = requests.filter(F.col("run_date").isNotNull()).withColumn("deadline", deadline).filter(F.col("deadline") < F.lit(until))
    if since is not None:
        due = due.filter(F.col("deadline") >= F.lit(since))
    first = due.agg(F.min("created_at")).first()[0]
    # Nothing answers a request before it is planned, so older files need not be read.
    landed = responses.filter((F.col("landed_at") >= F.lit(first)) & (F.col("landed_at") < F.lit(until)))
    in_time = decode.with_requests(landed, due, ["hourly", "deadline"]).filter(F.col("landed_at") <= F.col("deadline"))
    judged = decode.outcome_of(decode.triage(in_time)).groupBy("request_id")
    judged = judged.agg(F.count("*").alias("failed_responses"), F.count_if(F.col("reason").isNull()).alias("accepted"))
    found = due.join(judged, "request_id", "left").filter(F.coalesce("accepted", F.lit(0)) == 0)
    return found.select("request_id", "location_id", "deadline", F.coalesce("failed_responses", F.lit(0)).alias("failed_responses"))


def run_overdue_watch(
    spark: SparkSession,
    stream: DataFrame,
    responses: Callable[[], DataFrame],
    requests: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    patience_hours: int = PATIENCE_HOURS,
    available_now: bool = True,
):
    """Report overdue requests under ``target`` while responses land in ``stream``.

    ``responses`` and ``requests`` give the tables as they stand when called. A request has to be in
    its table before its deadline; a response read only after the deadline was passed comes too late.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        since = None
        if path_exists(spark, f"{target}/clock"):
            clocks = read_back(spark, f"{target}/clock", CLOCK_SCHEMA).filter(F.col("batch_id") < batch_id)
            since = clocks.agg(F.max("clock")).first()[0]
        newest = batch.agg(F.max("landed_at")).first()[0]
        until = max((t for t in (since, newest) if t), default=None)
        if until is None or until == since:
            return
        replace_table(overdue(requests(), responses(), since, until, patience_hours), f"{target}/reports/batch_id={batch_id}")
        replace_table(spark.createDataFrame([(until,)], "clock timestamp"), f"{target}/clock/batch_id={batch_id}")

    return run_query(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def reported(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, f"{target}/reports"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return read_back(spark, f"{target}/reports", f"{REPORT_SCHEMA}, batch_id long").drop("batch_id")


def overdue_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Watch the landed responses of a folder; return every request reported so far."""
    use_utc(spark)
    target = target or new_run_dir(spark, "overdue")
    run_overdue_watch(
        spark, stream_table(spark, folder, "api_responses"), lambda: tables.api_responses(spark, folder),
        lambda: tables.fetch_requests(spark, folder), target, f"{target}/_checkpoint",
    )
    return reported(spark, target)
