"""Streaming jobs over landed responses and raw observations.

Each micro-batch is written to folders keyed by its batch id with overwrite
semantics, so a batch replayed after a failure replaces its own output
instead of adding to it; with the checkpointed source offsets that gives
exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import decode
from stratus.plans.loads import DAILY_LOADS, DECODED_COLUMNS, daily_rows
from stratus.schemas import MART_COLUMNS, MART_SCHEMA
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import read_back, replace_loads, replace_table
from stratus.sources import tables
from stratus.streaming.months import changed_months
from stratus.streaming.sources import stream_table


def run_query(query_builder, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- continuous daily ingest -------------------------------------------------------------


def run_daily_ingest_stream(
    spark: SparkSession,
    responses: DataFrame,
    requests: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Decode daily responses as they land; each batch adds its raw rows and its rejects to ``loads``.

    ``responses`` is a streaming frame; ``requests`` a static one (a
    stream-static join per micro-batch).
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_loads(daily_rows(batch, requests, None, batch_id), f"{target}/loads/batch_id={batch_id}")

    return run_query(responses.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def daily_ingest_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the landed responses through the daily ingest; return every landed row."""
    use_utc(spark)
    target = target or new_run_dir(spark, "daily_stream")
    run_daily_ingest_stream(
        spark, stream_table(spark, folder, "api_responses"), tables.fetch_requests(spark, folder),
        target, f"{target}/_checkpoint",
    )
    return landed_stream_rows(spark, target)


def landed_stream_rows(spark: SparkSession, target: str) -> DataFrame:
    loads = read_back(spark, f"{target}/loads", T.StructType([*DAILY_LOADS.fields[:-1], T.StructField("batch_id", T.LongType())]))
    return loads.filter(F.col("landed") == "observations").select("response_id", "location_id", *DECODED_COLUMNS)


# --- live monthly mart -------------------------------------------------------------------


def run_monthly_mart_stream(spark: SparkSession, raw_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep the monthly mart current under ``target``: each batch adds the rows of the months it changes."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, f"{target}/dm_monthly_weather/batch_id={batch_id}")

    return run_query(changed_months(raw_stream).writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, available_now)


def read_live_mart(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of every location and month."""
    rows = read_back(spark, f"{target}/dm_monthly_weather", T.StructType([*MART_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))
    newest = rows.groupBy("location_id", "date_month").agg(F.max_by(F.struct(*MART_COLUMNS[2:]), "batch_id").alias("row"))
    return newest.select("location_id", "date_month", "row.*")


def streaming_monthly_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keep the monthly mart current from a stream of raw rows; return the mart."""
    use_utc(spark)
    target = target or new_run_dir(spark, "live_mart")
    run_monthly_mart_stream(spark, stream_table(spark, folder, "observations"), target, f"{target}/_checkpoint")
    return read_live_mart(spark, target)


# --- rejects monitor ---------------------------------------------------------------------


def rejects_counts(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Responses per UTC landing day and outcome (a streaming aggregation when ``responses`` streams)."""
    triaged = decode.triage(decode.with_requests(responses, requests, ["hourly"], "left"))
    return (
        decode.outcome_of(triaged)
        .groupBy(F.to_date("landed_at").alias("landed_day"), "outcome")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def run_rejects_monitor(
    spark: SparkSession,
    responses: DataFrame,
    requests: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int = 8,
):
    """Running counts kept in the checkpointed state store; each batch rewrites the small result table.

    The state (one row per landing day and outcome) is small, so the query
    is started with ``state_partitions`` shuffle partitions; a stateful query
    keeps that number in its checkpoint for its whole life.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target)

    counts = rejects_counts(responses, requests)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return run_query(counts.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint, available_now)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def streaming_rejects_monitor(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    use_utc(spark)
    root = target or new_run_dir(spark, "rejects_monitor")
    run_rejects_monitor(
        spark, stream_table(spark, folder, "api_responses"), tables.fetch_requests(spark, folder),
        f"{root}/counts", f"{root}/_checkpoint",
    )
    return read_back(spark, f"{root}/counts")
