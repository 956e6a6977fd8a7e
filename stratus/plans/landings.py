"""Jobs over landed JSON responses beyond the seven modelled measures.

A load parses each payload once and writes each row once: rows and rejects go to two folders of
one write, told apart by the partition column ``landed``. Given the path of stored ``answers``, jobs read
these and parse nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import hour_bit
from stratus.operators import analytics, decode, staging
from stratus.operators.answers import store_answers
from stratus.operators.stamps import load_stamps
from stratus.plans.common import landed_answers
from stratus.schemas import MEASURES
from stratus.session import new_run_dir, session_settings, use_utc
from stratus.sinks.tables import read_back, replace_table, with_landing
from stratus.sources import tables
from stratus.sources.files import read_response_files

WIND_VARIABLES = ["cloudcover", "wind_speed_10m", "wind_direction_10m", "pressure_msl"]
#: Reason of a saved file whose path names no planned request.
UNKNOWN_REQUEST = "unknown_request"
#: A load writes to two folders at once; with a file open for each, its rows need no sort.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
#: What opening a file counts for when small files are dealt out, so that a task reads hundreds.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "32768"}


def _land(rows: DataFrame, target: str, table: str) -> DataFrame:
    """Append rows to ``landed=<table>`` and rejects to ``landed=rejects``; returns this load's rows."""
    load = uuid.uuid4().hex[:12]
    rows = with_landing(rows, table).withColumn("load", F.lit(load))
    with session_settings(rows.sparkSession, UNSORTED_WRITE):
        rows.write.mode("append").partitionBy("landed", "load").parquet(target)
    return read_back(rows.sparkSession, target, rows.schema).filter((F.col("landed") == table) & (F.col("load") == load))


def _triaged(spark: SparkSession, folder: str, answers: str | None, requests: DataFrame | None = None) -> DataFrame:
    requests = tables.fetch_requests(spark, folder) if requests is None else requests
    columns = ["hourly", "timezone", "location_id"]
    return decode.triage(decode.with_requests(landed_answers(spark, folder, answers), requests, columns))


def load_all_variables(
    spark: SparkSession, folder: str, warehouse: str | None = None, answers: str | None = None
) -> DataFrame:
    """Every requested variable of every accepted response in one long table.

    The table lies under ``landed=variables`` of the warehouse, rejected responses with their reason
    under ``landed=rejects``.
    """
    use_utc(spark)
    rows = decode.variable_rows(_triaged(spark, folder, answers), ["response_id", "request_id", "location_id"])
    stored = _land(rows, warehouse or new_run_dir(spark, "all_variables"), "variables")
    return stored.select("response_id", "hour_index", "variable", "location_id", "date", "value")


def load_saved_files(spark: SparkSession, files: str, requests: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Append a folder of saved JSON responses to the raw table under ``landed=observations``.

    A file's path names what it answers: ``.../request_id=<id>/response_id=<id>/<file>``.  Files that
    fail a check or name no planned request go to ``landed=rejects`` with path and reason.
    """
    use_utc(spark)
    saved = read_response_files(spark, files)
    # Every file is opened once; what follows reads this table.
    path = new_run_dir(spark, "saved-responses")
    with session_settings(spark, SMALL_FILES):
        replace_table(saved, path)
    saved = read_back(spark, path, saved.schema)
    saved = saved.join(load_stamps(saved, key="file"), ["file", "landed_at"])
    ids = [F.expr(f"try_cast(regexp_extract(file, '/{c}=([0-9]+)/', 1) AS BIGINT)").alias(c) for c in ("request_id", "response_id")]
    known = requests.select("request_id", "hourly", "timezone", "location_id", F.lit(True).alias("_planned"))
    triaged = decode.triage(saved.select("file", "ingest_seq", "payload", *ids).join(known, "request_id", "left"))
    reason = F.when(F.col("_planned").isNull(), F.lit(UNKNOWN_REQUEST)).otherwise(F.col("reason"))
    rows = decode.hourly_or_reason(
        triaged.withColumn("reason", reason),
        ["file", "request_id", "response_id", "location_id", "ingest_seq"],
    )
    stored = _land(rows, warehouse or new_run_dir(spark, "saved_files"), "observations")
    return stored.select("response_id", "location_id", "hour_index", "date", *MEASURES)


def load_reconciliation(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Per accepted response: hours fetched, and those that the raw table lacks.

    The raw table is joined by day, with the hours it holds as the bits of one number. Instants off the
    full hour are told apart by the time passed since.
    """
    use_utc(spark)
    day = [F.to_date("date").alias("_day"), (F.unix_micros("date") % 3_600_000_000).alias("_past")]
    instants = F.array_distinct(decode.utc_instants(F.col("timezone")))
    fetched = decode.accepted(_triaged(spark, folder, answers)).select("response_id", "location_id", instants.alias("_times"))
    fetched = fetched.select("response_id", "location_id", F.explode_outer("_times").alias("date")).select("*", *day)
    present = tables.observations(spark, folder).groupBy("location_id", *day).agg(F.bit_or(hour_bit("date")).alias("_hours"))
    missing = F.when(F.coalesce("_hours", F.lit(0)).bitwiseAND(hour_bit("date")) == 0, F.col("date"))
    return (
        fetched.join(present, ["location_id", "_day", "_past"], "left")
        .groupBy("response_id", "location_id")
        .agg(F.count("date").alias("hours"), F.count(missing).alias("missing_hours"), F.min(missing).alias("first_missing"))
    )


def wind_pressure_daily(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Daily wind, cloud and air pressure per location from responses that carry these variables."""
    use_utc(spark)
    requests = tables.fetch_requests(spark, folder)
    asked = requests.filter(F.size(F.array_intersect("hourly", F.array(*map(F.lit, WIND_VARIABLES)))) == len(WIND_VARIABLES))
    hours = decode.explode_accepted(
        _triaged(spark, folder, answers, asked), ["response_id", "location_id", "landed_at"], measures=WIND_VARIABLES
    )
    hours = hours.withColumn("_version", F.struct("landed_at", "response_id", "hour_index"))
    return analytics.wind_pressure_daily(staging.dedup_latest(hours, order_col="_version"))


def answer_variables(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """What usable answers hold of each variable, by the unit they state: hours, values and extremes.

    A variable with two units means that the service has changed one, or that requests differ. New
    responses are first added to the store at ``answers``, from which the report reads.
    """
    use_utc(spark)
    stored = store_answers(spark, tables.api_responses(spark, folder), answers or new_run_dir(spark, "answers"))
    units = F.expr("try_variant_get(body, '$.hourly_units', 'map<string,string>')").alias("_units")
    asked = decode.with_requests(stored.select("*", units), tables.fetch_requests(spark, folder), ["hourly"])
    usable = decode.accepted(decode.triage(asked))
    named = usable.select("landed_at", "_units", "_hourly", F.explode(F.array_distinct("hourly")).alias("variable"))
    values = F.expr("try_variant_get(try_element_at(_hourly, variable), '$', 'array<double>')").alias("_values")
    held = named.select("variable", F.try_element_at("_units", "variable").alias("unit"), "landed_at", values)
    return held.groupBy("variable", "unit").agg(
        F.count("*").alias("answers"),
        F.sum(F.size("_values")).cast("long").alias("hours"),
        F.sum(F.size(F.array_compact("_values"))).cast("long").alias("filled_hours"),
        F.min(F.array_min("_values")).alias("smallest"),
        F.max(F.array_max("_values")).alias("largest"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
