"""Jobs that write tables: backfills, daily ingest and update, cleanup, fact upsert.

Every job takes the folder of input tables and a ``warehouse`` folder for
what it writes (a fresh folder under the session's shared folder when
omitted).  Results are read back from what was written, so the returned
frame is the stored table, not a recomputation.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import codes as code_ops
from stratus.operators import decode, staging
from stratus.operators.stamps import LEAST_STAMP, load_stamps
from stratus.plans.common import landed_answers
from stratus.plans.fact_store import by_hour, merge_into_fact, stored_fact, stored_mart, write_fact, write_mart
from stratus.plans.models import build_models
from stratus.schemas import MEASURES, RAW_COLUMNS, RAW_SCHEMA
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import (
    VersionedTable,
    append_rows,
    path_exists,
    read_back,
    replace_loads,
    replace_table,
    with_landing,
)
from stratus.sources import tables

log = logging.getLogger(__name__)

DAILY_LOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("hour_index", T.IntegerType()),
        *RAW_SCHEMA.fields,
        T.StructField("landed", T.StringType()),
        T.StructField("run_date", T.StringType()),
    ]
)
DECODED_COLUMNS = ["hour_index", "date", *MEASURES]

# Reference SQL (DuckDB) for the jobs below.
OUTLIER_FREE_ROWS_SQL = """
SELECT * FROM observations
WHERE NOT coalesce((temperature_2m > 50 OR temperature_2m < -50) AND NOT isnan(temperature_2m), false)
"""


def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, job)


# --- positional backfill -----------------------------------------------------------------


def checked_backfill_blocks(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Blocks of hourly backfill requests, checked against their request's variable list."""
    hourly_requests = requests.filter(F.col("temporal_resolution").isNull())
    return decode.check_blocks(blocks, hourly_requests, ["hourly", "location_id"])


def positional_backfill_rows(blocks: DataFrame, requests: DataFrame, rejects: bool = False) -> DataFrame:
    """Decoded rows of the hourly backfill requests.

    Of a request's valid blocks only the highest ``block_id`` counts; the
    block id is also the load stamp of its rows.  With ``rejects``, each
    invalid block adds one row that holds its ``reason``.
    """
    checked = checked_backfill_blocks(blocks, requests).withColumn("reason", F.col("problem"))
    if rejects:
        chosen = decode.latest_or_rejected(checked, "problem", ["block_id"])
    else:
        chosen = decode.latest_valid_block(checked)
    rows = decode.explode_blocks(chosen, ["request_id", "location_id", "block_id", "reason"])
    return rows.withColumn("ingest_seq", F.col("block_id"))


def backfill_positional(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Decode positional blocks of hourly backfills and replace the raw table with their rows.

    The warehouse holds the raw table under ``loads/landed=observations`` and
    invalid blocks with their reason under ``loads/landed=rejects``.
    """
    use_utc(spark)
    wh = _warehouse(spark, "backfill_positional", warehouse)
    blocks, requests = tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder)
    loaded = replace_loads(positional_backfill_rows(blocks, requests, rejects=True), f"{wh}/loads")
    return loaded.select("request_id", "location_id", *DECODED_COLUMNS)


# --- resumable positional backfill -------------------------------------------------------

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("hour_index", T.IntegerType()),
        T.StructField("date", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("part", T.StringType())])


class BackfillInterrupted(RuntimeError):
    """Raised when a backfill stops after its allowed number of chunks."""


def resume_positional_backfill(
    spark: SparkSession,
    blocks: DataFrame,
    requests: DataFrame,
    target: str,
    chunk_requests: int = 100_000,
    max_chunks: int | None = None,
) -> DataFrame:
    """Write the positional backfill into ``target`` in chunks that a rerun can resume.

    Each chunk covers a ``request_id`` range of about ``chunk_requests``
    requests (bounds from approximate quantiles of the pending ids, so the
    range filter also reaches the Parquet scan) and is written to its own folder.  Only after that write succeeds
    are the requests it holds recorded in the ledger; a folder that no ledger
    row names is ignored, so a crash mid-write neither duplicates nor loses a
    request.  A rerun skips every request already in the ledger and takes up
    those whose blocks have landed since.
    ``max_chunks`` stops the run early (raising ``BackfillInterrupted``).
    """
    ledger_path = f"{target}/_ledger"
    hourly_requests = requests.filter(F.col("temporal_resolution").isNull())
    done = read_back(spark, ledger_path, LEDGER_SCHEMA) if path_exists(spark, ledger_path) else None
    pending = hourly_requests.select("request_id")
    if done is not None:
        pending = pending.join(done.select("request_id"), "request_id", "left_anti")
    stats = pending.agg(F.count(F.lit(1)).alias("n"), F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
    chunks = -(-stats["n"] // chunk_requests)
    cuts = []
    if chunks > 1:
        shares = [i / chunks for i in range(1, chunks)]
        cuts = pending.agg(F.percentile_approx("request_id", shares, max(10_000, 10 * chunks))).first()[0]
    written = 0
    if stats["n"]:
        edges = sorted({stats["lo"], *cuts, stats["hi"] + 1})
        for lo, hi in zip(edges[:-1], edges[1:]):
            if max_chunks is not None and written >= max_chunks:
                raise BackfillInterrupted(f"stopped after {written} chunks")
            in_range = (F.col("request_id") >= lo) & (F.col("request_id") < hi)
            chunk_requests = hourly_requests.filter(in_range).join(
                pending.filter(in_range), "request_id", "left_semi"
            )
            rows = positional_backfill_rows(blocks.filter(in_range), chunk_requests)
            part = f"part-{uuid.uuid4().hex[:12]}"
            replace_table(rows.select("request_id", "location_id", *DECODED_COLUMNS), f"{target}/{part}")
            done_now = read_back(spark, f"{target}/{part}", BACKFILL_SCHEMA).select("request_id").distinct()
            done_now.select("request_id", F.lit(part).alias("part")).write.mode("append").parquet(ledger_path)
            written += 1
    return committed_rows(spark, target)


def committed_rows(spark: SparkSession, target: str) -> DataFrame:
    """Union of the chunk folders named in the ledger."""
    if not path_exists(spark, f"{target}/_ledger"):
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    parts = [r["part"] for r in read_back(spark, f"{target}/_ledger", LEDGER_SCHEMA).select("part").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(*[f"{target}/{p}" for p in sorted(parts)])


def backfill_resume(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the positional backfill, or finish the one that an earlier run left in ``target``."""
    use_utc(spark)
    target = _warehouse(spark, "backfill_resume", target)
    blocks, requests = tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder)
    return resume_positional_backfill(spark, blocks, requests, target)


# --- JSON backfill and daily ingest ------------------------------------------------------


def backfill_triage(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Triaged responses of backfill requests (no run date, hourly resolution)."""
    backfills = requests.filter(F.col("run_date").isNull() & F.col("temporal_resolution").isNull())
    asked = decode.with_requests(responses, backfills, ["hourly", "timezone", "location_id"])
    return decode.triage(asked.join(load_stamps(responses), ["response_id", "landed_at"]))


def json_backfill_rows(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the latest accepted response per backfill request, and one row with its ``reason`` per rejected one."""
    ids = ["request_id", "location_id", "response_id", "landed_at", "ingest_seq"]
    arrays = decode.arrays_or_reason(backfill_triage(responses, requests), ids)
    return decode.entries_or_reason(decode.latest_or_rejected(arrays, "reason", ["landed_at", "response_id"]), ids)


def backfill_json(
    spark: SparkSession, folder: str, warehouse: str | None = None, answers: str | None = None
) -> DataFrame:
    """Decode JSON responses of backfill requests and replace the raw table with their rows.

    The warehouse is laid out as for ``backfill_positional``. Given the path of stored ``answers``,
    these are read instead of the text.
    """
    use_utc(spark)
    wh = _warehouse(spark, "backfill_json", warehouse)
    responses, requests = landed_answers(spark, folder, answers), tables.fetch_requests(spark, folder)
    loaded = replace_loads(json_backfill_rows(responses, requests), f"{wh}/loads")
    return loaded.select("request_id", "location_id", *DECODED_COLUMNS)


def daily_rows(
    responses: DataFrame, requests: DataFrame, run_date: date | str | None, batch: int = 0, known: DataFrame | None = None
) -> DataFrame:
    """Stamped hourly rows of one run date's responses (all run dates when ``None``).

    A rejected response is one row with its ``reason``.  Nothing is
    deduplicated: a retried request landed twice yields both responses' rows,
    with different load stamps.  Responses in ``known`` are left out unparsed.
    """
    daily = requests.filter(F.col("run_date").isNotNull())
    if run_date is not None:
        daily = daily.filter(F.col("run_date") == F.lit(date.fromisoformat(str(run_date))))
    asked = decode.with_requests(responses, daily, ["hourly", "timezone", "location_id"])
    if known is not None:
        asked = asked.join(known, "response_id", "left_anti")
    triaged = decode.triage(asked.join(load_stamps(responses, batch), ["response_id", "landed_at"]))
    return decode.hourly_or_reason(triaged, ["response_id", "request_id", "location_id", "ingest_seq"])


def latest_run_date(requests: DataFrame) -> date:
    return requests.agg(F.max("run_date")).first()[0]


def ingest_day(spark: SparkSession, responses: DataFrame, requests: DataFrame, run_date: date | str, target: str) -> DataFrame:
    """Append one run date's hourly rows and its rejects to the table of loads at ``target``.

    Both leave in one write and are told apart by the partition ``landed``.
    Responses that an earlier run has loaded keep their stamps and are left
    out, so a rerun adds only what has landed since.  Returns all raw rows of
    the run date.
    """
    day, known = str(run_date), None
    if path_exists(spark, target):
        known = read_back(spark, target, DAILY_LOADS).filter(F.col("run_date") == day).select("response_id").distinct()
    rows = with_landing(daily_rows(responses, requests, run_date, known=known)).withColumn("run_date", F.lit(day))
    rows = rows.sortWithinPartitions("landed", "run_date", "location_id", "date")
    append_rows(rows, DAILY_LOADS, target, partition_by=["landed", "run_date"])
    return loaded_rows(spark, target).filter(F.col("run_date") == day)


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The raw rows in a table of daily loads."""
    return read_back(spark, target, DAILY_LOADS).filter(F.col("landed") == "observations")


def daily_ingest(
    spark: SparkSession, folder: str, run_date: date | str | None = None, warehouse: str | None = None, answers: str | None = None
) -> DataFrame:
    """Decode one run date's responses (default: the latest run date) and append them to raw.

    Given the path of stored ``answers``, these are read instead of the text.
    """
    use_utc(spark)
    wh = _warehouse(spark, "daily_ingest", warehouse)
    requests = tables.fetch_requests(spark, folder)
    run_date = run_date or latest_run_date(requests)
    landed = ingest_day(spark, landed_answers(spark, folder, answers), requests, run_date, f"{wh}/loads")
    return landed.select("response_id", "location_id", *DECODED_COLUMNS)


def daily_update(
    spark: SparkSession,
    folder: str,
    run_date: date | str | None = None,
    warehouse: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Daily job: append the run date's rows to raw, then bring staging, fact and mart up to date.

    Load stamps follow the landing time, so an older run date done again
    neither adds rows nor replaces newer values.  By default every model is
    rebuilt from all raw rows.  With ``incremental`` the hours that the day
    touches are merged into the stored month-partitioned fact instead (built
    once from the history when the warehouse has none) and only their mart
    months are recomputed; both give the same mart.
    """
    use_utc(spark)
    wh = _warehouse(spark, "daily_update", warehouse)
    requests = tables.fetch_requests(spark, folder)
    run_date = run_date or latest_run_date(requests)
    history = tables.observations(spark, folder)
    codes = tables.condition_codes(spark, folder)
    if (history.agg(F.max("ingest_seq")).first()[0] or 0) >= LEAST_STAMP:
        raise ValueError("the raw history has load stamps that a landing time may not exceed")
    paths = {
        "fact_weather_data": f"{wh}/models/fact_weather_data.parquet",
        "dm_monthly_weather": f"{wh}/models/dm_monthly_weather.parquet",
    }
    if incremental and not path_exists(spark, paths["fact_weather_data"]):
        build_models(spark, history, codes, f"{wh}/models")
    landed = ingest_day(spark, tables.api_responses(spark, folder), requests, run_date, f"{wh}/loads")
    raw = history.unionByName(loaded_rows(spark, f"{wh}/loads").select(RAW_COLUMNS))
    if incremental:
        hours = landed.select("location_id", "date").distinct()
        merge_into_fact(
            spark, paths["fact_weather_data"], paths["dm_monthly_weather"],
            raw.join(hours, ["location_id", "date"], "left_semi"), code_ops.validate_codes(codes), f"{wh}/work",
        )
    else:
        paths = build_models(spark, raw, codes, f"{wh}/models")
    return stored_mart(spark, paths["dm_monthly_weather"])


# --- outlier cleanup ---------------------------------------------------------------------


def outlier_condition() -> Column:
    t = F.col("temperature_2m")
    return F.coalesce((t > 50) | (t < -50), F.lit(False)) & ~F.isnan(t)


def clean_outliers(spark: SparkSession, raw: DataFrame, table: VersionedTable) -> tuple[DataFrame, int]:
    """Write raw minus outliers as a new version of ``table`` and switch to it.

    Null and NaN temperatures stay; exactly +-50 stays.  Returns the cleaned
    table and the number of deleted rows.
    """
    deleted = raw.agg(F.count(F.when(outlier_condition(), 1))).first()[0]
    table.write(raw.filter(~outlier_condition()))
    log.info("outlier cleanup deleted %d rows", deleted)
    return table.read(RAW_SCHEMA), int(deleted)


def outlier_cleanup(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = _warehouse(spark, "outlier_cleanup", warehouse)
    cleaned, deleted = clean_outliers(spark, tables.observations(spark, folder), VersionedTable(spark, f"{wh}/observations"))
    spark.createDataFrame([(deleted,)], "deleted_rows long").write.mode("overwrite").parquet(f"{wh}/cleanup_report")
    return cleaned


# --- fact upsert -------------------------------------------------------------------------

def upsert_fact(spark: SparkSession, folder: str, watermark: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Build the fact from loads up to ``watermark``, then merge the newer loads into it.

    The default watermark is the 80th percentile of the load stamps, so a
    fifth of the loads arrive as the merge.  The stored fact equals a full
    rebuild, and merging the same loads again changes nothing.
    """
    use_utc(spark)
    wh = _warehouse(spark, "upsert_fact", warehouse)
    raw = tables.observations(spark, folder)
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    if watermark is None:
        watermark = raw.agg(F.percentile_approx("ingest_seq", 0.8, 10_000)).first()[0]
    fact_path, mart_path = f"{wh}/fact_weather_data.parquet", f"{wh}/dm_monthly_weather.parquet"
    old = raw.filter(F.col("ingest_seq") <= watermark)
    staged = staging.stg_weather_data(by_hour(staging.filter_valid(old)))
    write_fact(code_ops.fact_weather_data(staged, codes), fact_path, dealt=True)
    write_mart(spark, stored_fact(spark, fact_path), mart_path)
    newer = raw.filter(F.col("ingest_seq") > watermark)
    merge_into_fact(spark, fact_path, mart_path, newer, codes, f"{wh}/work")
    return stored_fact(spark, fact_path)
