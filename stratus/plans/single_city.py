"""First-time setup for one city, whose tables need no location column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import codes as code_ops
from stratus.operators import decode, marts, staging
from stratus.plans.loads import checked_backfill_blocks, positional_backfill_rows
from stratus.schemas import CODE_SCHEMA, MEASURES, TEMPERATURE_MAX, TEMPERATURE_MIN, VALID_FROM
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import read_back, replace_table
from stratus.sources import tables


def first_city(blocks: DataFrame, requests: DataFrame) -> int | None:
    """The lowest location id with a valid hour, found in the arrays of its blocks without decoding them."""
    chosen = decode.latest_valid_block(checked_backfill_blocks(blocks, requests))
    position = F.array_position("hourly", "temperature_2m").cast("int")
    temperatures = F.when(position > 0, F.get(F.col("variables"), position - 1))

    def valid(t: Column, i: Column) -> Column:
        second = F.col("time_start") + i.cast("long") * F.col("interval_seconds")
        return t.between(TEMPERATURE_MIN, TEMPERATURE_MAX) & ~F.isnan(t) & (second >= int(VALID_FROM.timestamp()))

    return chosen.filter(F.size(F.filter(temperatures, valid)) > 0).agg(F.min("location_id")).first()[0]


def single_city_setup(
    spark: SparkSession, folder: str, location_id: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load one city's backfill blocks and build staging (a view), code dimension, fact and mart.

    Without a ``location_id``, the lowest one with a valid hour is set up.  Returns the monthly mart.
    """
    use_utc(spark)
    wh = warehouse or new_run_dir(spark, "single_city")
    blocks, requests = tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder)
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    if location_id is None:
        location_id = first_city(blocks, requests)
    rows = positional_backfill_rows(blocks, requests.filter(F.col("location_id") == F.lit(location_id)))

    def table(name: str, content: DataFrame) -> DataFrame:
        replace_table(content, f"{wh}/{name}")
        return read_back(spark, f"{wh}/{name}", content.schema)

    raw = table("observations", rows.select("ingest_seq", "date", *MEASURES))
    staging.stg_weather_data(raw, keys=()).createOrReplaceTempView("stg_city_weather")
    replace_table(code_ops.dim_weather_codes(codes), f"{wh}/dim_weather_codes")
    dimension = read_back(spark, f"{wh}/dim_weather_codes", CODE_SCHEMA)
    fact = table("fact_weather_data", code_ops.join_codes(spark.table("stg_city_weather"), dimension, keys=()))
    return table("dm_monthly_weather", marts.dm_monthly_weather(fact, keys=()))
