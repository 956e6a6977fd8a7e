"""Model jobs: staging, dedup, code dimension, fact, monthly mart and a full refresh."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import codes as code_ops
from stratus.operators import marts, staging
from stratus.plans.fact_store import stored_fact, stored_mart, write_fact, write_mart
from stratus.plans.sqltext import (
    DEDUP_OBSERVATIONS_SQL,
    FACT_SQL,
    MONTHLY_MART_SQL,
)
from stratus.schemas import CODE_SCHEMA, MART_COLUMNS
from stratus.session import new_run_dir, use_utc
from stratus.sinks.buckets import append_bucketed
from stratus.sinks.tables import read_back, replace_table
from stratus.sources import tables

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) for the jobs below.
STAGED_ROWS_SQL = f"""
SELECT location_id, date, temperature_2m AS temperature, rain, snowfall, weather_code,
       relative_humidity_2m AS humidity, precipitation
FROM ({DEDUP_OBSERVATIONS_SQL})
"""
LATEST_VALID_ROWS_SQL = DEDUP_OBSERVATIONS_SQL
FACT_ROWS_SQL = FACT_SQL
MONTHLY_MART_ROWS_SQL = MONTHLY_MART_SQL
CODE_DIMENSION_SQL = "SELECT CAST(code AS INTEGER) AS code, description FROM condition_codes"


def stg_weather_data(spark: SparkSession, folder: str) -> DataFrame:
    """Staging model over the raw observations, with every value as it was loaded."""
    use_utc(spark)
    return staging.project_staging(staging.dedup_observations(tables.observations(spark, folder)), keep_nan=True)


def dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid raw row per location and hour, every raw column."""
    use_utc(spark)
    return staging.dedup_observations(tables.observations(spark, folder))


def bucketed_staging(spark: SparkSession, folder: str, table: str | None = None, buckets: int | None = None) -> DataFrame:
    """Staging model over a raw table kept in buckets by location and hour, so that it needs no shuffle.

    The raw rows are first stored as the catalog table ``table`` unless it exists; later loads are added
    with ``append_bucketed``. By default there are as many buckets as shuffle partitions.
    """
    use_utc(spark)
    table = table or f"observations_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(table):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{new_run_dir(spark, 'buckets')}/observations"
        append_bucketed(tables.observations(spark, folder), table, path, ["location_id", "date"], buckets)
    return staging.project_staging(staging.dedup_observations(spark.table(table)), keep_nan=True)


def fact_weather_data(spark: SparkSession, folder: str) -> DataFrame:
    """Fact model: staging plus condition descriptions; refuses a lookup with repeated codes."""
    use_utc(spark)
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    return code_ops.fact_weather_data(staging.stg_weather_data(tables.observations(spark, folder)), codes)


def dm_monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart per location.

    The lookup join changes no mart value (it is one-to-one once the codes
    are checked unique), so the mart aggregates staging directly and the
    lookup is only validated.
    """
    use_utc(spark)
    code_ops.validate_codes(tables.condition_codes(spark, folder))
    return marts.dm_monthly_weather(staging.stg_weather_data(tables.observations(spark, folder)))


def code_lookup_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate the condition-code seed and publish it as the code dimension table.

    Fails before writing anything when a code is null or repeated.  Returns
    the dimension read back from ``target``.
    """
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    target = target or f"{new_run_dir(spark, 'code_dimension')}/dim_weather_codes"
    replace_table(code_ops.dim_weather_codes(codes), target)
    return read_back(spark, target, CODE_SCHEMA)


def build_models(spark: SparkSession, raw: DataFrame, codes: DataFrame, warehouse: str) -> dict[str, str]:
    """Rebuild staging (a view), code dimension, fact and mart (tables) from ``raw``.

    The lookup is validated first, so a repeated code stops the build before
    any table is replaced.  Fact and mart are stored partitioned by UTC month;
    the mart is aggregated from the stored fact, which also cuts the lineage
    back to the raw scan.  Returns table paths.
    """
    use_utc(spark)
    codes = code_ops.validate_codes(codes)
    staged = staging.stg_weather_data(raw)
    staged.createOrReplaceTempView("stg_weather_data")
    paths = {
        "dim_weather_codes": f"{warehouse}/dim_weather_codes.parquet",
        "fact_weather_data": f"{warehouse}/fact_weather_data.parquet",
        "dm_monthly_weather": f"{warehouse}/dm_monthly_weather.parquet",
    }
    dim = code_ops.dim_weather_codes(codes)
    replace_table(dim, paths["dim_weather_codes"])
    dim_table = read_back(spark, paths["dim_weather_codes"], CODE_SCHEMA)
    fact = code_ops.fact_weather_data(spark.table("stg_weather_data"), dim_table)
    write_fact(fact, paths["fact_weather_data"])
    write_mart(spark, stored_fact(spark, paths["fact_weather_data"]), paths["dm_monthly_weather"])
    log.info("models rebuilt under %s", warehouse)
    return paths


def refresh_models(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every model from the whole raw table and return the stored mart."""
    warehouse = warehouse or new_run_dir(spark, "models")
    paths = build_models(spark, tables.observations(spark, folder), tables.condition_codes(spark, folder), warehouse)
    return stored_mart(spark, paths["dm_monthly_weather"])
