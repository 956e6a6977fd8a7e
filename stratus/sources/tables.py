"""Read the engine's tables from a folder holding one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus.schemas import CODE_SCHEMA, RAW_SCHEMA
from stratus.session import use_small_scans

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("hourly", T.ArrayType(T.StringType())),
        T.StructField("timezone", T.StringType()),
        T.StructField("temporal_resolution", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

BLOCKS_SCHEMA = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("time_start", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("interval_seconds", T.LongType()),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": RAW_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "condition_codes": CODE_SCHEMA,
    "fetch_requests": REQUESTS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "positional_blocks": BLOCKS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "archive_replies": "request_id long, attempt long, status int, body string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no full-file scan)."""
    use_small_scans(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def condition_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "condition_codes")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def positional_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "positional_blocks")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def archive_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_replies")
