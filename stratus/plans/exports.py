"""CSV export of six-hourly blocks and the chunked load of exported CSV lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import decode
from stratus.plans.ingest import _positional_sql
from stratus.schemas import EXPORT_VARIABLES
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import append_rows, create_empty, read_back, replace_table
from stratus.sources import csv_lines, tables

EXPORT_RESOLUTION = "hourly_6"
CSV_DATE_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
CHUNK_ROWS = 10_000

EXPORT_FILE_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampType())] + [T.StructField(v, T.DoubleType()) for v in EXPORT_VARIABLES]
)
LOADED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date", T.TimestampType()),
        *[T.StructField(v, T.DoubleType()) for v in csv_lines.OUTPUT_ORDER],
    ]
)
LINE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Reference SQL (DuckDB): rows of the latest valid six-hourly block per export request.
EXPORT_ROWS_SQL = f"""
SELECT request_id, date, temperature_2m, rain, snowfall, weather_code, soil_temperature_0_to_7cm,
       relative_humidity_2m, precipitation, sunshine_duration
FROM ({_positional_sql("request_id", list(EXPORT_VARIABLES), "q.temporal_resolution = 'hourly_6'", latest_only=True)})
"""


def _decimal_sql(col: str) -> str:
    return f"(f[{col}] = '' OR regexp_full_match(f[{col}], '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))"


# Reference SQL (DuckDB): accepted lines of the exported CSV text.
LOADED_LINES_SQL = f"""
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM export_lines
), s AS (
  SELECT file_name, line_no, text, string_split(text, ',') AS f FROM t
  WHERE text <> '' AND text <> 'date,{",".join(EXPORT_VARIABLES)}'
), ok AS (
  SELECT * FROM s
  WHERE len(f) = 9
    AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
    AND {" AND ".join(_decimal_sql(str(i)) for i in range(2, 10))}
)
SELECT file_name, line_no, CAST(strptime(f[1], '%Y-%m-%d %H:%M:%S%z') AS TIMESTAMPTZ) AS date,
       {", ".join(f"CAST(nullif(f[{2 + EXPORT_VARIABLES.index(v)}], '') AS DOUBLE) AS {v}" for v in csv_lines.OUTPUT_ORDER)}
FROM ok
"""


def export_rows(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the latest valid six-hourly block of each export request."""
    exports = requests.filter(F.col("temporal_resolution") == EXPORT_RESOLUTION)
    chosen = decode.latest_valid_block(decode.check_blocks(blocks, exports))
    return decode.explode_blocks(chosen, ["request_id"], EXPORT_VARIABLES).drop("hour_index")


def write_export_csv(rows: DataFrame, target: str) -> None:
    """UTF-8, comma-separated CSV with one header line, one folder per request, no index column."""
    (
        rows.select("request_id", "date", *EXPORT_VARIABLES)
        .write.mode("overwrite")
        .partitionBy("request_id")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampFormat", CSV_DATE_FORMAT)
        .csv(target)
    )


def read_export_csv(spark: SparkSession, target: str) -> DataFrame:
    return (
        spark.read.schema(T.StructType([*EXPORT_FILE_SCHEMA.fields, T.StructField("request_id", T.LongType())]))
        .option("header", True)
        .option("timestampFormat", CSV_DATE_FORMAT)
        .csv(target)
    )


def notebook_export_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Decode six-hourly eight-variable blocks, export them as CSV and return the rows read back."""
    use_utc(spark)
    target = target or f"{new_run_dir(spark, 'export')}/csv"
    write_export_csv(export_rows(tables.positional_blocks(spark, folder), tables.fetch_requests(spark, folder)), target)
    back = read_export_csv(spark, target)
    return back.select(
        "request_id",
        "date",
        "temperature_2m",
        "rain",
        "snowfall",
        "weather_code",
        "soil_temperature_0_to_7cm",
        "relative_humidity_2m",
        "precipitation",
        "sunshine_duration",
    )


def load_csv_lines(spark: SparkSession, lines: DataFrame, target: str, rejects: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Create the target from its schema, then append accepted lines in files of at most ``chunk_rows`` rows."""
    # Parsed once, kept (memory, then disk) for the two writes; lost blocks are recomputed.
    parsed = csv_lines.parse_export_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        create_empty(spark, LOADED_SCHEMA, target)
        append_rows(csv_lines.accepted_lines(parsed), LOADED_SCHEMA, target, max_records_per_file=chunk_rows)
        replace_table(csv_lines.rejected_lines(parsed), rejects)
    finally:
        parsed.unpersist()
    return read_back(spark, target, LOADED_SCHEMA)


def csv_chunked_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Parse the exported CSV lines and load valid rows into their own table in chunks."""
    use_utc(spark)
    wh = warehouse or new_run_dir(spark, "csv_load")
    return load_csv_lines(spark, tables.export_lines(spark, folder), f"{wh}/weather_csv", f"{wh}/line_rejects")
