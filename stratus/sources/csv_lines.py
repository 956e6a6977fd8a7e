"""Parse the text lines of six-hourly CSV exports into typed rows.

The lines arrive as a table (file name, line number, text), so parsing is a
projection over rows with built-in string functions; no file is read whole
on one machine and no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.schemas import EXPORT_HEADER, EXPORT_VARIABLES

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\z"
FIELD_COUNT = 1 + len(EXPORT_VARIABLES)

OUTPUT_ORDER = [
    "temperature_2m",
    "rain",
    "snowfall",
    "weather_code",
    "soil_temperature_0_to_7cm",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
]


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify each line: skipped (empty or header), accepted with typed values, or rejected.

    Adds ``reason`` (null for accepted rows; ``skip`` for empty and header
    lines; else ``field_count``, ``invalid_date`` or ``invalid_number``), the
    parsed ``date`` and the eight values.
    """
    text = lines.select("file_name", "line_no", _strip_one_cr(F.col("line")).alias("_text"))
    fields = text.select("file_name", "line_no", "_text", F.split("_text", ",", -1).alias("_f"))
    value_ok = [
        (F.get("_f", F.lit(i + 1)) == "") | F.get("_f", F.lit(i + 1)).rlike(NUMBER_PATTERN)
        for i in range(len(EXPORT_VARIABLES))
    ]
    numbers_ok = value_ok[0]
    for ok in value_ok[1:]:
        numbers_ok = numbers_ok & ok
    date_text = F.get("_f", F.lit(0))
    parsed_date = F.try_to_timestamp(date_text, F.lit(DATE_FORMAT))
    reason = (
        F.when((F.col("_text") == "") | (F.col("_text") == EXPORT_HEADER), F.lit("skip"))
        .when(F.size("_f") != FIELD_COUNT, F.lit("field_count"))
        .when(~date_text.rlike(DATE_PATTERN) | parsed_date.isNull(), F.lit("invalid_date"))
        .when(~numbers_ok, F.lit("invalid_number"))
    )
    values = [
        F.when(F.get("_f", F.lit(i + 1)) != "", F.get("_f", F.lit(i + 1)).try_cast("double")).alias(v)
        for i, v in enumerate(EXPORT_VARIABLES)
    ]
    return fields.select("file_name", "line_no", reason.alias("reason"), parsed_date.alias("date"), *values)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", "date", *OUTPUT_ORDER)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
        "file_name", "line_no", "reason"
    )
