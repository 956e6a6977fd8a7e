"""Condition-code dimension and the fact model's lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import FACT_COLUMNS, STAGING_COLUMNS


class CodeLookupError(ValueError):
    """The condition-code lookup has a null or repeated code."""


def code_problems(codes: DataFrame) -> dict[str, int]:
    """Null codes and codes appearing more than once, counted in one pass."""
    stats = (
        codes.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("null_codes"),
            F.sum(F.when(F.col("code").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("repeated_codes"),
        )
        .first()
    )
    return {"null_codes": int(stats["null_codes"] or 0), "repeated_codes": int(stats["repeated_codes"] or 0)}


def validate_codes(codes: DataFrame) -> DataFrame:
    """Return the lookup unchanged, or raise if a code is null or repeated.

    A repeated code would multiply fact rows in the lookup join, so the
    models refuse to build on such a lookup.
    """
    problems = code_problems(codes)
    if problems["null_codes"] or problems["repeated_codes"]:
        raise CodeLookupError(f"invalid condition-code lookup: {problems}")
    return codes


def dim_weather_codes(codes: DataFrame) -> DataFrame:
    """The code dimension: the lookup's code and description, unchanged."""
    return codes.select(F.col("code").cast("int").alias("code"), F.col("description"))


def join_codes(staging: DataFrame, dim: DataFrame, keys: tuple[str, ...] = ("location_id",)) -> DataFrame:
    """Left join on ``weather_code = code`` by numeric value.

    ``weather_code`` stays a double: a non-integral code such as 61.5 matches
    nothing instead of being truncated onto 61.
    """
    d = dim.select(F.col("code").alias("_code"), F.col("description").alias("_description"))
    joined = staging.join(d, staging["weather_code"] == d["_code"].cast("double"), "left")
    base = [c for c in STAGING_COLUMNS if c != "location_id"]
    return joined.select(
        *keys,
        *base,
        F.col("_code").alias("code"),
        F.col("_description").alias("description"),
    )


def fact_weather_data(staging: DataFrame, codes: DataFrame) -> DataFrame:
    """Fact model: staged rows with the condition description (left join)."""
    return join_codes(staging, dim_weather_codes(codes)).select(*FACT_COLUMNS)
