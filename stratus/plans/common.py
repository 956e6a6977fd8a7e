"""Inputs shared by the report and learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datetime import date

from stratus.functions.columns import as_date
from stratus.operators import answers as answer_ops
from stratus.operators import codes as code_ops
from stratus.operators import staging
from stratus.plans.fact_store import stored_fact
from stratus.schemas import FACT_COLUMNS, STAGING_COLUMNS
from stratus.session import use_utc
from stratus.sources import tables

def landed_answers(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Landed responses as text, or already parsed from the store of answers at ``answers``."""
    return answer_ops.read_answers(spark, answers) if answers else tables.api_responses(spark, folder)


def _months(start: date | str | None, end: date | str | None) -> tuple[str | None, str | None]:
    fmt = "%Y-%m"
    return (as_date(start).strftime(fmt) if start else None, as_date(end).strftime(fmt) if end else None)


def fact_rows(
    spark: SparkSession,
    folder: str,
    start: date | str | None = None,
    end: date | str | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Fact rows for reports, built from the raw table.

    With ``fact``, the path of a stored fact, they are read from there instead,
    without the months outside ``[start, end]``.
    """
    use_utc(spark)
    if fact is not None:
        return stored_fact(spark, fact, *_months(start, end))
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    return code_ops.fact_weather_data(staging.stg_weather_data(tables.observations(spark, folder)), codes).select(*FACT_COLUMNS)


def staged_rows(
    spark: SparkSession,
    folder: str,
    start: date | str | None = None,
    end: date | str | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Staged hourly rows for reports: the raw table staged anew, or the stored fact at ``fact``."""
    use_utc(spark)
    if fact is not None:
        return stored_fact(spark, fact, *_months(start, end)).select(*STAGING_COLUMNS)
    return staging.stg_weather_data(tables.observations(spark, folder))
