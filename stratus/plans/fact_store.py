"""The stored fact and mart: partitioned by UTC month, merged month by month.

Partitioning by month lets a merge rewrite only the months new loads touch
and lets date-range readers skip whole months.  Rows are rebalanced by month
before each write so a task writes few folders, and adaptive execution
splits a large month into advisory-size chunks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import codes as code_ops
from stratus.operators import marts, staging
from stratus.schemas import FACT_COLUMNS, FACT_SCHEMA, MART_COLUMNS, MART_SCHEMA
from stratus.sinks.tables import (
    overwrite_partitions,
    rebalanced_for_partitioned_write,
    read_back,
    remove_own_folder,
    replace_table,
)

FACT_PARTITION = "month"
#: The stored tables as read back; declared, since a table without rows holds no file to infer from.
STORED_FACT = T.StructType([*FACT_SCHEMA.fields, T.StructField(FACT_PARTITION, T.StringType())])
STORED_MART = T.StructType([*MART_SCHEMA.fields, T.StructField(FACT_PARTITION, T.StringType())])


def month_key(ts: str = "date") -> Column:
    """The UTC month of an instant as ``yyyy-MM`` (sorts like the months themselves)."""
    return F.date_format(ts, "yyyy-MM").alias(FACT_PARTITION)


def clustered(df: DataFrame) -> DataFrame:
    """Group rows by month (large months split adaptively), ordered by location and hour in each task.

    The writer needs rows ordered by month anyway; ordering by location and
    hour inside a month tightens each file's row-group statistics.
    """
    return rebalanced_for_partitioned_write(df, FACT_PARTITION).sortWithinPartitions(FACT_PARTITION, "location_id", "date")


def by_hour(rows: DataFrame) -> DataFrame:
    """Deal rows out in ranges of hours.

    The rows of one place and hour meet and each task holds few months, so neither picking the latest
    row nor writing by month needs another shuffle.
    """
    return rows.repartitionByRange("date", "location_id")


def ordered(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(FACT_PARTITION, "location_id", "date")


def write_fact(fact: DataFrame, path: str, dealt: bool = False) -> None:
    """Store the fact partitioned by UTC month; rows already ``dealt`` out by hour stay in their tasks."""
    rows = fact.select(*FACT_COLUMNS, month_key())
    replace_table(ordered(rows) if dealt else clustered(rows), path, [FACT_PARTITION])


def mart_of(fact: DataFrame) -> DataFrame:
    """Monthly mart rows of a fact, keyed by the month partition (one row per location-month)."""
    mart = marts.dm_monthly_weather(fact).select(*MART_COLUMNS, month_key("date_month"))
    return rebalanced_for_partitioned_write(mart, FACT_PARTITION).sortWithinPartitions(FACT_PARTITION, "location_id")


def write_mart(spark: SparkSession, fact: DataFrame, path: str) -> None:
    replace_table(mart_of(fact), path, [FACT_PARTITION])


def merge_into_fact(spark: SparkSession, fact_path: str, mart_path: str, new_raw: DataFrame, codes: DataFrame, work: str) -> None:
    """Merge raw rows newer than everything in the fact into it, by (location_id, date).

    New rows carry higher load stamps than any row behind the fact, so a
    new valid row replaces the stored one for its hour.  Only the months that
    new rows touch are read, rewritten once and re-aggregated into the mart.
    Merging the same rows twice leaves both tables unchanged.
    """
    new_fact = code_ops.fact_weather_data(staging.stg_weather_data(new_raw), codes).select(*FACT_COLUMNS, month_key())
    new_side = f"{work}/new-{uuid.uuid4().hex[:8]}"
    replace_table(new_fact, new_side)
    new_fact = read_back(spark, new_side, STORED_FACT)
    touched = F.col(FACT_PARTITION).isin([row[0] for row in new_fact.select(FACT_PARTITION).distinct().collect()])
    stored = read_back(spark, fact_path, STORED_FACT).filter(touched)
    both = stored.withColumn("_new", F.lit(False)).unionByName(new_fact.withColumn("_new", F.lit(True)))
    merged = staging.dedup_latest(by_hour(both), order_col="_new").drop("_new")
    # The months can be read while they are rewritten: new files replace them only after every task is done.
    overwrite_partitions(ordered(merged), fact_path, [FACT_PARTITION])
    overwrite_partitions(mart_of(read_back(spark, fact_path, STORED_FACT).filter(touched)), mart_path, [FACT_PARTITION])
    remove_own_folder(spark, new_side)


def stored_fact(spark: SparkSession, path: str, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Read a stored fact, keeping only months in ``[first_month, last_month]`` (partition pruning)."""
    df = read_back(spark, path, STORED_FACT)
    if first_month is not None:
        df = df.filter(F.col(FACT_PARTITION) >= F.lit(first_month))
    if last_month is not None:
        df = df.filter(F.col(FACT_PARTITION) <= F.lit(last_month))
    return df.select(*FACT_COLUMNS)


def stored_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored monthly mart."""
    return read_back(spark, path, STORED_MART).select(*MART_COLUMNS)
