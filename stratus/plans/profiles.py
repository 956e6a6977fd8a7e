"""Profiles of the raw measures over any period, from a summary stored for every day.

Counts and extremes add up exactly. Numbers of distinct values and quantiles come from sketches
that merge, so a profile of ten years reads a few thousand small rows instead of the raw table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_date, nan_to_null
from stratus.plans.requests import BACKFILL_END, BACKFILL_START
from stratus.schemas import MEASURES
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import read_back, replace_table
from stratus.sources import tables

#: Size of the quantile sketches; ranks are then off by less than half a percent.
SKETCH_SIZE = 1000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
SUMMARY_SCHEMA = "day date, measure string, rows long, filled long, smallest double, largest double, seen binary, spread binary"


def daily_summaries(raw: DataFrame) -> DataFrame:
    """One row per UTC day and measure: counts, extremes and two sketches."""
    values = F.array(*(F.struct(F.lit(m).alias("measure"), nan_to_null(m).alias("value")) for m in MEASURES))
    rows = raw.select(F.to_date("date").alias("day"), F.inline(values))
    # Adding zero makes one value of both zeros.
    return rows.groupBy("day", "measure").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("filled"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64(F.col("value") + 0.0))).alias("seen"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("spread"),
    )


def profile(summaries: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """One row per measure over the days from ``start`` to ``end``, both included."""
    chosen = summaries.filter(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    merged = chosen.groupBy("measure").agg(
        F.sum("rows").alias("rows"),
        F.sum("filled").alias("filled"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.hll_union_agg("seen").alias("seen"),
        F.kll_merge_agg_double(F.when(F.col("filled") > 0, F.col("spread"))).alias("spread"),
    )
    measures = summaries.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    some = F.col("filled") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("spread", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    distinct = F.when(some, F.hll_sketch_estimate("seen")).otherwise(0).alias("distinct_values")
    return measures.join(merged, "measure", "left").select("measure", count("rows"), count("filled"), "smallest", "largest", distinct, *quantiles)


def period_profile(spark: SparkSession, folder: str, start: date | str = BACKFILL_START, end: date | str = BACKFILL_END, summaries: str | None = None) -> DataFrame:
    """Profile every raw measure over a period.

    Given the path of stored ``summaries``, the raw table is not read; else they are made first.
    """
    use_utc(spark)
    if summaries is None:
        summaries = new_run_dir(spark, "daily-summaries")
        by_day = daily_summaries(tables.observations(spark, folder)).repartitionByRange("day").sortWithinPartitions("day")
        replace_table(by_day, summaries)
    return profile(read_back(spark, summaries, SUMMARY_SCHEMA), start, end)
