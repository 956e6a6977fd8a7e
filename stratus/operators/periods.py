"""Summaries by day, month and year that add up to any range of days.

A range is split into the fewest whole years, months and days, so ten years and a bit read some dozens
of rows per location instead of 90,000 hours.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_date
from stratus.sinks.tables import overwrite_partitions, read_back

LEVELS = ("day", "month", "year")
#: Measures with their sum and number of values; temperature has its extremes as well.
SUMMED = ("temperature", "humidity", "rain", "snowfall", "precipitation")
SUMMARIES_SCHEMA = (
    "location_id long, start date, hours long, min_temperature double, max_temperature double, "
    + ", ".join(f"sum_{m} double, n_{m} long" for m in SUMMED)
    + ", level string, year int"
)


def _merged() -> list[Column]:
    """Partial figures of several summaries as those of one."""
    parts = [c for m in SUMMED for c in (f"sum_{m}", f"n_{m}")]
    return [
        F.sum("hours").alias("hours"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        *[F.sum(c).alias(c) for c in parts],
    ]


def period_summaries(staged: DataFrame) -> DataFrame:
    """One row per location and UTC day, month and year with staged hours; months and years add up days."""
    days = staged.groupBy("location_id", F.to_date("date").alias("day")).agg(
        F.count("*").alias("hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        *[c for m in SUMMED for c in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))],
    )
    starts = F.array(*[F.struct(F.lit(x).alias("level"), F.trunc("day", x).alias("start")) for x in LEVELS[1:]])
    starts = F.array_append(starts, F.struct(F.lit("day").alias("level"), F.col("day").alias("start")))
    rows = days.select("*", F.inline(starts)).groupBy("location_id", "level", "start").agg(*_merged())
    return rows.withColumn("year", F.year("start"))


def write_summaries(staged: DataFrame, path: str) -> None:
    """Store the summaries of the years that ``staged`` holds, replacing those of the same years.

    After new loads, pass the staged hours of the years they touch; other years stay as they are.
    """
    # Rebalancing also splits the days of a year when they are many.
    clustered = period_summaries(staged).hint("rebalance", "level", "year")
    ordered = clustered.sortWithinPartitions("level", "year", "start")
    overwrite_partitions(ordered, path, ["level", "year"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, SUMMARIES_SCHEMA)


def split_range(start: date | str, end: date | str) -> list[tuple[str, date, date]]:
    """The fewest whole periods that make up the days from ``start`` to ``end``, both included.

    Returns stretches ``(level, first, last)`` of periods by their first days: at most two each of days
    and months around one of years. Empty when ``end`` is before ``start``.
    """
    day, after = as_date(start), as_date(end) + timedelta(days=1)
    stretches: list[tuple[str, date, date]] = []
    while day < after:
        next_month = date(day.year + day.month // 12, day.month % 12 + 1, 1)
        if (day.month, day.day) == (1, 1) and date(day.year + 1, 1, 1) <= after:
            level, following = "year", date(day.year + 1, 1, 1)
        elif day.day == 1 and next_month <= after:
            level, following = "month", next_month
        else:
            level, following = "day", day + timedelta(days=1)
        if stretches and stretches[-1][0] == level:
            stretches[-1] = (level, stretches[-1][1], day)
        else:
            stretches.append((level, day, day))
        day = following
    return stretches


def rows_of_range(summaries: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """The stored rows that make up a range; each stretch prunes folders and row groups by itself."""
    chosen = summaries.filter(F.lit(False))
    for level, first, last in split_range(start, end):
        in_years = F.col("year").between(first.year, last.year)
        part = summaries.filter((F.col("level") == level) & in_years & F.col("start").between(F.lit(first), F.lit(last)))
        chosen = chosen.unionByName(part)
    return chosen


def average(measure: str) -> Column:
    return F.try_divide(F.col(f"sum_{measure}"), F.col(f"n_{measure}")).alias(f"avg_{measure}")


def summarize_range(summaries: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per location with staged hours in the range: hours, temperature extremes, means and totals.

    Means and totals leave out missing values and are null where all are missing.
    """
    whole = rows_of_range(summaries, start, end).groupBy("location_id").agg(*_merged())
    return whole.select(
        "location_id", "hours", "min_temperature", "max_temperature", average("temperature"), average("humidity"),
        *[F.col(f"sum_{m}").alias(f"total_{m}") for m in ("rain", "snowfall", "precipitation")],
    )


def trend_of_level(summaries: DataFrame, level: str) -> DataFrame:
    """The dashboard trend by ``month`` or ``year``, as stored."""
    rows = summaries.filter(F.col("level") == level)
    period = F.col("start").cast("timestamp").alias("period")
    return rows.select("location_id", period, "min_temperature", "max_temperature", average("rain"), average("snowfall"))
