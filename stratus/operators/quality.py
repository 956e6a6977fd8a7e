"""Data-quality reports over the raw table.

Raw rows include repeated loads, so every report here states whether it
counts repeats.  Whole-table profiles are one aggregate pass; per-hour
reports group on ``(location_id, date)``, a key that spreads even a heavily
re-fetched location evenly over the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import hour_bit, nan_to_null
from stratus.operators import staging
from stratus.schemas import MEASURES


def missing_data_check(raw: DataFrame) -> DataFrame:
    """Row count and rows carrying a temperature, rain and snowfall value (NaN counts as missing)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(nan_to_null("temperature_2m")).alias("valid_temperature"),
        F.count(nan_to_null("rain")).alias("valid_rain"),
        F.count(nan_to_null("snowfall")).alias("valid_snowfall"),
    )


def _unpivot_struct(one_row: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Turn one wide row of ``<name>__<field>`` columns into one row per name."""
    entries = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return one_row.select(F.inline(F.array(*entries)))


def min_max_profile(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Smallest and largest value of each measure (NaN ignored), one row per measure."""
    aggs = []
    for m in measures:
        v = nan_to_null(m)
        aggs += [F.min(v).alias(f"{m}__min_value"), F.max(v).alias(f"{m}__max_value")]
    return _unpivot_struct(raw.agg(*aggs), measures, ["min_value", "max_value"], "column")


def table_profile(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, all rows, non-null rows (NaN is a value here)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"{c}__non_null") for c in raw.columns]
    wide = raw.agg(*aggs)
    types = dict(raw.dtypes)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"{c}__non_null").alias("non_null"),
        )
        for c in raw.columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def top_temperatures(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest raw temperatures, repeats kept; nulls and NaN sort last.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        raw.select("temperature_2m")
        .orderBy(nan_to_null("temperature_2m").desc_nulls_last(), F.isnan("temperature_2m").asc())
        .limit(k)
    )


def preview_earliest(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest raw rows by date, location, load."""
    return raw.orderBy(F.col("date").asc(), F.col("location_id").asc(), F.col("ingest_seq").asc()).limit(n)


def preview_latest(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest raw rows: date descending, location ascending, load descending."""
    return raw.orderBy(F.col("date").desc(), F.col("location_id").asc(), F.col("ingest_seq").desc()).limit(n)


def duplicate_report(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Location-hours held by two or more raw rows, and whether those rows disagree.

    Two rows disagree when some measure differs, with null equal to null and
    NaN equal to NaN.  Rows are told apart by a 64-bit hash of their measures
    and of which of them are null, so one number stands for all of them.

    Copies are first collapsed per (location, hour, load) with map-side
    partial aggregation, so even a group of copies holding a large share of
    all rows leaves each task as one row; the per-hour aggregate then runs on
    those few rows.
    """
    nulls = F.array(*(F.isnull(m) for m in measures))
    hashed = raw.select("location_id", "date", "ingest_seq", F.xxhash64(nulls, *measures).alias("_hash"))
    per_load = hashed.groupBy("location_id", "date", "ingest_seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high")
    )
    grouped = per_load.groupBy("location_id", "date").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("loads"),
        (F.min("_low") != F.max("_high")).alias("conflicting"),
    )
    return grouped.filter(F.col("copies") >= 2)


def hours_per_day(raw: DataFrame) -> DataFrame:
    """Distinct UTC hours per location and UTC day (repeats count once).

    The hours of a day are the bits of one number, so a task holds one entry for each day it meets
    and not one for each hour.
    """
    hours = F.bit_count(F.bit_or(hour_bit("date")))
    return raw.groupBy("location_id", F.to_date("date").alias("day")).agg(
        F.coalesce(hours, F.lit(0)).alias("hours_present")
    )


def incomplete_days(raw: DataFrame) -> DataFrame:
    """Days with fewer than 24 distinct hours inside each location's observed span.

    Each observed day brings itself, if incomplete, and the empty days since
    the one observed before it.  So raw is read once, and the output, not the
    whole calendar, bounds the rows created.
    """
    w = Window.partitionBy("location_id").orderBy("day")
    per_day = hours_per_day(raw).withColumn("_prev", F.lag("day").over(w))
    day = lambda d, hours: F.struct(d.alias("day"), hours.alias("hours_present"))
    own = F.when(F.col("hours_present") < 24, F.array(day(F.col("day"), F.col("hours_present"))))
    gap = F.when(F.datediff("day", "_prev") > 1, F.sequence(F.date_add("_prev", 1), F.date_sub("day", 1)))
    empty = F.transform(gap, lambda d: day(d, F.lit(0)))
    none = F.array().cast("array<struct<day:date,hours_present:int>>")
    return per_day.select("location_id", F.inline(F.concat(F.coalesce(own, none), F.coalesce(empty, none))))


def gap_report(raw: DataFrame) -> DataFrame:
    """Per location and day in its span with missing hours: hours present and missing."""
    return incomplete_days(raw).select(
        "location_id", "day", "hours_present", (F.lit(24) - F.col("hours_present")).alias("hours_missing")
    )


def unknown_code_report(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Staged hours whose code is null or absent from the lookup, per code value."""
    known = codes.select(F.col("code").cast("double").alias("_code")).distinct()
    unknown = staged.join(known, staged["weather_code"] == known["_code"], "left_anti")
    return unknown.groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("hours"), F.countDistinct("location_id").alias("locations")
    )


def revision_report(raw: DataFrame) -> DataFrame:
    """Location-hours loaded two or more times whose earliest and latest temperature differ."""
    t = nan_to_null("temperature_2m")
    grouped = raw.groupBy("location_id", "date").agg(
        F.min("ingest_seq").alias("earliest_seq"),
        F.max("ingest_seq").alias("latest_seq"),
        F.min_by(t, "ingest_seq").alias("earliest_temperature"),
        F.max_by(t, "ingest_seq").alias("latest_temperature"),
    )
    return grouped.filter(
        (F.col("earliest_seq") != F.col("latest_seq"))
        & ~F.col("earliest_temperature").eqNullSafe(F.col("latest_temperature"))
    )


def location_coverage(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Per location: first/last raw hour, raw rows, distinct hours and staged hours.

    Staging keeps one row of every hour that has a valid one, so it need not
    run: raw is read once and summed per hour, then per location.
    """
    per_hour = raw.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(staging.is_valid()).alias("_staged")
    )
    stats = per_hour.groupBy("location_id").agg(
        F.min("date").alias("first_hour"),
        F.max("date").alias("last_hour"),
        F.sum("_rows").alias("raw_rows"),
        F.count("date").alias("distinct_hours"),
        F.count_if("_staged").alias("staged_hours"),
    )
    return (
        locations.select("location_id")
        .join(stats, "location_id", "left")
        .select(
            "location_id",
            "first_hour",
            "last_hour",
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce("distinct_hours", F.lit(0)).alias("distinct_hours"),
            F.coalesce("staged_hours", F.lit(0)).alias("staged_hours"),
        )
    )


def model_tests(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """The model data tests, one row each with its failure count; the fact is read once."""
    per_hour = fact.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weather_code").isNotNull() & F.col("code").isNull()).alias("unknown"),
        F.count_if((F.col("temperature") < -50) | (F.col("temperature") > 50)).alias("outside"),
    )
    row_tests = per_hour.agg(
        F.count_if(F.col("n") > 1).alias("unique_location_date"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("n"))), F.lit(0)).alias("not_null_date"),
        F.coalesce(F.sum("unknown"), F.lit(0)).alias("code_relationship"),
        F.coalesce(F.sum("outside"), F.lit(0)).alias("temperature_range"),
    )
    lookup = (
        codes.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.when(F.col("n") > 1, 1)).alias("unique_lookup_code"))
    )
    parts = [
        (row_tests, ["unique_location_date", "not_null_date", "code_relationship", "temperature_range"]),
        (lookup, ["unique_lookup_code"]),
    ]
    result = None
    for frame, names in parts:
        entries = [F.struct(F.lit(n).alias("test"), F.col(n).cast("long").alias("failures")) for n in names]
        rows = frame.select(F.inline(F.array(*entries)))
        result = rows if result is None else result.unionByName(rows)
    return result
