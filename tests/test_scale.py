from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import neighbours, quality, staging
from stratus.plans.fact_store import by_hour
from stratus.schemas import MEASURES, RAW_SCHEMA


def raw_rows(spark, rows):
    """Hours of place 1, made up for the test; each row gives the load and the first two measures."""
    rows = [(1, load, "2024-05-01 10:00:00", *values, *[None] * (len(MEASURES) - 2)) for load, *values in rows]
    names = ["location_id", "ingest_seq", "date", *MEASURES]
    schema = T.StructType([T.StructField(n, T.StringType() if n == "date" else RAW_SCHEMA[n].dataType) for n in names])
    return spark.createDataFrame(rows, schema).withColumn("date", F.col("date").cast("timestamp"))


def test_duplicate_report_ships_one_number_for_all_measures(spark):
    nan = float("nan")
    for rows, conflicting in (
        ([(1, 2.0, None), (2, None, 2.0)], True),
        ([(1, nan, None), (2, nan, None)], False),
        ([(1, nan, 1.0), (2, None, 1.0)], True),
        ([(1, 0.0, 1.0), (1, -0.0, 1.0)], False),
    ):
        report = quality.duplicate_report(raw_rows(spark, rows))
        assert report.first().conflicting is conflicting
    assert report._jdf.queryExecution().optimizedPlan().toString().count("min(") == 2


def test_hours_of_a_day_are_counted_in_one_entry(spark):
    rows = raw_rows(spark, [(1, 2.0, 0.0), (2, 3.0, 0.0)])
    later = rows.withColumn("date", F.col("date") + F.expr("INTERVAL 90 MINUTES"))
    days = quality.hours_per_day(rows.union(later))
    assert [r.hours_present for r in days.collect()] == [2]
    # One aggregate before the shuffle and one after it, both by day.
    assert days._jdf.queryExecution().sparkPlan().toString().count("HashAggregate(") == 2


def test_rows_dealt_out_by_hour_are_staged_without_another_shuffle(spark):
    staged = staging.stg_weather_data(by_hour(raw_rows(spark, [(1, 2.0, 0.0), (2, 3.0, 0.0)])))
    assert staged.first().temperature == 3.0
    assert staged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1


def test_neighbours_counted_may_be_fewer(spark):
    # Made-up places in a row; the last one is hot for one hour, and only its nearest place is asked.
    places = spark.createDataFrame([(1, 50.0, 0.1), (2, 50.0, 0.2), (3, 50.0, 0.4)], "location_id long, latitude double, longitude double")
    hours = [(i, h, 40.0 if (i, h) == (3, 5) else 10.0) for i in range(1, 4) for h in range(9)]
    hours = spark.createDataFrame(hours, "location_id long, h int, temperature_2m double")
    hours = hours.select("location_id", F.timestamp_seconds(F.col("h") * 3600).alias("date"), "temperature_2m")
    found = neighbours.neighbour_outliers(hours, places, least_neighbours=1, count=1).collect()
    assert [(r.location_id, r.neighbour_median, r.departure) for r in found] == [(3, 10.0, 30.0)]
