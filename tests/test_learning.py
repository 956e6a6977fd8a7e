import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators import learn
from stratus.plans import learning


def test_forecast_beats_persistence(spark, sf001):
    staged = learning._staged(spark, sf001)
    got = learning.temperature_forecast(spark, sf001).cache()
    daily = learn.daily_means(staged)
    w = Window.partitionBy("location_id").orderBy("day")
    persistence = daily.select(
        "location_id",
        "day",
        F.when(F.date_diff("day", F.lag("day").over(w)) == 1, F.lag("actual").over(w)).alias("yesterday"),
    )
    joined = got.join(persistence, ["location_id", "day"])
    assert joined.count() == got.count() > 0
    assert joined.filter(F.col("yesterday").isNull()).count() == 0
    first = got.agg(F.min("day")).first()[0]
    assert 0.7 < daily.filter(F.col("day") < F.lit(first)).count() / daily.count() < 0.9
    errors = joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("yesterday") - F.col("actual"))).alias("persistence"),
    ).first()
    assert errors["model"] <= errors["persistence"]


def test_classifier_beats_majority_class(spark, sf001):
    held_out = learning.weather_code_classifier(spark, sf001).cache()
    n = held_out.count()
    assert n > 0
    accuracy = held_out.filter(F.col("predicted_code") == F.col("weather_code")).count() / n
    majority = held_out.groupBy("weather_code").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority


def test_nowcast_beats_base_rate(spark, sf001):
    held_out = learning.rain_nowcast(spark, sf001).cache()
    rows = held_out.select("rain_probability", "rained_next_hour").collect()
    assert rows
    base = sum(r.rained_next_hour for r in rows) / len(rows)

    def logloss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(logloss(r.rain_probability, r.rained_next_hour) for r in rows) / len(rows)
    baseline = sum(logloss(base, r.rained_next_hour) for r in rows) / len(rows)
    assert model < baseline


def test_models_are_judged_on_later_hours_than_they_learn_from(spark):
    hours = spark.range(100).select(F.timestamp_seconds(F.col("id") * 3600).alias("date"))
    earlier, later = (part.agg(F.count("*"), F.min("date"), F.max("date")).first() for part in learn.earlier_and_later(hours))
    assert (later[1] - earlier[2]).total_seconds() == 2 * 3600
    assert earlier[0] + later[0] == 99 and 20 <= later[0] <= 21


def test_kept_rows_are_dealt_out_by_number_however_small_they_are_on_disk(spark, monkeypatch):
    monkeypatch.setattr(learn, "FILE_ROWS", 100, raising=False)
    rows = learn.kept(spark.range(1600, numPartitions=1).select(F.lit(0.0).alias("x")), "same-values")
    tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 1600 and max(tasks) <= 400


def test_clusters_cover_every_observed_location_and_are_stable(spark, sf001):
    first = {r.location_id: r.cluster for r in learning.location_climate_clusters(spark, sf001).collect()}
    again = {r.location_id: r.cluster for r in learning.location_climate_clusters(spark, sf001).collect()}
    observed = {r.location_id for r in learning._staged(spark, sf001).select("location_id").distinct().collect()}
    assert set(first) == observed and first == again
