"""Comparison of places with those around them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import new_run_dir
from stratus.sinks.tables import read_back, replace_table

EARTH_RADIUS_KM = 6371.0


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in km between two columns with latitude and longitude."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(side: float) -> list[Column]:
    """The cube of a grid through the earth in which a place lies; it has no seams or poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_KM / side).alias(name) for axis, name in zip(axes, "xyz", strict=True)]


def nearest_places(places: DataFrame, count: int = 5, within_km: float = 1000.0, first_km: float = 250.0) -> DataFrame:
    """The ``count`` nearest other places of each one: ``location_id``, ``neighbour_id``, ``km``.

    Only places in the same or a touching cell of a grid meet. Cells start small, and the places that
    find too few others near by look again in cells twice as wide, up to ``within_km``. Of equally
    near places the lowest id counts. Places without coordinates take no part.
    """
    places = places.select("location_id", "latitude", "longitude").dropna()
    rounds = max(0, math.ceil(math.log2(within_km / first_km)))
    steps = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    open_places, found = places, []
    for side in [within_km / 2**k for k in range(rounds, -1, -1)]:
        cells = open_places.select("location_id", F.struct("latitude", "longitude").alias("here"), *_cell(side))
        for axis in "xyz":
            cells = cells.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        others = places.select(F.col("location_id").alias("neighbour_id"), F.struct("latitude", "longitude").alias("there"), *_cell(side))
        pairs = cells.join(others, ["x", "y", "z"]).filter("location_id <> neighbour_id").withColumn("km", _distance("here", "there"))
        order = Window.partitionBy("location_id").orderBy("km", "neighbour_id")
        near = pairs.filter(F.col("km") <= side).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        path = new_run_dir(places.sparkSession, "near-places")
        replace_table(near.select("location_id", "neighbour_id", "km", "rank"), path)
        near = read_back(places.sparkSession, path, "location_id long, neighbour_id long, km double, rank int")
        full = near.filter(F.col("rank") == count).select("location_id")
        found.append(near if side == within_km else near.join(full, "location_id", "left_semi"))
        open_places = open_places.join(full, "location_id", "left_anti")
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    return nearest.drop("rank")


def middle(values: str) -> Column:
    """Median of a sorted array without nulls; the mean of the middle two if their number is even."""
    n = F.size(values)
    at = lambda i: F.get(values, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def neighbour_outliers(hours: DataFrame, places: DataFrame, limit: float = 15.0, least_neighbours: int = 3, count: int = 5) -> DataFrame:
    """Hours whose temperature departs from that of the places around by more than ``limit`` degrees.

    ``hours`` has one row per ``location_id`` and ``date``. A place is held against the median of its
    neighbours, less how much it usually differs from them, so neither mountains nor weather
    fronts stand out.
    """
    spark = hours.sparkSession
    path = new_run_dir(spark, "hourly-temperatures")
    replace_table(hours.select("location_id", "date", "temperature_2m"), path)
    hours = read_back(spark, path, "location_id long, date timestamp, temperature_2m double")
    nearest = nearest_places(places.join(hours.select("location_id").distinct(), "location_id", "left_semi"), count)
    order = Window.partitionBy("location_id").orderBy("km", "neighbour_id")
    seen = nearest.select("location_id", "neighbour_id", F.row_number().over(order).alias("rank"))
    own = nearest.select("location_id", F.col("location_id").alias("neighbour_id"), F.lit(0).alias("rank")).distinct()
    path = new_run_dir(spark, "seen-places")
    replace_table(seen.unionByName(own), path)
    seen = read_back(spark, path, "location_id long, neighbour_id long, rank int")
    # All places of an hour lie together before each is handed to those around, so no copy is shuffled.
    around = hours.withColumnRenamed("location_id", "neighbour_id").repartition("date").join(seen, "neighbour_id")
    ranked = [F.max(F.when(F.col("rank") == k, F.col("temperature_2m"))).alias(f"_{k}") for k in range(count + 1)]
    around = around.groupBy("location_id", "date").agg(*ranked).filter("_0 is not null")
    values = F.sort_array(F.array_compact(F.array(*(f"_{k}" for k in range(1, count + 1)))))
    around = around.select("location_id", "date", F.col("_0").alias("temperature_2m"), values.alias("around"))
    around = around.filter(F.size("around") >= least_neighbours).withColumn("neighbour_median", middle("around")).drop("around")
    path = new_run_dir(spark, "compared-hours")
    replace_table(around, path)
    compared = read_back(spark, path, "location_id long, date timestamp, temperature_2m double, neighbour_median double")
    difference = F.col("temperature_2m") - F.col("neighbour_median")
    usual = compared.groupBy("location_id").agg(F.median(difference).alias("usual"))
    departure = F.round(difference - F.col("usual"), 3)
    found = compared.join(usual, "location_id").withColumn("departure", departure).filter(F.abs("departure") > limit)
    return found.select("location_id", "date", "temperature_2m", "neighbour_median", "departure")
