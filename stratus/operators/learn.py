"""Learning jobs on the staged series, built on Spark MLlib.

Features come from windows partitioned by location over daily or hourly
staged rows (bounded per location by the length of the series); models are
fitted by MLlib's distributed optimisers and judged on later hours or days
than those they learned from.  Rows that a fit passes over several times are
written to the session's shared folder first, so they are staged once and
outlive any executor.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import as_date
from stratus.session import new_run_dir, shared_dir
from stratus.sinks.tables import read_back, replace_table

#: Rows in a file of a kept table.
FILE_ROWS = 250_000


def daily_means(staged: DataFrame) -> DataFrame:
    return staged.groupBy("location_id", F.to_date("date").alias("day")).agg(F.avg("temperature").alias("actual"))


def forecast_features(daily: DataFrame) -> DataFrame:
    """Per location-day: values known by the end of the previous day only.

    ``prev1`` is the previous day's mean (the persistence forecast), ``prev2``
    the day before, ``week`` the mean of the seven days before, and the day of
    year enters as a sine/cosine pair.
    """
    day_no = F.unix_date("day")
    w = Window.partitionBy("location_id").orderBy(day_no)
    by_day = Window.partitionBy("location_id").orderBy(day_no)
    prev_row = F.lag("actual").over(w)
    prev_day = F.lag(day_no).over(w)
    prev2_row = F.lag("actual", 2).over(w)
    prev2_day = F.lag(day_no, 2).over(w)
    doy = F.dayofyear("day") * F.lit(2 * 3.141592653589793 / 365.25)
    featured = daily.select(
        "location_id",
        "day",
        "actual",
        F.when(prev_day == day_no - 1, prev_row).alias("prev1"),
        F.when(prev2_day == day_no - 2, prev2_row).alias("prev2"),
        F.avg("actual").over(by_day.rangeBetween(-7, -1)).alias("week"),
        F.sin(doy).alias("doy_sin"),
        F.cos(doy).alias("doy_cos"),
    )
    return featured.filter(F.col("prev1").isNotNull()).withColumn("prev2", F.coalesce("prev2", "prev1")).withColumn(
        "week", F.coalesce("week", "prev1")
    )


def temperature_forecast(staged: DataFrame, cutoff: date | str | None = None) -> DataFrame:
    """Next-day mean temperature per location, trained on days before ``cutoff``.

    By default the last fifth of all daily means is forecast.

    A linear model on yesterday's mean, the day before, last week's mean,
    the season and the location's pre-cutoff mean.  Returns one row per
    evaluation day (on or after ``cutoff``) whose previous day has a mean.
    """
    daily = kept(daily_means(staged), "daily-means")
    c = as_date(cutoff) if cutoff else share_point(daily, F.unix_date("day"))
    if c is None:
        return daily.select("location_id", "day", F.col("actual").alias("predicted"), "actual")
    c = F.date_from_unix_date(F.lit(c)) if isinstance(c, int) else F.lit(c)
    feats = forecast_features(daily)
    train = feats.filter(F.col("day") < c)
    level = train.groupBy("location_id").agg(F.avg("actual").alias("level"))
    feats = feats.join(level, "location_id", "left").withColumn("level", F.coalesce("level", "week"))
    train = feats.filter(F.col("day") < c)
    test = feats.filter(F.col("day") >= c)
    assembler = VectorAssembler(inputCols=["prev1", "prev2", "week", "doy_sin", "doy_cos", "level"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(labelCol="actual", regParam=0.0)]).fit(train)
    return model.transform(test).select("location_id", "day", F.col("prediction").alias("predicted"), "actual")


def code_training_rows(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Staged hours with a known condition code and every measured feature present."""
    known = codes.select(F.col("code").cast("double").alias("weather_code")).distinct()
    rows = staged.join(known, "weather_code", "left_semi")
    feats = ["temperature", "rain", "snowfall", "humidity", "precipitation"]
    return rows.dropna(subset=feats).select("location_id", "date", "weather_code", *feats)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """Write rows that several passes need to the shared folder and read them back.

    Files are small by rows too: a model caches what a task scans at full width, however well it
    compresses on disk, and a task scans a few files at most.
    """
    path = new_run_dir(rows.sparkSession, name)
    replace_table(rows, path, max_records_per_file=FILE_ROWS)
    return read_back(rows.sparkSession, path, rows.schema)


def share_point(rows: DataFrame, value: Column, share: float = 0.8) -> int | None:
    """The value below which about ``share`` of all rows lie (null without rows)."""
    return rows.agg(F.percentile_approx(value, share, 10_000)).first()[0]


def earlier_and_later(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hourly rows by time: about four fifths to learn from, the latest fifth to judge by.

    The hour before the split is in neither part, as what follows it belongs to the later one.
    """
    second = F.unix_seconds("date")
    split = F.lit(share_point(rows, second))
    return rows.filter(second < split - 3600), rows.filter(second >= split)


def weather_code_classifier(staged: DataFrame, codes: DataFrame, trees: int = 20, depth: int = 7) -> DataFrame:
    """Random-forest classifier of the condition code; returns predictions for the latest fifth of hours.

    Codes are indexed to dense class numbers first, so the forest keeps
    statistics for the codes that occur rather than for every integer up to
    the largest code.  Columns: location_id, date, weather_code (actual),
    predicted_code, confidence (probability of the predicted class).
    """
    rows = code_training_rows(staged, codes).withColumn("code_label", F.col("weather_code").cast("int").cast("string"))
    train, test = earlier_and_later(kept(rows, "coded-hours"))
    feats = ["temperature", "rain", "snowfall", "humidity", "precipitation"]
    indexer = StringIndexer(inputCol="code_label", outputCol="label", handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=7)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    model = Pipeline(stages=[indexer, VectorAssembler(inputCols=feats, outputCol="features"), forest, to_code]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "location_id",
        "date",
        "weather_code",
        F.col("predicted_label").cast("double").alias("predicted_code"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def nowcast_rows(staged: DataFrame) -> DataFrame:
    """Per staged hour: recent measures and whether it rains in the following hour."""
    hour_no = F.floor(F.unix_seconds("date") / 3600)
    w = Window.partitionBy("location_id").orderBy(hour_no)
    nxt_hour, nxt_rain = F.lead(hour_no).over(w), F.lead("rain").over(w)
    prev_hour, prev_rain, prev_hum = F.lag(hour_no).over(w), F.lag("rain").over(w), F.lag("humidity").over(w)
    rows = staged.select(
        "location_id",
        "date",
        F.coalesce("rain", F.lit(0.0)).alias("rain_now"),
        F.coalesce("precipitation", F.lit(0.0)).alias("precip_now"),
        F.coalesce("humidity", F.lit(0.0)).alias("humidity_now"),
        F.col("temperature").alias("temperature_now"),
        F.when(prev_hour == hour_no - 1, F.coalesce(prev_rain, F.lit(0.0))).otherwise(0.0).alias("rain_prev"),
        F.when(prev_hour == hour_no - 1, F.col("humidity") - prev_hum).otherwise(0.0).alias("humidity_change"),
        F.coalesce(F.col("weather_code").isin(51.0, 53.0, 55.0, 61.0, 63.0, 65.0, 80.0, 81.0, 82.0), F.lit(False))
        .cast("double")
        .alias("wet_code"),
        F.when(nxt_hour == hour_no + 1, (nxt_rain > 0).cast("double")).alias("label"),
    )
    return rows.filter(F.col("label").isNotNull()).fillna(0.0, subset=["humidity_change"])


def rain_nowcast(staged: DataFrame) -> DataFrame:
    """Logistic model of rain in the next hour; the latest fifth of hours with their probability.

    Columns: location_id, date, rain_probability, rained_next_hour.
    """
    train, test = earlier_and_later(kept(nowcast_rows(staged), "nowcast-hours"))
    feats = ["rain_now", "precip_now", "humidity_now", "temperature_now", "rain_prev", "humidity_change", "wet_code"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=25),
        ]
    ).fit(train)
    return model.transform(test).select(
        "location_id",
        "date",
        vector_to_array("probability")[1].alias("rain_probability"),
        F.col("label").cast("int").alias("rained_next_hour"),
    )


def climate_profiles(staged: DataFrame) -> DataFrame:
    """Per location: mean temperature and mean daily precipitation of each calendar month.

    Months a location never observed take its overall mean, so every
    profile has all 24 values.
    """
    monthly = staged.groupBy("location_id", F.month("date").alias("m")).agg(
        F.avg("temperature").alias("t"), (F.avg(F.coalesce("precipitation", F.lit(0.0))) * 24).alias("p")
    )
    months = list(range(1, 13))
    wide = monthly.groupBy("location_id").pivot("m", months).agg(F.first("t").alias("t"), F.first("p").alias("p"))
    overall = staged.groupBy("location_id").agg(
        F.avg("temperature").alias("_t"), (F.avg(F.coalesce("precipitation", F.lit(0.0))) * 24).alias("_p")
    )
    wide = wide.join(overall, "location_id")
    cols = [F.coalesce(F.col(f"{m}_t"), F.col("_t")).alias(f"t{m:02d}") for m in months]
    cols += [F.coalesce(F.col(f"{m}_p"), F.col("_p")).alias(f"p{m:02d}") for m in months]
    return wide.select("location_id", *cols)


def location_climate_clusters(staged: DataFrame, locations: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """k-means climate types over standardised monthly profiles, iterated to convergence.

    Fewer locations than ``k`` give fewer clusters.  Columns:
    location_id, name, cluster, annual_mean_temperature, annual_precipitation.
    """
    # One small row per location, kept on shared storage for the scaler and k-means passes.
    shared_dir(staged.sparkSession)
    profiles = climate_profiles(staged).checkpoint()
    feats = [f"t{m:02d}" for m in range(1, 13)] + [f"p{m:02d}" for m in range(1, 13)]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="cluster"),
        ]
    )
    clustered = pipeline.fit(profiles).transform(profiles)
    annual_t = sum(F.col(f"t{m:02d}") for m in range(1, 13)) / 12
    annual_p = sum(F.col(f"p{m:02d}") * F.lit(30.44) for m in range(1, 13))
    return clustered.join(locations.select("location_id", "name"), "location_id", "left").select(
        "location_id",
        "name",
        F.col("cluster").cast("int").alias("cluster"),
        annual_t.alias("annual_mean_temperature"),
        annual_p.alias("annual_precipitation"),
    )
