from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stratus.operators import codes as code_ops
from stratus.operators import marts, staging
from stratus.plans import models
from stratus.schemas import RAW_SCHEMA
from tests.oracle import assert_same, plan_text


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (models.stg_weather_data, models.STAGED_ROWS_SQL),
        (models.dedup_observations, models.LATEST_VALID_ROWS_SQL),
        (models.fact_weather_data, models.FACT_ROWS_SQL),
        (models.dm_monthly_weather, models.MONTHLY_MART_ROWS_SQL),
    ],
)
def test_models_match_reference_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_refresh_models_matches_mart(spark, sf001):
    assert_same(models.refresh_models(spark, sf001), sf001, models.MONTHLY_MART_ROWS_SQL)


def test_code_lookup_load(spark, sf001):
    assert_same(models.code_lookup_load(spark, sf001), sf001, models.CODE_DIMENSION_SQL)


def test_repeated_code_is_refused(spark):
    codes = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "code int, description string")
    with pytest.raises(code_ops.CodeLookupError):
        code_ops.validate_codes(codes)
    with_null = spark.createDataFrame([(None, "a"), (2, "c")], "code int, description string")
    with pytest.raises(code_ops.CodeLookupError):
        code_ops.validate_codes(with_null)


def _ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


# Hand-made rows for one location: the boundary and tie cases of the staging rules.
GOLDEN = [
    (1, 1, _ts("2014-12-31 23:00"), 1.0, 1.0, 0.0, 0.0, 0.0, 80.0, 0.0),
    (1, 2, _ts("2015-01-01 00:00"), -50.0, 0.0, 1.5, 71.0, 0.0, 90.0, 0.0),
    (1, 3, _ts("2015-01-01 01:00"), 2.0, 9.0, 0.0, 65.0, 0.0, 70.0, 0.0),
    (1, 4, _ts("2015-01-01 01:00"), 4.0, 0.5, 0.0, 61.0, 0.0, 80.0, 0.0),
    (1, 5, _ts("2015-01-01 02:00"), 1.0, 0.25, 0.5, 77.0, 0.0, None, 0.0),
    (1, 6, _ts("2015-01-01 02:00"), 50.5, 7.0, 0.0, 99.0, 0.0, 10.0, 0.0),
    (1, 7, _ts("2015-01-31 23:00"), None, 3.0, 0.0, 63.0, 0.0, 60.0, 0.0),
    (1, 8, _ts("2015-02-01 00:00"), 50.0, None, None, None, 0.0, 40.0, 0.0),
    (1, 9, _ts("2015-02-01 01:00"), -50.5, 1.0, 0.0, 3.0, 0.0, 50.0, 0.0),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, RAW_SCHEMA)


def test_golden_staging(spark, golden):
    staged = staging.stg_weather_data(golden)
    got = sorted(r["date"].strftime("%Y-%m-%d %H") for r in staged.collect())
    assert got == ["2015-01-01 00", "2015-01-01 01", "2015-01-01 02", "2015-02-01 00"]
    by_hour = {r["date"].hour + 100 * r["date"].month: r for r in staged.collect()}
    assert by_hour[101]["temperature"] == 4.0  # the later load wins
    assert by_hour[102]["weather_code"] == 77.0  # the invalid newer row does not hide it


def test_golden_fact_and_mart(spark, golden):
    codes = spark.createDataFrame(
        [(0, "Clear sky"), (3, "Overcast"), (61, "Light rain"), (71, "Light snowfall"), (99, "Severe thunderstorm")],
        "code int, description string",
    )
    fact = code_ops.fact_weather_data(staging.stg_weather_data(golden), codes)
    assert fact.count() == 4
    assert fact.filter(F.col("description").isNull()).count() == 2
    mart = {r["date_month"].month: r for r in marts.dm_monthly_weather(fact).collect()}
    jan, feb = mart[1], mart[2]
    assert (jan["total_rain"], jan["totalsnowfall"], jan["max_weather_code"]) == (0.75, 2.0, 77.0)
    assert (jan["avg_temperature"], jan["avg_humidity"]) == (-15.0, 85.0)
    assert feb["total_rain"] is None and feb["totalsnowfall"] is None and feb["max_weather_code"] is None
    assert (feb["avg_temperature"], feb["avg_humidity"]) == (50.0, 40.0)


def test_nan_measures_count_as_null(spark):
    rows = [
        (1, 1, _ts("2016-05-01 00:00"), 10.0, float("nan"), 1.0, float("nan"), 0.0, 50.0, 0.0),
        (1, 1, _ts("2016-05-01 01:00"), float("nan"), 1.0, 1.0, 3.0, 0.0, 50.0, 0.0),
        (1, 1, _ts("2016-05-01 02:00"), 12.0, 2.0, 1.0, 3.0, 0.0, 50.0, 0.0),
    ]
    mart = marts.dm_monthly_weather(staging.stg_weather_data(spark.createDataFrame(rows, RAW_SCHEMA))).first()
    assert mart["total_rain"] == 2.0
    assert mart["max_weather_code"] == 3.0
    assert mart["avg_temperature"] == 11.0


def test_staging_plan_pushes_filters_and_prunes(spark, sf001):
    plan = plan_text(models.dm_monthly_weather(spark, sf001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "IsNotNull(temperature_2m)" in pushed and "GreaterThanOrEqual(date," in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "soil_temperature" not in read_schema and "precipitation" not in read_schema
    assert "WindowGroupLimit" in plan  # top-1 per hour before the shuffle
    assert plan.count("+- Exchange") == 2  # one for the dedup, one for the mart
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_read_a_stored_fact(spark, sf001, tmp_path):
    from stratus.plans import reports

    warehouse = str(tmp_path / "warehouse")
    models.build_models(
        spark, spark.read.parquet(f"{sf001}/observations.parquet"), spark.read.parquet(f"{sf001}/condition_codes.parquet"), warehouse
    )
    fact = f"{warehouse}/fact_weather_data.parquet"
    plan = plan_text(reports.trend_monthly(spark, sf001, fact=fact))
    assert "fact_weather_data.parquet" in plan and "Window" not in plan
    assert_same(reports.trend_monthly(spark, sf001, fact=fact), sf001, reports.MONTHLY_TREND_SQL)
    in_range = reports.filter_date_range(spark, sf001, fact=fact)
    assert "PartitionFilters: [isnotnull(month" in plan_text(in_range)
    assert_same(in_range, sf001, reports.FACT_IN_RANGE_SQL)
    assert_same(reports.temperature_extremes(spark, sf001, fact=fact), sf001, reports.TEMPERATURE_EXTREMES_IN_RANGE_SQL)
