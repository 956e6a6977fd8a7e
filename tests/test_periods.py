"""Ranges from stored summaries against the direct answer over staged hours."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stratus.operators import marts, periods
from stratus.plans import reports
from tests.oracle import assert_same, plan_text


def days_of(level, first, last):
    """Every day of the periods of one level that start from ``first`` to ``last``."""
    day, found = first, []
    same = {"day": lambda d: d, "month": lambda d: (d.year, d.month), "year": lambda d: d.year}[level]
    while same(day) <= same(last):
        found.append(day)
        day += timedelta(days=1)
    return found


def fewest(start, end):
    """Smallest number of days, months and years that tile a range, by trying every first piece."""
    best = {end + timedelta(days=1): 0}
    day = end
    while day >= start:
        ends = [day + timedelta(days=1)]
        if day.day == 1:
            ends.append((day + timedelta(days=31)).replace(day=1))
        if (day.month, day.day) == (1, 1):
            ends.append(date(day.year + 1, 1, 1))
        best[day] = 1 + min(best[e] for e in ends if e in best)
        day -= timedelta(days=1)
    return best[start]


def test_ranges_split_into_fewest_periods():
    rng = random.Random(7)
    base = date(2015, 1, 1)
    ranges = [(base + timedelta(days=a), base + timedelta(days=a + rng.choice([0, 20, 400, 3000]))) for a in rng.choices(range(2000), k=60)]
    ranges += [(date(2016, 1, 1), date(2016, 12, 31)), (date(2015, 12, 1), date(2017, 1, 31)), (date(2020, 2, 1), date(2020, 2, 29))]
    for start, end in ranges:
        stretches = periods.split_range(start, end)
        covered = [d for s in stretches for d in days_of(*s)]
        assert covered == [start + timedelta(days=i) for i in range((end - start).days + 1)]
        starts = {"day": lambda d: True, "month": lambda d: d.day == 1, "year": lambda d: (d.month, d.day) == (1, 1)}
        assert sum(starts[level](d) for level, a, b in stretches for d in days_of(level, a, b)) == fewest(start, end)
        assert len(stretches) <= 5
    assert periods.split_range(date(2020, 1, 2), date(2020, 1, 1)) == []


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_reports_from_summaries(spark, request, folder_fixture, tmp_path):
    folder, path = request.getfixturevalue(folder_fixture), str(tmp_path / "summaries")
    assert_same(reports.date_range_summary(spark, folder), folder, reports.RANGE_SUMMARY_SQL, rel=1e-9)
    staged = reports.staged_rows(spark, folder).cache()
    periods.write_summaries(staged, path)
    for job, sql in (
        (reports.trend_monthly, reports.MONTHLY_TREND_SQL),
        (reports.trend_yearly, reports.YEARLY_TREND_SQL),
        (reports.temperature_extremes, reports.TEMPERATURE_EXTREMES_IN_RANGE_SQL),
        (reports.humidity_scorecard, reports.HUMIDITY_IN_RANGE_SQL),
    ):
        stored = job(spark, "nowhere", summaries=path)
        assert "observations" not in plan_text(stored)
        assert_same(stored, folder, sql, rel=1e-9)
    for start, end in (("2015-11-20", "2024-02-10"), ("2019-12-31", "2020-01-01"), ("1990-01-01", "1990-02-01"), ("2021-01-02", "2021-01-01")):
        got = {r.location_id: r for r in reports.date_range_summary(spark, "nowhere", start, end, path).collect()}
        direct = marts.filter_date_range(staged, start, end).groupBy("location_id").agg(
            F.count("*").alias("hours"), F.min("temperature").alias("low"), F.avg("humidity").alias("humidity"), F.sum("rain").alias("rain")
        )
        want = {r.location_id: r for r in direct.collect()}
        assert got.keys() == want.keys()
        for place, r in want.items():
            g = got[place]
            assert (g.hours, g.min_temperature) == (r.hours, r.low)
            assert g.avg_humidity == pytest.approx(r.humidity) and g.total_rain == pytest.approx(r.rain)
    years = periods.rows_of_range(periods.read_summaries(spark, path), "2016-01-01", "2019-12-31")
    assert years.count() <= 4 * staged.select("location_id").distinct().count()
    staged.unpersist()


def test_only_touched_years_are_replaced(spark, sf001, tmp_path):
    path = str(tmp_path / "summaries")
    staged = reports.staged_rows(spark, sf001)
    periods.write_summaries(staged, path)
    warmer = staged.withColumn("temperature", F.when(F.year("date") == 2020, F.col("temperature") + 1).otherwise(F.col("temperature")))
    periods.write_summaries(warmer.filter(F.year("date") == 2020), path)
    stored, rebuilt = periods.read_summaries(spark, path), periods.period_summaries(warmer)
    keys = ["location_id", "level", "start"]
    both = stored.join(rebuilt.select(*keys, F.col("sum_temperature").alias("want"), F.col("hours").alias("n")), keys, "full")
    assert both.filter("NOT (abs(sum_temperature - want) < 1e-6 AND hours = n) IS TRUE").isEmpty()
    empty = str(tmp_path / "empty")
    periods.write_summaries(staged.limit(0), empty)
    assert periods.summarize_range(periods.read_summaries(spark, empty), "2020-01-01", "2020-12-31").isEmpty()
