"""Neighbours, breaks, profiles, compaction and agreement, against SQL or exhaustive search."""

import itertools
import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.operators.breaks import best_cuts
from stratus.operators.neighbours import nearest_places
from stratus.plans import models, profiles, surveys
from stratus.schemas import MEASURES
from stratus.sinks.tables import VersionedTable
from tests.brute import load, local_to_utc, triage_one
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_neighbour_outliers(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(surveys.neighbour_outliers(spark, folder), folder, surveys.NEIGHBOUR_OUTLIERS_SQL, rel=1e-6)


def test_nearest_places_across_seams(spark):
    rng = random.Random(4)
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    points += [(300 + i, 89.9 - i / 10, 40.0 * i) for i in range(9)] + [(400 + i, 10.0, x) for i, x in enumerate((179.9, -179.9, 179.5, -179.0))]
    points += [(500, None, 1.0)]

    def km(a, b):
        (_, p, x), (_, q, y) = (tuple(map(math.radians, v)) for v in (a, b))
        return 12742 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2))

    want = {p[0]: [o[0] for d, o in sorted((km(p, o), o) for o in points[:-1] if o is not p) if d <= 1000][:5] for p in points[:-1]}
    got = defaultdict(list)
    for row in nearest_places(spark.createDataFrame(points, "location_id long, latitude double, longitude double")).orderBy("location_id", "km").collect():
        got[row.location_id].append(row.neighbour_id)
    assert got == {p: near for p, near in want.items() if near}


def exhaustive(values, shortest):
    n, best = len(values), (math.inf, 0, None)
    for count in range(n // shortest + 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *cuts, n]
            if count and min(np.diff(edges)) < shortest:
                continue
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + 2 * math.log(n) * values.var() * count
            if cost < best[0] - 1e-9:
                best = cost, count, edges[:-1]
    return best[2]


def test_best_of_all_cuts():
    rng = np.random.default_rng(5)
    for n in [1, 3, 5, 9, 10, 17, 26, 30]:
        for jump in (0, 3, 9):
            values = rng.normal(size=n) + jump * (np.arange(n) > n * 0.4) - jump * (np.arange(n) > n * 0.7)
            assert best_cuts(values, 5) == exhaustive(values, 5)
    assert best_cuts(np.ones(30), 5) == [0]


def test_planted_jump_is_found(spark, odd, sf001):
    rows = surveys.series_breaks(spark, sf001).collect()
    staged = models.stg_weather_data(spark, sf001)
    months = {r[0]: r[1] for r in staged.groupBy("location_id").agg(F.count_distinct(F.trunc("date", "month"))).collect()}
    total = defaultdict(int)
    for r in rows:
        total[r.location_id] += r.months
    assert total == months
    # A made-up change of station: ten degrees more from 2020 on.
    moved = staged.withColumn("temperature", F.col("temperature") + F.when(F.year("date") >= 2020, 10.0).otherwise(0.0))
    found = surveys.breaks.series_breaks(moved.filter("location_id = 1")).collect()
    assert any(str(r.start_month).startswith("2020") and r.change > 6 for r in found)


def test_profiles_from_summaries(spark, sf001, tmp_path):
    path = str(tmp_path / "days")
    profiles.daily_summaries(spark.read.parquet(f"{sf001}/observations.parquet")).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for start, end in [("2015-01-01", "2025-04-06"), ("2020-02-03", "2020-02-03"), ("1999-01-01", "1999-01-02")]:
        rows = profiles.period_profile(spark, "nowhere", start, end, path).collect()
        assert [r.measure for r in sorted(rows, key=lambda r: MEASURES.index(r.measure))] == MEASURES
        for r in rows:
            held = con.execute(f"SELECT {r.measure} FROM '{sf001}/observations.parquet' WHERE CAST(timezone('UTC', date) AS DATE) BETWEEN '{start}' AND '{end}'").fetchnumpy()[r.measure]
            values = np.ma.filled(held.astype(float), np.nan) if len(held) else np.zeros(0)
            known = values[~np.isnan(values)]
            assert (r.rows, r.filled) == (len(values), len(known))
            if not len(known):
                assert (r.distinct_values, r.smallest, r.largest, r.p01, r.p50, r.p99) == (0, None, None, None, None, None)
                continue
            assert (r.smallest, r.largest) == (known.min(), known.max())
            true = len(np.unique(known))
            assert abs(r.distinct_values - true) <= max(1, 0.1 * true)
            for q, x in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
                assert (known < x).mean() <= q + 0.01 and (known <= x).mean() >= q - 0.01


def test_compaction_keeps_every_load_once(spark, odd, tmp_path):
    tidy = surveys.compact_raw_table(spark, odd, str(tmp_path))
    assert_same(tidy, odd, surveys.DISTINCT_LOADS_SQL)
    table = VersionedTable(spark, f"{tmp_path}/observations")
    before = table.current()
    broken = tidy.withColumn("rain", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        table.write(broken)
    assert table.current() == before and table.read().count() == tidy.count()


def test_agreement_of_answers(spark, data_root):
    folder = f"{data_root}/sf0.1"  # the smallest folder in which requests were answered both ways
    plan = {r: (h, z) for r, h, z in load(folder, "SELECT request_id, hourly, timezone FROM '{folder}/fetch_requests.parquet'")}
    blocks, answers = {}, {}
    for _, request, start, end, step, arrays in load(folder, "SELECT block_id, request_id, time_start, time_end, interval_seconds, variables FROM '{folder}/positional_blocks.parquet' ORDER BY block_id"):
        hourly, times = plan[request][0], range(start, end, step)
        if len(arrays) == len(hourly) and all(len(a) == len(times) for a in arrays):
            values = arrays[hourly.index("temperature_2m")]
            blocks[request] = {datetime(1970, 1, 1) + timedelta(seconds=t): None if v is None or math.isnan(v) else v for t, v in zip(times, values, strict=True)}
    for request, payload in load(folder, "SELECT request_id, payload FROM '{folder}/api_responses.parquet' ORDER BY landed_at, response_id"):
        if request in blocks and triage_one(payload, plan[request][0])[1] is None:
            found = json.loads(json.loads(payload)["body"])["hourly"]
            answers[request] = {local_to_utc(t, plan[request][1]): v for t, v in zip(found["time"], found["temperature_2m"], strict=True)}
    want = set()
    for request, a in answers.items():
        b = blocks[request]
        shared = a.keys() & b.keys()
        differ = [t for t in shared if (a[t] is None) != (b[t] is None) or (a[t] is not None and abs(a[t] - b[t]) > 0.01)]
        want.add((request, len(a), len(b), len(shared), len(differ)))
    assert want and {tuple(r) for r in surveys.answer_agreement(spark, folder).collect()} == want
