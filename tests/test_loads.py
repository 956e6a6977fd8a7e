import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from stratus.operators import codes as code_ops
from stratus.plans import ingest, loads, models
from stratus.plans.sqltext import FACT_SQL
from stratus.schemas import RAW_COLUMNS
from stratus.sinks.tables import SchemaMismatchError, append_rows, replace_loads
from stratus.sources import tables
from tests import brute
from tests.oracle import TABLES, _norm, _same, _sort_key, assert_same


def _compare(rows_a, rows_b):
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_backfill_positional_and_resume(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert assert_same(loads.backfill_positional(spark, folder), folder, ingest.POSITIONAL_BACKFILL_SQL) > 0
    assert_same(loads.backfill_resume(spark, folder), folder, ingest.POSITIONAL_BACKFILL_SQL)


def test_resume_skips_recorded_requests(spark, odd, tmp_path):
    target = str(tmp_path / "backfill")
    blocks, requests = tables.positional_blocks(spark, odd), tables.fetch_requests(spark, odd)
    with pytest.raises(loads.BackfillInterrupted):
        loads.resume_positional_backfill(spark, blocks, requests, target, chunk_requests=60, max_chunks=1)
    first = spark.read.parquet(f"{target}/_ledger").count()
    full = loads.resume_positional_backfill(spark, blocks, requests, target, chunk_requests=60)
    ledger = spark.read.parquet(f"{target}/_ledger")
    assert ledger.count() == ledger.select("request_id").distinct().count() > first
    # a third run finds nothing pending and changes nothing
    again = loads.resume_positional_backfill(spark, blocks, requests, target, chunk_requests=60)
    _compare(full.collect(), again.collect())


def test_backfills_land_rows_and_rejects_in_one_write(spark, odd, tmp_path):
    requests = tables.fetch_requests(spark, odd)
    # Blocks broken for this test: every third one lacks its last variable.
    shorter = F.when(F.col("block_id") % 3 == 0, F.expr("slice(variables, 1, size(variables) - 1)")).otherwise(F.col("variables"))
    blocks = tables.positional_blocks(spark, odd).withColumn("variables", shorter)
    hourly = blocks.join(requests.filter("temporal_resolution IS NULL").select("request_id"), "request_id")
    raw = replace_loads(loads.positional_backfill_rows(blocks, requests, rejects=True), f"{tmp_path}/blocks")
    _compare(raw.select("block_id", "date").collect(), loads.positional_backfill_rows(blocks, requests).select("block_id", "date").collect())
    rejected = spark.read.parquet(f"{tmp_path}/blocks/landed=rejects").select("block_id", "reason").collect()
    broken = [r.block_id for r in hourly.filter("block_id % 3 = 0").collect()]
    assert broken and sorted(map(tuple, rejected)) == sorted((b, "variable_count") for b in broken)

    loads.backfill_json(spark, odd, str(tmp_path / "json"))
    rejected = spark.read.schema("response_id long, reason string").parquet(f"{tmp_path}/json/loads").filter("reason IS NOT NULL")
    backfills = requests.filter("temporal_resolution IS NULL AND run_date IS NULL").select("request_id")
    expected = ingest.triage_responses(spark, odd).filter("reason IS NOT NULL").join(backfills, "request_id")
    assert sorted(map(tuple, rejected.collect())) == sorted((r.response_id, r.reason) for r in expected.collect())


def test_backfill_json_matches_python_decoder(spark, odd):
    got = loads.backfill_json(spark, odd)
    con = duckdb.connect()
    meta = {
        r[0]: r[1:]
        for r in con.execute(
            f"SELECT r.response_id, r.request_id, q.location_id, r.landed_at FROM '{odd}/api_responses.parquet' r "
            f"JOIN '{odd}/fetch_requests.parquet' q USING (request_id) "
            "WHERE q.run_date IS NULL AND q.temporal_resolution IS NULL"
        ).fetchall()
    }
    decoded = [r for r in brute.json_hourly_rows(odd) if r[0] in meta]
    latest = {}
    for rid, (req, loc, landed) in meta.items():
        if any(r[0] == rid for r in decoded):
            if req not in latest or (landed, rid) > latest[req][:2]:
                latest[req] = (landed, rid, loc)
    keep = {v[1]: (req, v[2]) for req, v in latest.items()}
    want = [(keep[r[0]][0], keep[r[0]][1], *r[1:]) for r in decoded if r[0] in keep]
    assert want
    _compare(got.collect(), want)


def test_daily_ingest_appends_checked_rows(spark, odd, tmp_path):
    wh = str(tmp_path / "wh")
    got = loads.daily_ingest(spark, odd, warehouse=wh)
    con = duckdb.connect()
    run = con.execute(f"SELECT max(run_date) FROM '{odd}/fetch_requests.parquet'").fetchone()[0]
    ids = {
        r[0]
        for r in con.execute(
            f"SELECT r.response_id FROM '{odd}/api_responses.parquet' r JOIN '{odd}/fetch_requests.parquet' q "
            f"USING (request_id) WHERE q.run_date = DATE '{run}'"
        ).fetchall()
    }
    want = [r for r in brute.json_hourly_rows(odd) if r[0] in ids]
    rows = got.collect()
    _compare(rows, [(r[0], loc, *r[1:]) for r in want for loc in [next(x.location_id for x in rows if x.response_id == r[0])]])
    raw = spark.read.parquet(f"{wh}/loads/landed=observations")
    assert set(RAW_COLUMNS) <= set(raw.columns) and raw.count() == len(want)
    rejected = spark.read.schema(loads.DAILY_LOADS).parquet(f"{wh}/loads").filter("landed = 'rejects'").collect()
    assert {r.response_id for r in rejected} == ids - {r[0] for r in want} and all(r.reason for r in rejected)
    # a frame with an extra column is refused instead of being silently trimmed
    with pytest.raises(SchemaMismatchError):
        append_rows(loads.loaded_rows(spark, f"{wh}/loads").withColumn("extra", F.lit(1)), loads.DAILY_LOADS, f"{wh}/loads")


def test_daily_update_matches_mart_over_appended_rows(spark, odd, tmp_path):
    got = loads.daily_update(spark, odd, warehouse=str(tmp_path / "wh"))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW src_{t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    run = con.execute("SELECT max(run_date) FROM src_fetch_requests").fetchone()[0]
    floor = con.execute("SELECT max(ingest_seq) FROM src_observations").fetchone()[0]
    info = dict(
        (r[0], r[1:])
        for r in con.execute(
            "SELECT r.response_id, q.location_id, r.landed_at FROM src_api_responses r JOIN src_fetch_requests q "
            f"USING (request_id) WHERE q.run_date = DATE '{run}'"
        ).fetchall()
    )
    decoded = [r for r in brute.json_hourly_rows(odd) if r[0] in info]
    order = sorted({r[0] for r in decoded}, key=lambda rid: (info[rid][1], rid))
    seq = {rid: floor + 1 + i for i, rid in enumerate(order)}
    con.execute(
        "CREATE TABLE day (location_id BIGINT, ingest_seq BIGINT, date TIMESTAMPTZ, temperature_2m DOUBLE, rain DOUBLE, "
        "snowfall DOUBLE, weather_code DOUBLE, soil_temperature_0_to_7cm DOUBLE, relative_humidity_2m DOUBLE, precipitation DOUBLE)"
    )
    con.executemany(
        "INSERT INTO day VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)",
        [(info[r[0]][0], seq[r[0]], r[2].replace(tzinfo=dt.timezone.utc), *r[3:]) for r in decoded],
    )
    con.execute("CREATE VIEW observations AS SELECT * FROM src_observations UNION ALL SELECT * FROM day")
    con.execute("CREATE VIEW condition_codes AS SELECT * FROM src_condition_codes")
    cur = con.execute(models.MONTHLY_MART_ROWS_SQL)
    _compare(got.collect(), cur.fetchall())


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_outlier_cleanup_and_upsert(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(loads.outlier_cleanup(spark, folder), folder, loads.OUTLIER_FREE_ROWS_SQL)
    wh = str(tmp_path / "wh")
    merged = loads.upsert_fact(spark, folder, warehouse=wh)
    assert_same(merged, folder, FACT_SQL)
    assert_same(spark.read.parquet(f"{wh}/dm_monthly_weather.parquet").drop("month"), folder, models.MONTHLY_MART_ROWS_SQL)
    # merging the same newer loads again changes neither table
    raw = tables.observations(spark, folder)
    watermark = raw.agg(F.percentile_approx("ingest_seq", 0.8, 10_000)).first()[0]
    codes = code_ops.validate_codes(tables.condition_codes(spark, folder))
    loads.merge_into_fact(
        spark, f"{wh}/fact_weather_data.parquet", f"{wh}/dm_monthly_weather.parquet",
        raw.filter(F.col("ingest_seq") > watermark), codes, f"{wh}/work",
    )
    assert_same(spark.read.parquet(f"{wh}/fact_weather_data.parquet").drop("month"), folder, FACT_SQL)
    assert_same(spark.read.parquet(f"{wh}/dm_monthly_weather.parquet").drop("month"), folder, models.MONTHLY_MART_ROWS_SQL)


def test_incremental_daily_update_matches_full_rebuild(spark, odd, tmp_path):
    full = loads.daily_update(spark, odd, warehouse=str(tmp_path / "full"))
    incremental = loads.daily_update(spark, odd, warehouse=str(tmp_path / "inc"), incremental=True)
    _compare(full.collect(), incremental.collect())


@pytest.mark.parametrize("incremental", [False, True])
def test_an_older_date_done_again_changes_nothing(spark, odd, tmp_path, incremental):
    wh = str(tmp_path / "wh")
    dates = [r[0] for r in spark.read.parquet(f"{odd}/fetch_requests.parquet").select("run_date").dropna().distinct().orderBy(F.desc("run_date")).limit(2).collect()]
    for run_date in reversed(dates):
        mart = loads.daily_update(spark, odd, run_date, wh, incremental)
    before, rows = mart.collect(), spark.read.parquet(f"{wh}/loads").count()
    again = loads.daily_update(spark, odd, dates[1], wh, incremental)
    _compare(before, again.collect())
    assert spark.read.parquet(f"{wh}/loads").count() == rows
