import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratus.operators import staging
from stratus.plans import models
from stratus.streaming import jobs
from stratus.streaming.sources import stream_files
from tests import brute
from tests.oracle import _norm, _same, _sort_key, assert_same


def _split(table_path: str, out_dir, parts: int, key: str):
    """Write the table as ``parts`` files, rows dealt out by a hash of ``key``."""
    table = pq.read_table(table_path)
    col = table.column(key).to_pylist()
    out_dir.mkdir(parents=True, exist_ok=True)
    paths = []
    for p in range(parts):
        mask = [(hash((v * 2654435761) % 1000003) % parts) == p for v in col]
        import pyarrow as pa

        path = out_dir / f"part-{p}.parquet"
        pq.write_table(table.filter(pa.array(mask)), path)
        paths.append(path)
    return paths


def _compare(rows_a, rows_b):
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)


def test_daily_stream_survives_restart(spark, odd, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    files = _split(f"{odd}/api_responses.parquet", staged, 3, "response_id")
    landing.mkdir()
    target = str(tmp_path / "out")
    requests = spark.read.parquet(f"{odd}/fetch_requests.parquet")
    for batch in (files[:2], files[2:]):
        for f in batch:
            f.rename(landing / f.name)
        jobs.run_daily_ingest_stream(
            spark, stream_files(spark, str(landing), "api_responses", 1), requests, target, f"{target}/_checkpoint"
        )
    got = jobs.landed_stream_rows(spark, target)
    con = duckdb.connect()
    daily = dict(
        con.execute(
            f"SELECT r.response_id, q.location_id FROM '{odd}/api_responses.parquet' r JOIN '{odd}/fetch_requests.parquet' q "
            "USING (request_id) WHERE q.run_date IS NOT NULL"
        ).fetchall()
    )
    want = [(r[0], daily[r[0]], *r[1:]) for r in brute.json_hourly_rows(odd) if r[0] in daily]
    _compare(got.collect(), want)


def test_live_mart_equals_batch_mart(spark, odd, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    files = _split(f"{odd}/observations.parquet", staged, 4, "ingest_seq")
    landing.mkdir()
    target = str(tmp_path / "mart")
    # later loads land first: the files go in reverse order of their split
    for batch in (files[2:], files[:2]):
        for f in batch:
            f.rename(landing / f.name)
        jobs.run_monthly_mart_stream(spark, stream_files(spark, str(landing), "observations", 1), target, f"{target}/_checkpoint")
    assert_same(jobs.read_live_mart(spark, target), odd, models.MONTHLY_MART_ROWS_SQL)


def test_a_revised_hour_changes_one_month(spark, odd, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "mart")
    landing.mkdir()
    raw = spark.read.parquet(f"{odd}/observations.parquet")
    run = lambda: jobs.run_monthly_mart_stream(spark, stream_files(spark, f"{landing}/*", "observations"), target, f"{target}/_checkpoint")
    raw.write.parquet(f"{landing}/all")
    run()
    before = {r[:2]: r for r in jobs.read_live_mart(spark, target).collect()}
    hour = staging.dedup_observations(raw).orderBy("location_id", "date").limit(1)
    later = hour.withColumns({"ingest_seq": F.col("ingest_seq") + 1, "rain": F.lit(1000.0)})
    older = hour.withColumns({"ingest_seq": F.col("ingest_seq") - 1, "rain": F.lit(9999.0)})
    later.union(older).union(hour).write.parquet(f"{landing}/revised")
    run()
    newest = max(int(p.name.split("=")[1]) for p in (tmp_path / "mart/dm_monthly_weather").glob("batch_id=*"))
    changed = spark.read.parquet(f"{target}/dm_monthly_weather/batch_id={newest}").collect()
    assert len(changed) == 1 and changed[0].total_rain - before[changed[0][:2]].total_rain == 1000 - (hour.first().rain or 0)
    after = {r[:2]: r for r in jobs.read_live_mart(spark, target).collect()}
    assert {k for k in before if before[k] != after[k]} == {changed[0][:2]} and len(after) == len(before)


def test_rejects_monitor_counts(spark, odd, tmp_path):
    got = jobs.streaming_rejects_monitor(spark, odd, str(tmp_path / "monitor"))
    con = duckdb.connect()
    landed = dict(con.execute(f"SELECT response_id, CAST(timezone('UTC', landed_at) AS DATE) FROM '{odd}/api_responses.parquet'").fetchall())
    want = {}
    for rid, (req, status, reason, entries) in brute.triage_table(odd).items():
        key = (landed[rid], reason or "ok")
        want[key] = want.get(key, 0) + 1
    assert {(r.landed_day, r.outcome): r.responses for r in got.collect()} == want


def test_rejects_monitor_survives_restart(spark, odd, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    files = _split(f"{odd}/api_responses.parquet", staged, 3, "response_id")
    landing.mkdir()
    root = str(tmp_path / "monitor")
    requests = spark.read.parquet(f"{odd}/fetch_requests.parquet")
    for batch in (files[:1], files[1:]):
        for f in batch:
            f.rename(landing / f.name)
        jobs.run_rejects_monitor(
            spark, stream_files(spark, str(landing), "api_responses", 1), requests, f"{root}/counts", f"{root}/_checkpoint"
        )
    got = {(r.landed_day, r.outcome): r.responses for r in spark.read.parquet(f"{root}/counts").collect()}
    con = duckdb.connect()
    landed = dict(con.execute(f"SELECT response_id, CAST(timezone('UTC', landed_at) AS DATE) FROM '{odd}/api_responses.parquet'").fetchall())
    want = {}
    for rid, (req, status, reason, entries) in brute.triage_table(odd).items():
        key = (landed[rid], reason or "ok")
        want[key] = want.get(key, 0) + 1
    assert got == want
