"""Answers parsed once: every job gives the same from the store as from the text, without parsing."""

import json

import pytest
from pyspark.sql import functions as F

from stratus.operators.answers import read_answers, store_answers
from stratus.plans import ingest, landings, loads, surveys
from stratus.sources import tables
from tests.brute import load, triage_one
from tests.oracle import plan_text

READERS = [
    ingest.triage_responses,
    ingest.decode_json_hourly,
    ingest.rejects_summary,
    ingest.pending_requests,
    landings.load_reconciliation,
    landings.wind_pressure_daily,
    surveys.answer_agreement,
]
PARSERS = ("parseJson", "parse_json", "from_json", "get_json_object")


@pytest.fixture(scope="module")
def stores(spark, sf001, odd, tmp_path_factory):
    paths = {folder: str(tmp_path_factory.mktemp("answers") / "store") for folder in (sf001, odd)}
    for folder, path in paths.items():
        store_answers(spark, tables.api_responses(spark, folder), path)
    return paths


def same_rows(a, b):
    assert a.schema == b.schema
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job", READERS, ids=[j.__name__ for j in READERS])
def test_reports_from_stored_answers(spark, stores, job):
    for folder, path in stores.items():
        stored = job(spark, folder, answers=path)
        plan = plan_text(stored)
        assert not any(p in plan for p in PARSERS) and "api_responses" not in plan
        same_rows(stored, job(spark, folder))


def test_loads_from_stored_answers(spark, stores, odd):
    for job in (loads.backfill_json, loads.daily_ingest, landings.load_all_variables):
        same_rows(job(spark, odd, answers=stores[odd]), job(spark, odd))
    answers, requests = read_answers(spark, stores[odd]), tables.fetch_requests(spark, odd)
    for rows in (loads.json_backfill_rows(answers, requests), loads.daily_rows(answers, requests, None)):
        assert not any(p in plan_text(rows) for p in PARSERS)


def test_store_takes_up_what_is_missing(spark, odd, tmp_path):
    path = str(tmp_path / "answers")
    responses = tables.api_responses(spark, odd)
    ids = sorted(r[0] for r in responses.select("response_id").collect())
    store_answers(spark, responses.limit(0), path)
    assert read_answers(spark, path).isEmpty()
    # Every third answer first, so that later ones also land before stored ones.
    store_answers(spark, responses.filter(F.col("response_id").isin(ids[::3])), path)
    assert sorted(r[0] for r in read_answers(spark, path).select("response_id").collect()) == ids[::3]
    for _ in range(2):
        stored = store_answers(spark, responses, path)
        assert sorted(r[0] for r in stored.select("response_id").collect()) == ids
    same_rows(ingest.triage_responses(spark, odd, path), ingest.triage_responses(spark, odd))
    undated = responses.limit(1).withColumns({"response_id": F.lit(-1).cast("long"), "landed_at": F.lit(None).cast("timestamp")})
    for _ in range(2):
        assert store_answers(spark, undated, path).count() == len(ids) + 1


def test_variables_and_units(spark, sf001, odd):
    for folder in (sf001, odd):
        want = {}
        for landed, payload, hourly in load(
            folder,
            "SELECT epoch_us(landed_at), payload, hourly FROM '{folder}/api_responses.parquet' JOIN '{folder}/fetch_requests.parquet' USING (request_id)",
        ):
            if triage_one(payload, hourly)[1] is None:
                body = json.loads(json.loads(payload)["body"])
                for name in set(hourly):
                    want.setdefault((name, body.get("hourly_units", {}).get(name)), []).append((landed, body["hourly"][name]))
        got = landings.answer_variables(spark, folder).withColumns({c: F.unix_micros(c) for c in ("first_landed", "last_landed")}).collect()
        assert {(r.variable, r.unit) for r in got} == set(want) and len(got) == len(want)
        for r in got:
            found = want[r.variable, r.unit]
            values = [v for _, held in found for v in held]
            known = [v for v in values if v is not None]
            assert (r.answers, r.hours, r.filled_hours) == (len(found), len(values), len(known))
            assert (r.smallest, r.largest) == (min(known, default=None), max(known, default=None))
            assert (r.first_landed, r.last_landed) == (min(found)[0], max(t for t, _ in found))
