"""Staging from a bucketed raw table: no shuffle, same rows, also after later loads."""

import uuid

import pytest
from pyspark.sql import functions as F

from stratus.operators import staging
from stratus.plans import models
from stratus.sinks.buckets import append_bucketed
from stratus.sources import tables
from tests.oracle import assert_same, plan_text


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_staging_needs_no_shuffle(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    staged = models.bucketed_staging(spark, folder)
    assert "Exchange" not in plan_text(staged)
    assert_same(staged, folder, models.STAGED_ROWS_SQL)


def test_later_loads_join_their_buckets(spark, odd, tmp_path):
    raw, name = tables.observations(spark, odd), f"loads_{uuid.uuid4().hex[:8]}"
    middle = raw.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    for part in (raw.limit(0), raw.filter(F.col("ingest_seq") <= middle), raw.filter(F.col("ingest_seq") > middle)):
        table = append_bucketed(part, name, str(tmp_path / "raw"), ["location_id", "date"], 4)
    assert "Exchange" not in plan_text(staging.dedup_observations(table))
    assert_same(models.bucketed_staging(spark, "nowhere", name), odd, models.STAGED_ROWS_SQL)
