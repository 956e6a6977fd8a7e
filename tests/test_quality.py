import pytest

from stratus.plans import quality
from tests.oracle import assert_same, plan_text

CASES = [
    (quality.missing_data_check, quality.MISSING_VALUE_COUNTS_SQL),
    (quality.min_max_profile, quality.MEASURE_RANGES_SQL),
    (quality.table_profile, quality.COLUMN_PROFILE_SQL),
    (quality.top_temperatures, quality.HIGHEST_TEMPERATURES_SQL),
    (quality.preview_earliest, quality.EARLIEST_ROWS_SQL),
    (quality.preview_latest, quality.LATEST_ROWS_SQL),
    (quality.duplicate_report, quality.REPEATED_HOURS_SQL),
    (quality.gap_report, quality.MISSING_HOURS_SQL),
    (quality.unknown_code_report, quality.UNKNOWN_CODE_HOURS_SQL),
    (quality.revision_report, quality.TEMPERATURE_REVISIONS_SQL),
    (quality.location_coverage, quality.LOCATION_COVERAGE_SQL),
    (quality.model_tests, quality.MODEL_TEST_FAILURES_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_reference_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), folder, sql)


def test_top_temperatures_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(quality.top_temperatures(spark, sf001))
