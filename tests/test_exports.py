import os

import pytest

from stratus.plans import exports
from stratus.sources import csv_lines
from tests.oracle import assert_same


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_export_round_trip(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    target = str(tmp_path / "csv")
    assert assert_same(exports.notebook_export_csv(spark, folder, target), folder, exports.EXPORT_ROWS_SQL) > 0
    folders = [d for d in os.listdir(target) if d.startswith("request_id=")]
    assert folders
    part = next(f for f in os.listdir(os.path.join(target, folders[0])) if f.endswith(".csv"))
    with open(os.path.join(target, folders[0], part), encoding="utf-8") as fh:
        header, first = fh.readline().rstrip("\n"), fh.readline()
    assert header == "date," + ",".join(exports.EXPORT_VARIABLES)
    assert "+00:00," in first


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_csv_chunked_load(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    wh = str(tmp_path / "wh")
    assert assert_same(exports.csv_chunked_load(spark, folder, wh), folder, exports.LOADED_LINES_SQL) > 0
    files = [f for f in os.listdir(f"{wh}/weather_csv") if f.endswith(".parquet")]
    counts = [spark.read.parquet(f"{wh}/weather_csv/{f}").count() for f in files]
    assert max(counts) <= exports.CHUNK_ROWS


def test_line_rules(spark, tmp_path):
    # Made-up export lines covering each rule.
    header = "date," + ",".join(exports.EXPORT_VARIABLES)
    lines = [
        ("f", 1, header + "\r"),
        ("f", 2, "2009-12-31 23:00:00+00:00,1.5,,0.0,0.0,2.299999952316284,61.0,80.0,0.1\r"),
        ("f", 3, header),
        ("f", 4, "2010-01-01 05:00:00+00:00,1,2,3,4,5,6,7,8,9"),
        ("f", 5, "2010-01-01 11:00:00+00:00,1,2,x,4,5,6,7,8"),
        ("f", 6, "2010-01-01 17:00"),
        ("f", 7, ""),
        ("f", 8, "2010-13-01 17:00:00+00:00,1,2,3,4,5,6,7,8"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = csv_lines.parse_export_lines(df)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: "skip", 2: None, 3: "skip", 4: "field_count", 5: "invalid_number", 6: "field_count", 7: "skip", 8: "invalid_date"}
    row = csv_lines.accepted_lines(parsed).first()
    assert str(row.date) == "2009-12-31 23:00:00" and row.rain is None and row.soil_temperature_0_to_7cm == 2.299999952316284
