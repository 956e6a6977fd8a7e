import os

import pytest
from pyspark.sql import functions as F

from stratus.operators.codes import CodeLookupError
from stratus.plans import loads, models
from stratus.schemas import CODE_SCHEMA
from stratus.sinks.tables import VersionedTable


def test_outlier_cleanup_reports_and_switches(spark, odd, tmp_path):
    wh = str(tmp_path / "wh")
    cleaned = loads.outlier_cleanup(spark, odd, wh)
    raw = spark.read.parquet(f"{odd}/observations.parquet")
    t = F.col("temperature_2m")
    outliers = raw.filter(((t > 50) | (t < -50)) & ~F.isnan(t)).count()
    assert spark.read.parquet(f"{wh}/cleanup_report").first().deleted_rows == outliers
    assert cleaned.count() == raw.count() - outliers
    table = VersionedTable(spark, f"{wh}/observations")
    first = table.current()
    second, _ = loads.clean_outliers(spark, table.read(), table)
    assert table.current() != first and os.path.isdir(first.replace("file:", ""))
    assert second.count() == cleaned.count()


def test_code_lookup_load_writes_nothing_on_repeated_code(spark, tmp_path):
    folder = tmp_path / "tables"
    # Made-up lookup with a repeated code.
    spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], CODE_SCHEMA).write.parquet(str(folder / "condition_codes.parquet"))
    target = str(tmp_path / "dim")
    with pytest.raises(CodeLookupError):
        models.code_lookup_load(spark, str(folder), target)
    assert not os.path.exists(target)
