import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratus.session import SCAN_BYTES, session_settings
from stratus.sinks.tables import replace_table
from stratus.sources import tables

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_reading_a_table_limits_what_a_task_scans(spark, sf0001):
    for before, after in ((str(128 << 20), SCAN_BYTES), (str(1 << 20), 1 << 20)):
        with session_settings(spark, {SPLIT: before}):
            tables.observations(spark, sf0001)
            assert int(spark.conf.get(SPLIT)) == after


def test_written_tables_can_be_scanned_in_pieces(spark, tmp_path):
    replace_table(spark.range(6_000_000, numPartitions=1).select(F.rand(1).alias("x")), str(tmp_path / "t"))
    (file,) = (tmp_path / "t").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups > 1
