"""Path-based table writers.

Tables are Parquet folders on shared storage.  A replace writes the whole
folder; an append first checks the frame against the table's declared schema
by name and type, so a missing or extra column fails instead of being
null-filled or silently dropped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import SCAN_BYTES, use_small_scans


class SchemaMismatchError(ValueError):
    """A frame does not carry exactly the declared columns and types."""


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder ``df`` to ``schema`` after checking names and types match exactly."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if have[n] != want[n])
    if missing or extra or wrong:
        raise SchemaMismatchError(f"schema mismatch: missing={missing} extra={extra} wrong_type={wrong}")
    return df.select(*[f.name for f in schema.fields])


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), max_records_per_file: int | None = None
) -> None:
    """Write ``df`` as the whole content of the table at ``path``, in row groups that a task can scan singly."""
    writer = df.write.mode("overwrite").option("parquet.block.size", SCAN_BYTES)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_landing(rows: DataFrame, table: str = "observations") -> DataFrame:
    """Say in ``landed`` where each row of a load belongs: to ``table``, or with a ``reason`` to the rejects."""
    return rows.select("*", F.when(F.col("reason").isNull(), F.lit(table)).otherwise(F.lit("rejects")).alias("landed"))


def replace_loads(rows: DataFrame, path: str) -> DataFrame:
    """Replace a load's raw table and its rejects in one write, so that nothing is decoded twice.

    Raw rows lie under ``landed=observations``, ordered by location and hour within each file so that
    filters skip row groups; rejects lie under ``landed=rejects``.  Returns the raw rows as stored.
    """
    rows = with_landing(rows)
    replace_table(rows.sortWithinPartitions("landed", "location_id", "date"), path, ["landed"])
    return read_back(rows.sparkSession, path, rows.schema).filter(F.col("landed") == "observations")


def create_empty(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Create (or reset) the table at ``path`` with no rows but the declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_rows(
    df: DataFrame, schema: T.StructType, path: str, max_records_per_file: int | None = None, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to the table at ``path`` under its declared ``schema``."""
    writer = check_schema(df, schema).write.mode("append").partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    use_small_scans(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly remote) file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class VersionedTable:
    """A table whose content is switched between immutable versions.

    Each write goes to a fresh ``v-<id>`` folder, and only then a line naming
    it is added to the list of versions, of which the newest counts.  A
    rewrite therefore never overwrites the folder it reads from, nothing is
    ever deleted, and after a failure readers still see the old version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _versions(self) -> str:
        return f"{self.root}/_versions"

    def current(self) -> str | None:
        if not path_exists(self.spark, self._versions):
            return None
        newest = self.spark.read.text(self._versions).agg(F.max("value")).first()[0]
        return f"{self.root}/{newest.split()[1]}" if newest else None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no current version under {self.root}")
        return read_back(self.spark, version, schema)

    def write(self, df: DataFrame) -> str:
        name = f"v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        line = f"{time.time_ns():020d} {name}"
        self.spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(self._versions)
        return f"{self.root}/{name}"


def rebalanced_for_partitioned_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle rows by partition value with adaptive rebalancing before a partitioned write.

    Each task then writes few partition folders.  Adaptive execution splits
    a partition value holding a large share of the rows into chunks of the
    advisory size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) and
    merges small ones, so file sizes stay bounded however large one value
    grows, without a counting pass first.
    """
    return df.hint("rebalance", partition_col)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a side folder this process created earlier in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
