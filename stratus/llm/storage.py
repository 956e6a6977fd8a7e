"""Intermediate tables of the operators, kept on the storage all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stratus.session import new_run_dir, session_settings

#: The shuffle files of a write are of no use once its table stands.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, name: str, compression: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    Later stages then depend on files that outlive any executor instead of on recomputation,
    and the disk that the write took for its shuffles is free again.
    `schema` reads the columns as other types of the same layout.
    """
    path = new_run_dir(df.sparkSession, name)
    with session_settings(df.sparkSession, FREE_SHUFFLES):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)
