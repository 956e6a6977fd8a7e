"""Catalog tables whose rows lie in buckets by key, so that grouping by that key needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_bucketed(rows: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Append to the catalog table ``table``, made at ``path`` when it is new; returns the whole table.

    Each append shuffles its own rows once and adds one file to every bucket. ``buckets`` stays as the
    first write set it: choose it so that a bucket of the full table fits a task.
    """
    clustered = rows.repartition(buckets, *keys).sortWithinPartitions(*keys)
    writer = clustered.write.mode("append").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    writer.option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)
