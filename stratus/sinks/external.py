"""Writers to catalog tables and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_catalog_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a catalog table whole (truncate-and-load semantics), in the caller's format."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str], max_connections: int = 8) -> None:
    """Drop and recreate a database table with ``df``'s rows, over at most ``max_connections`` connections."""
    df.coalesce(max_connections).write.jdbc(url, table, mode="overwrite", properties=properties)


def jdbc_chunked_append(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_rows: int = 10_000, max_connections: int = 8
) -> None:
    """Create the table empty from the schema, then append in JDBC batches of ``batch_rows`` rows."""
    props = {**properties, "batchsize": str(batch_rows)}
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=props)
    df.coalesce(max_connections).write.jdbc(url, table, mode="append", properties=props)
