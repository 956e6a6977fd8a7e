"""Token ids of a corpus as Parquet list columns that can be read selectively.

Files hold documents in ascending order of `doc_id`. Token ids are dictionary-encoded and packed
to the bits they need, `doc_id` and counts are delta-encoded. Row groups and pages are kept small
and carry Spark's usual page indexes, so a reader fetches only the pages of the documents it asks
for, and none of the ids when it asks for counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.encoding import ENCODED_BYTES, default_tokenizer, encode_documents
from stratus.llm.words import text_blocks
from stratus.session import new_run_dir

SCHEMA = "shard int, doc_id long, n_tokens long, tokens array<int>"

FILE_FORMAT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text, `end_id` after each, and write the ids to a new folder.

    A null or empty text holds `end_id` alone. Other columns of `documents` are left out, and
    rows that repeat are written as often as they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", ENCODED_BYTES):
            ids, first = encode_documents(block.column("text"), tokenizer, end_id)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
            counts = pa.array(first[1:] - first[:-1])
            yield pa.record_batch([block.column("doc_id").cast(pa.int64()), counts, lists], names=["doc_id", "n_tokens", "tokens"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
    encoded.select(F.spark_partition_id().alias("shard"), "*").write.options(**FILE_FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of written token files; select columns and filter by `doc_id` to read less."""
    return spark.read.schema(SCHEMA).parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Add `start`, the number of ids before each document in the order of the files."""
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return files.withColumn("start", within).join(shards, "shard").withColumn("start", F.col("start") + F.col("base")).drop("base")


def token_checksums(files: DataFrame) -> DataFrame:
    """Shard, document, count and the crc32 of its ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, first = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], names=["shard", "doc_id", "n_tokens", "ids_crc32"])

    return files.select("shard", "doc_id", "n_tokens", "tokens").mapInArrow(check, "shard int, doc_id long, n_tokens long, ids_crc32 long")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write a corpus as token files and list what the files hold for each document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer())
    files = token_starts(token_checksums(read_token_files(spark, path)))
    return files.select("doc_id", "start", "n_tokens", "ids_crc32")
