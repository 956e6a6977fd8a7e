"""Exact deduplication of documents whose copies may fill a third of the corpus.

Rows are dealt by content digest and a salt, so one text with very many copies spreads over many
tasks. Copies merge in three steps: inside each map task, per salt, and across the salt winners.
Every merge groups by the whole text, never by the digest alone. Only texts whose digest occurs
more than once travel through these steps; a digest seen once has no equal.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Tasks over which the copies of one text are spread.
SALTS = 64


def exact_groups(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """The group of equal texts each document belongs to, one row per document.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. The
    largest `doc_id` of a group stays. Rows that share this `doc_id` all stay; a null `doc_id`
    stays only in a group without any other. Other columns are ignored; an empty table gives an
    empty result.
    """
    content = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select(
        "doc_id",
        content.alias("content"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    dealt = stored(rows.groupBy("digest", "salt").agg(F.count("*").alias("n")), "digests")
    repeated = dealt.groupBy("digest").agg(F.sum("n").alias("n")).filter("n > 1").select("digest")
    dealt = dealt.select("digest", "salt").join(repeated, "digest")
    # Repeated digests grow with the corpus, so they are never sent to every executor.
    copies = stored(rows.join(dealt.hint("merge"), ["digest", "salt"]), "repeated-texts")

    salted = copies.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    winners = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    winners = salted.select("digest", "salt", "content").join(winners, ["digest", "content"])
    grouped = copies.join(winners, ["digest", "salt", "content"])
    single = rows.drop("content").join(dealt, ["digest", "salt"], "left_anti")
    single = single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    return grouped.select(columns).unionByName(single.select(columns)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a corpus are copies, and which copy of each text stays."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
