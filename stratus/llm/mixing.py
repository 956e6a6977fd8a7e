"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent and the results are normalised. The
exponent is found by bisection: the least flattening that reaches a wanted entropy, or the most
that keeps every source under a limit of repetitions. Documents of a source are then laid out in
random order, again and again until its budget is spent, and cut into blocks that each hold all
sources in their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratus.llm.encoding import ENCODED_BYTES, default_tokenizer, encoder
from stratus.llm.storage import stored
from stratus.llm.words import text_blocks

#: Documents whose order within a source is worked out in one task.
CHUNK_DOCUMENTS = 1000
#: Exponents tried in one pass over the sources, and the number of passes.
TRIED, PASSES = 16, 6


def count_tokens(documents: DataFrame, tokenizer: str, name: str = "n_tokens") -> DataFrame:
    """Add a column with the number of token ids of each whole text; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", ENCODED_BYTES):
            ids = encoder(tokenizer).encode(block.column("text"))[1]
            yield pa.record_batch([*block.columns, pa.array(np.diff(ids), pa.int64())], names=[*block.schema.names, name])
        encoder(tokenizer).forget()

    return documents.mapInArrow(count, StructType([*documents.schema, StructField(name, LongType())]))


def temperature(totals: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent between 0 (all sources alike) and 1 (as they are) that meets a target.

    `totals` has the tokens of each source as `n`. With `entropy` (in nats), the largest exponent
    whose weights reach it, or 0 when none does. With `max_repeats`, the smallest at which no
    source is repeated more than that often while every document of every source is used. With
    both, repetition is limited first.
    """
    low, high = 0.0, 1.0
    extremes = totals.filter("n > 0").agg(F.max("n"), F.min("n")).first()
    if extremes[0] is None:
        return 1.0
    spread = math.log(extremes[0] / extremes[1])
    floor = 0.0
    if max_repeats is not None and spread > math.log(max_repeats):
        while high - low > 1e-9:
            middle = (low + high) / 2
            low, high = (low, middle) if (1 - middle) * spread <= math.log(max_repeats) else (middle, high)
        floor = high
    if entropy is None:
        return floor if max_repeats is not None else 1.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        n = F.col("n") / extremes[0]
        sums = totals.filter("n > 0").agg(*(f(F.pow(n, F.lit(a))) for a in tried for f in (F.sum, lambda w: F.sum(w * F.log(n))))).first()
        reached = [math.log(sums[2 * k]) - a * sums[2 * k + 1] / sums[2 * k] >= entropy for k, a in enumerate(tried)]
        if not reached[0]:
            break
        last = max(k for k, ok in enumerate(reached) if ok)
        low, high = tried[last], tried[min(last + 1, TRIED)]
    return max(floor, low)


def mix_sources(
    documents: DataFrame,
    tokens: Column,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1 << 22,
    seed: int = 7,
) -> DataFrame:
    """Lay out documents so that every block holds the sources in their target weights.

    Returns a row for each use of a document: `document` (a struct of all its columns), `epoch`,
    `block` and `place`, by which a block's rows are ordered. Without a `budget` in tokens, it is
    the smallest that uses every document at least once; a smaller one leaves documents of
    down-weighted sources out. A null source counts as the one with an empty name. Documents
    without tokens appear once, and documents that repeat count as often as they occur.
    """
    rows = documents.select(
        F.struct(*documents.columns).alias("document"),
        F.coalesce(documents["source"], F.lit("")).alias("source"),
        tokens.alias("tokens"),
        F.xxhash64("doc_id", F.lit(seed)).alias("place"),
    )
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("n"), F.count("*").alias("documents")), "source-totals")
    exponent = temperature(totals, max_repeats, entropy)
    weight = F.when(F.col("n") > 0, F.pow(F.col("n").cast("double"), F.lit(exponent))).otherwise(0.0)
    scale = totals.agg(F.sum(weight), F.max(F.when(F.col("n") > 0, F.col("n") / weight))).first()
    whole = (scale[0] or 0.0) * (scale[1] or 0.0) if budget is None else float(budget)
    blocks = max(1, math.ceil(whole / block_tokens))
    plan = totals.select(
        "source",
        "n",
        (F.lit(whole / scale[0] if scale[0] else 0.0) * weight).alias("share"),
        F.ceil(F.col("documents") / CHUNK_DOCUMENTS).alias("chunks"),
    )
    rows = rows.join(plan, "source").withColumn("chunk", F.pmod("place", "chunks"))
    chunks = rows.groupBy("source", "chunk").agg(F.sum("tokens").alias("base"))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("base", F.coalesce(F.sum("base").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "chunk").orderBy("place", "document.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    start = F.col("base") + F.col("before")
    least = F.lit(1 if budget is None else 0)
    exact = F.col("share") * (1 - 1e-12)  # a share of one whole epoch stays one
    uses = F.when(F.col("n") > 0, F.greatest(F.ceil((exact - start) / F.col("n")), least)).otherwise(1)
    rows = rows.join(chunks, ["source", "chunk"]).withColumn("start", start).withColumn("uses", uses).filter("uses > 0")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses").cast("int") - 1)))
    reached = F.when(F.col("share") > 0, (F.col("epoch") * F.col("n") + F.col("start")) / F.col("share")).otherwise(0.0)
    return rows.select(
        "document",
        "epoch",
        F.least(F.floor(reached * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
        F.xxhash64("place", "epoch").alias("place"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which training reads a corpus whose small sources count up to twice."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    counted = stored(count_tokens(documents, default_tokenizer()).drop("text"), "token-counts")
    return mix_sources(counted, F.col("n_tokens")).select("document.*", "epoch", "block", "place")
