"""Not-modified revisits of a web archive, resolved to the full response they confirm.

A revisit belongs to the latest earlier full response for the same canonical URL. Records are
sorted by URL and time across the cluster, so one URL with very many records spreads over many
tasks; what a task's first records need from earlier ones is handed on in one row per URL and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Headers of a 304 response that describe its own transfer and never replace stored ones.
NOT_MERGED = (
    "connection content-encoding content-length content-range content-type keep-alive "
    "proxy-authenticate proxy-authentication-info proxy-connection set-cookie te trailer "
    "transfer-encoding upgrade"
).split()


def canonical_url(url: str) -> Column:
    """Host in lower case and path with query; no scheme, default port, fragment or utm_ field."""
    rest = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*&?", ""), r"[?&]$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"^[^/?]*", ""), r"/$", ""))


def _validator(headers: Column, name: str) -> Column:
    return F.regexp_replace(headers[name], r"^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """For each record with status 304: `record_id`, `original_id`, `outcome` and merged `headers`.

    `records` holds `record_id`, `url`, `fetched_at`, `status` and `headers`, a map with names in
    lower case. Full responses are those with status 200; of several at one time the one with the
    largest `record_id` is the latest, and it precedes a revisit at that time. `outcome` is
    `missing` without an earlier full response, `changed` when the entity tags differ or, where
    one side has none, the dates of last modification do, and `resolved` otherwise. Only then are
    the headers of both merged; else the revisit keeps its own. Records without a URL share the
    empty one, those without a time come first, and other columns are ignored.
    """
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    rows = records.filter("status in (200, 304)").select(
        canonical_url("url").alias("page"),
        "fetched_at",
        (F.col("status") == 304).alias("revisit"),
        "record_id",
        headers.alias("headers"),
    )
    time = ["fetched_at", "revisit", "record_id"]
    rows = stored(rows.repartitionByRange("page", *time).withColumn("task", F.spark_partition_id()), "sorted-records")
    full = F.when(~F.col("revisit"), F.struct("record_id", "headers"))
    latest = F.last(full, ignorenulls=True)
    here = Window.partitionBy("task", "page").orderBy(*time).rowsBetween(Window.unboundedPreceding, -1)
    moment = F.struct(*time)
    handed = rows.groupBy("task", "page").agg(F.max_by(full, F.when(~F.col("revisit"), moment)).alias("full"))
    earlier = Window.partitionBy("page").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    handed = handed.select("task", "page", F.last("full", ignorenulls=True).over(earlier).alias("handed")).filter("handed is not null")
    matched = rows.withColumn("inner", latest.over(here)).filter("revisit").join(handed, ["task", "page"], "left")
    matched = matched.withColumn("original", F.coalesce("inner", "handed"))

    stored_headers = F.col("original.headers")
    tags = [_validator(h, "etag") for h in (F.col("headers"), stored_headers)]
    dates = [h["last-modified"] for h in (F.col("headers"), stored_headers)]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("original").isNull(), "missing").when(same, "resolved").otherwise("changed")
    new = F.map_filter("headers", lambda name, _: ~name.isin(NOT_MERGED))
    old = F.map_filter(stored_headers, lambda name, _: ~F.map_contains_key(new, name))
    return matched.select(
        "record_id",
        F.col("original.record_id").alias("original_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", F.map_concat(old, new)).otherwise(F.col("headers")).alias("headers"),
    )
