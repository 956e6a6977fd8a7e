"""Send archive requests from executors and keep every reply.

A service answers one try of many requests at once: it takes the open requests as a DataFrame and
gives a reply for each.  Failed requests are tried again in waves, each after a longer pause, and
every wave is written before the next one starts, so no lost executor and no later stage ever sends
a request twice.  No request or reply passes through the driver.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sinks.tables import read_back

# Retry policy of the archive client: 5 retries, exponential backoff factor 0.2 s.
RETRIES = 5
BACKOFF_FACTOR = 0.2

REPLY_SCHEMA = "request_id long, status int, body string"
TRY_SCHEMA = f"{REPLY_SCHEMA}, attempt int, landed_at timestamp, last boolean"

Transport = Callable[[str, float], tuple[int, str]]
#: Takes open requests and the number of the try; gives ``request_id``, ``status`` and ``body``.
Service = Callable[[DataFrame, int], DataFrame]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body text).  HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def request_url(base_url: str, row: dict) -> str:
    """The archive URL of one request: place, inclusive local days, variables, zone, resolution."""
    params = {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "start_date": str(row["start_date"]),
        "end_date": str(row["end_date"]),
        "hourly": ",".join(row["hourly"]),
        "timezone": row["timezone"],
    }
    if row.get("temporal_resolution"):
        params["temporal_resolution"] = row["temporal_resolution"]
    return f"{base_url}?{urllib.parse.urlencode(params)}"


def http_service(base_url: str, transport: Transport = http_get, max_concurrency: int = 8, timeout: float = 60.0) -> Service:
    """The archive behind ``base_url``, with at most ``max_concurrency`` connections at a time."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = []
            for row in batch.to_dict("records"):
                try:
                    status, body = transport(request_url(base_url, row), timeout)
                except (OSError, http.client.HTTPException):  # no connection, or it broke before the reply was whole
                    status, body = None, None
                replies.append((row["request_id"], status, body))
            yield pd.DataFrame(replies, columns=["request_id", "status", "body"]).astype({"status": "Int32"})

    columns = ["request_id", "latitude", "longitude", "start_date", "end_date", "hourly", "timezone", "temporal_resolution"]
    return lambda requests, attempt: requests.select(*columns).repartition(max_concurrency).mapInPandas(ask, REPLY_SCHEMA)


def recorded_service(replies: DataFrame) -> Service:
    """Replies recorded earlier, one row per ``request_id`` and ``attempt``; a try without a row gets none."""

    def ask(requests: DataFrame, attempt: int) -> DataFrame:
        given = replies.filter(F.col("attempt") == attempt).dropDuplicates(["request_id"])
        return requests.select("request_id").join(given.select("request_id", "status", "body"), "request_id", "left")

    return ask


def worth_another_try(status: Column) -> Column:
    """No reply, or an error of the server; a refusal would only be repeated."""
    return status.isNull() | status.between(500, 599)


def send(
    requests: DataFrame,
    service: Service,
    landing: str,
    retries: int = RETRIES,
    backoff: float = BACKOFF_FACTOR,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Append every try of ``requests`` to ``landing`` until each has its last one; returns how many.

    The n-th retry waits ``backoff * 2 ** (n - 1)`` seconds.  A row is a try; ``last`` marks the one
    that counts: the first that is no failure of connection or server, or else the one after which
    the client gave up.
    """
    spark, tries = requests.sparkSession, 0
    for attempt in range(1, retries + 2):
        if attempt > 1:
            sleep(backoff * 2 ** (attempt - 2))
        at = datetime.now(timezone.utc)
        failed = worth_another_try(F.col("status"))
        last = F.lit(True) if attempt == retries + 1 else ~failed
        wave = service(requests, attempt).select("request_id", "status", "body", F.lit(attempt).alias("attempt"), F.lit(at).alias("landed_at"), last.alias("last"))
        wave.write.mode("append").parquet(landing)
        written = read_back(spark, landing, TRY_SCHEMA).filter((F.col("attempt") == attempt) & (F.col("landed_at") == F.lit(at)))
        again = written.filter(~F.col("last")).select("request_id")
        sent, still_open = written.agg(F.count("*"), F.count_if(~F.col("last"))).first()
        tries += sent
        if not still_open:
            break
        requests = requests.join(again, "request_id", "left_semi")
    return tries


def as_landed(tries: DataFrame) -> DataFrame:
    """The replies that count, in the layout of landed responses: ids, landing time, envelope."""
    envelope = F.to_json(F.struct("status", "body"))
    return tries.filter("last").select(
        F.xxhash64("request_id", "landed_at").alias("response_id"), "request_id", "landed_at", envelope.alias("payload")
    )
