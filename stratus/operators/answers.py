"""Landed JSON answers, parsed once and stored as VARIANT values for every job that reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import payload as P
from stratus.sinks.tables import append_rows, path_exists, read_back

#: What parsing makes of a payload: the part that is no JSON (``envelope`` or ``body``), status, body.
PARSED_FIELDS = [
    T.StructField("broken", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.VariantType()),
]
PARSED_COLUMNS = [f.name for f in PARSED_FIELDS]
ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        *PARSED_FIELDS,
    ]
)


def parse_answers(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` by ``broken``, ``status`` and ``body``; answers already parsed stay as they are.

    The parse happens in stacked projections, so each level is parsed once.
    """
    if "payload" not in responses.columns:
        return responses
    keep = [c for c in responses.columns if c != "payload"]
    envelopes = responses.select(*keep, *P.parse_envelope()).select(*keep, *P.envelope_fields())
    bodies = envelopes.select(*keep, "_readable", "status", "_body_text", *P.body_fields())
    return bodies.select(*keep, P.broken_part(), "status", F.col("_body").alias("body"))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, ANSWERS_SCHEMA)


def store_answers(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Parse the responses that the store at ``path`` lacks and append them; returns the whole store.

    Missing responses are found by id, however late they land. Payloads are then read only from the
    span of landing times that holds them. A run that stops leaves nothing or whole answers, and the next
    one adds the rest. Only one run may write at a time.
    """
    if path_exists(spark, path):
        known = read_answers(spark, path).select("response_id")
        missing = responses.select("response_id", "landed_at").join(known, "response_id", "left_anti")
        landed = F.unix_micros("landed_at")
        span = missing.agg(F.count("*").alias("n"), F.min(landed).alias("first"), F.max(landed).alias("last")).first()
        if not span["n"]:
            return read_answers(spark, path)
        first, last = (F.timestamp_micros(F.lit(span[c]).cast("long")) for c in ("first", "last"))
        in_span = F.col("landed_at").between(first, last) | F.col("landed_at").isNull()
        responses = responses.filter(in_span).join(known, "response_id", "left_anti")
    append_rows(parse_answers(responses), ANSWERS_SCHEMA, path)
    return read_answers(spark, path)
