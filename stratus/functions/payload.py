"""Expressions that triage and unpack landed JSON responses.

A landed payload is an envelope ``{"status": int, "body": "<JSON text>"}``.
Both levels are parsed once into VARIANT values with ``try_parse_json``,
which yields null for text that is not JSON, so a truncated envelope and a
truncated body are told apart.  Every check below is a built-in expression
evaluated inside whole-stage code generation; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"

# Characters from which on ``try_parse_json`` may refuse a single string value.
VARIANT_STRING = 19_000_000

# Reasons, in the order the checks are applied.
INVALID_JSON = "invalid_json"
HTTP_ERROR = "http_error"
MISSING_HOURLY = "missing_hourly"
MISSING_VARIABLE = "missing_variable"
LENGTH_MISMATCH = "length_mismatch"
INVALID_TIME = "invalid_time"
OK = "ok"

# A JSON value counts as a number when its VARIANT type is one of these (or a DECIMAL).
_NUMBER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"


def parse_envelope(payload: str = "payload") -> list[Column]:
    """The parsed envelope: ``_env``, or ``_long`` where the text is longer than VARIANT strings may be.

    Meant for one ``select``; later projections reference the parsed values
    instead of re-parsing the text.
    """
    env = F.expr(f"try_parse_json({payload})")
    fields = "status string, body string, _broken string"
    options = "map('maxStringLen', '2147483647', 'columnNameOfCorruptRecord', '_broken')"
    long = F.expr(f"CASE WHEN length({payload}) > {VARIANT_STRING} THEN from_json({payload}, '{fields}', {options}) END")
    return [env.alias("_env"), long.alias("_long")]


def envelope_fields() -> list[Column]:
    return [
        F.expr("_env IS NOT NULL OR (_long IS NOT NULL AND _long._broken IS NULL)").alias("_readable"),
        F.expr("coalesce(try_variant_get(_env, '$.status', 'int'), try_cast(_long.status AS int))").alias("status"),
        F.expr("coalesce(try_variant_get(_env, '$.body', 'string'), _long.body)").alias("_body_text"),
    ]


def body_fields() -> list[Column]:
    return [F.expr("try_parse_json(_body_text)").alias("_body")]


def broken_part() -> Column:
    """Which part of a payload is no JSON, or null."""
    body = F.when(F.expr("_body_text IS NOT NULL AND _body IS NULL"), F.lit("body"))
    return F.when(~F.col("_readable"), F.lit("envelope")).otherwise(body).alias("broken")


def hourly_fields(variables: str = "hourly") -> list[Column]:
    """The ``hourly`` object as a map, the time axis, and one VARIANT array per requested variable."""
    return [
        F.expr("try_variant_get(body, '$.hourly', 'map<string,variant>')").alias("_hourly"),
    ]


def array_fields(variables: str = "hourly") -> list[Column]:
    return [
        F.expr("try_cast(try_element_at(_hourly, 'time') AS array<variant>)").alias("_times_v"),
        F.expr(
            f"transform({variables}, v -> try_cast(try_element_at(_hourly, v) AS array<variant>))"
        ).alias("_arrays"),
    ]


def _not_number(x: str) -> str:
    return (
        f"NOT (is_variant_null({x}) OR schema_of_variant({x}) IN {_NUMBER_TYPES} "
        f"OR schema_of_variant({x}) LIKE 'DECIMAL%')"
    )


def reason() -> Column:
    """First failing check, or null when the response is accepted."""
    bad_time = (
        f"NOT coalesce(schema_of_variant(t) = 'STRING' AND "
        f"rlike(variant_get(t, '$', 'string'), '{TIME_PATTERN}') AND "
        f"try_to_timestamp(variant_get(t, '$', 'string'), \"{TIME_FORMAT}\") IS NOT NULL, false)"
    )
    return F.expr(
        f"""
        CASE
          WHEN broken = 'envelope' THEN '{INVALID_JSON}'
          WHEN status IS NULL OR status <> 200 THEN '{HTTP_ERROR}'
          WHEN broken = 'body' THEN '{INVALID_JSON}'
          WHEN _hourly IS NULL THEN '{MISSING_HOURLY}'
          WHEN _times_v IS NULL OR _arrays IS NULL OR exists(_arrays, a -> a IS NULL) THEN '{MISSING_VARIABLE}'
          WHEN exists(_arrays, a -> size(a) <> size(_times_v)) THEN '{LENGTH_MISMATCH}'
          WHEN exists(_arrays, a -> exists(a, x -> {_not_number('x')})) THEN '{INVALID_JSON}'
          WHEN exists(_times_v, t -> {bad_time}) THEN '{INVALID_TIME}'
        END
        """
    ).alias("reason")


def measure_array(name: str, variables: str = "hourly") -> Column:
    """Values of one named variable as ``array<double>``; null when the request did not ask for it."""
    return F.expr(
        f"CASE WHEN array_contains({variables}, '{name}') "
        f"THEN try_variant_get(try_element_at(_hourly, '{name}'), '$', 'array<double>') END"
    )


def time_strings() -> Column:
    return F.expr("transform(_times_v, t -> variant_get(t, '$', 'string'))")


def local_to_utc(local_text: Column, zone: Column) -> Column:
    """A local ``YYYY-MM-DDTHH:MM`` wall-clock time in ``zone`` as a UTC instant.

    A repeated autumn time takes its earlier instant.  A time inside a
    spring-forward gap maps to the end of the gap (the transition instant),
    which is the instant of the gap's first local hour.  Requires a UTC session.
    """
    wall = F.try_to_timestamp(local_text, F.lit(TIME_FORMAT))
    instant = F.to_utc_timestamp(wall, zone)
    shown = F.from_utc_timestamp(instant, zone)
    # In a gap the clock shows later than asked for, by the length of the gap, which ended since.
    minutes = F.sequence(instant - (shown - wall), instant, F.expr("INTERVAL 1 MINUTE"))
    gap_end = F.array_min(F.filter(minutes, lambda m: F.from_utc_timestamp(m, zone) >= wall))
    return F.when(shown != wall, gap_end).otherwise(instant)
