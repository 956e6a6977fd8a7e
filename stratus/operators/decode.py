"""Decode landed archive responses into raw hourly rows.

JSON responses are triaged (accepted, or rejected with one reason) and
accepted ones are exploded into one row per time entry.  Positional blocks
are checked against their request's variable list and exploded into one row
per time step.  Both run as built-in expressions; the only shuffle is the
join with the requests that say which variables a response carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import payload as P
from stratus.functions.columns import nan_to_null
from stratus.operators.answers import PARSED_COLUMNS, parse_answers
from stratus.schemas import MEASURES

POSITIONAL_MEASURES = [*MEASURES, "sunshine_duration"]


def with_requests(landed: DataFrame, requests: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach request columns by ``request_id``.

    Inner by default: a landing without a planned request is not decodable.
    Adaptive execution turns this into a broadcast join when the requests
    side turns out small (a single run date), else both sides shuffle once.
    """
    return landed.join(requests.select("request_id", *columns), "request_id", how)


def triage(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and ``entries`` plus the parsed hourly arrays.

    ``responses`` must carry the request's ``hourly`` list, and either ``payload``
    or what ``parse_answers`` makes of it, as stored answers do.
    """
    parsed = parse_answers(responses)
    keep = [c for c in parsed.columns if c not in PARSED_COLUMNS]
    objects = parsed.select(*keep, "broken", "status", *P.hourly_fields())
    arrays = objects.select(*keep, "broken", "status", "_hourly", *P.array_fields())
    # ``_task`` (spark_partition_id, non-deterministic) keeps filters on
    # ``reason`` above this projection: pushed below it they would be
    # rewritten onto the raw payload and re-parse the JSON once per reference.
    judged = arrays.select(*keep, "status", "_hourly", "_times_v", P.reason(), F.spark_partition_id().alias("_task"))
    return judged.withColumn("entries", F.when(F.col("reason").isNull(), F.size("_times_v")))


def accepted(triaged: DataFrame) -> DataFrame:
    """Accepted responses; the filter stays above the parse (see ``triage``)."""
    return triaged.filter(F.col("reason").isNull() & (F.col("_task") >= 0)).drop("_task")


def rejected(triaged: DataFrame) -> DataFrame:
    """Rejected responses with their reason; the filter stays above the parse."""
    return triaged.filter(F.col("reason").isNotNull() & (F.col("_task") >= 0)).drop("_task")


def triage_report(triaged: DataFrame) -> DataFrame:
    """One row per response: status, reason and number of hourly entries."""
    return triaged.select("response_id", "request_id", "status", "reason", F.col("entries").cast("int").alias("entries"))


def utc_instants(zone: Column) -> Column:
    """The time axis of a triaged response as UTC instants."""
    return F.transform(P.time_strings(), lambda t: P.local_to_utc(t, zone))


def accepted_arrays(
    triaged: DataFrame, id_cols: Sequence[str], zone_col: str = "timezone", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Accepted responses reduced to their time axis and one ``array<double>`` per measure."""
    return accepted(triaged).select(
        *id_cols,
        F.col(zone_col).alias("_zone"),
        P.time_strings().alias("_times"),
        *[P.measure_array(m).alias(f"_a_{m}") for m in measures],
    )


def explode_arrays(arrays: DataFrame, id_cols: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per time entry: 0-based ``hour_index``, UTC ``date`` and the measures by name."""
    # Times are converted before the explode: what follows it must stay in generated code, or every
    # exploded row is copied with all arrays.
    instants = F.transform("_times", lambda t: P.local_to_utc(t, F.col("_zone")))
    exploded = arrays.select(
        *id_cols, *[f"_a_{m}" for m in measures], F.posexplode(instants).alias("hour_index", "_time")
    )
    return exploded.select(
        *id_cols,
        F.col("hour_index").cast("int").alias("hour_index"),
        F.col("_time").alias("date"),
        *[F.get(F.col(f"_a_{m}"), F.col("hour_index")).alias(m) for m in measures],
    )


def explode_accepted(
    triaged: DataFrame, id_cols: Sequence[str], zone_col: str = "timezone", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """One row per time entry of each accepted response, measures by name, UTC dates."""
    return explode_arrays(accepted_arrays(triaged, id_cols, zone_col, measures), id_cols, measures)


def variable_rows(triaged: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row per time entry and requested variable of each accepted response, whatever its name.

    Rejected responses stay as one row with their ``reason`` and no ``variable``, so that one write
    can land both.
    """
    fine = F.col("reason").isNull()
    per_variable = triaged.select(
        *id_cols,
        "reason",
        "_hourly",
        F.when(fine, utc_instants(F.col("timezone"))).alias("_times"),
        F.explode_outer(F.when(fine, F.array_distinct("hourly"))).alias("variable"),
    )
    values = F.expr("try_variant_get(try_element_at(_hourly, variable), '$', 'array<double>')")
    zipped = per_variable.select(*id_cols, "reason", "variable", F.arrays_zip("_times", values.alias("_values")).alias("_entries"))
    entries = zipped.select(*id_cols, "reason", "variable", F.posexplode_outer("_entries").alias("hour_index", "_entry"))
    return entries.filter("reason IS NOT NULL OR hour_index IS NOT NULL").select(
        *id_cols, "reason", "variable", "hour_index", F.col("_entry._times").alias("date"), F.col("_entry._values").alias("value")
    )


def arrays_or_reason(triaged: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Every response with its ``reason``, or with its instants and one array per measure."""
    fine = F.col("reason").isNull()
    return triaged.select(
        *id_cols,
        "reason",
        F.when(fine, utc_instants(F.col("timezone"))).alias("_times"),
        *[F.when(fine, P.measure_array(m)).alias(f"_a_{m}") for m in MEASURES],
    )


def latest_or_rejected(answers: DataFrame, problem: str, order: Sequence[str]) -> DataFrame:
    """Of each request's usable answers the one highest in ``order``, and every answer with a ``problem``."""
    newest = [F.col(c).desc() for c in order]
    w = Window.partitionBy("request_id").orderBy(F.col(problem).isNull().desc(), *newest)
    ranked = answers.withColumn("_rank", F.row_number().over(w))
    return ranked.filter((F.col("_rank") == 1) | F.col(problem).isNotNull()).drop("_rank")


def hourly_or_reason(triaged: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Hourly rows of accepted responses, and one row with its ``reason`` for each rejected one."""
    return entries_or_reason(arrays_or_reason(triaged, id_cols), id_cols)


def entries_or_reason(arrays: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row for each instant of ``arrays_or_reason``; responses with a reason stay as one row."""
    rows = arrays.select(*id_cols, "reason", *[f"_a_{m}" for m in MEASURES], F.posexplode_outer("_times").alias("hour_index", "date"))
    return rows.filter("reason IS NOT NULL OR hour_index IS NOT NULL").select(
        *id_cols, "reason", "hour_index", "date", *[F.get(F.col(f"_a_{m}"), F.col("hour_index")).alias(m) for m in MEASURES]
    )


def decode_json_hourly(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every accepted JSON response as hourly rows, whatever kind of request it answers."""
    triaged = triage(with_requests(responses, requests, ["hourly", "timezone"]))
    return explode_accepted(triaged, ["response_id"])


# --- positional blocks -------------------------------------------------------------------


def outcome_of(triaged: DataFrame) -> DataFrame:
    """Every response with ``outcome`` = its reason, or ``ok`` when accepted."""
    return triaged.select("*", F.coalesce(F.col("reason"), F.lit(P.OK)).alias("outcome")).drop("_task")


def step_count() -> Column:
    """Steps ``time_start + i * interval`` below ``time_end``; none for an empty or reversed range."""
    span = F.col("time_end") - F.col("time_start")
    step = F.col("interval_seconds")
    return F.when((span > 0) & (step > 0), F.floor((span + step - 1) / step)).otherwise(0).cast("int")


def block_problem() -> Column:
    """Why a block cannot be decoded against its request, or null when it can."""
    n = F.col("_steps")
    return (
        F.when(F.size("variables") != F.size("hourly"), F.lit("variable_count"))
        .when(~F.forall("variables", lambda a: a.isNotNull() & (F.size(a) == n)), F.lit("length_mismatch"))
    )


def check_blocks(blocks: DataFrame, requests: DataFrame, request_cols: Sequence[str] = ("hourly",)) -> DataFrame:
    """Blocks with their request's columns, step count and ``problem`` (null when valid)."""
    joined = with_requests(blocks, requests, list(dict.fromkeys(["hourly", *request_cols])))
    with_steps = joined.withColumn("_steps", step_count())
    return with_steps.withColumn("problem", block_problem())


def latest_valid_block(checked: DataFrame) -> DataFrame:
    """Per request, the valid block with the highest ``block_id``.

    Ranked on block rows before exploding, so the shuffle moves each block once.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("block_id").desc())
    valid = checked.filter(F.col("problem").isNull())
    return valid.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def explode_blocks(checked: DataFrame, id_cols: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per time step; a measure comes from the array at its position in the request's list.

    With ``reason`` among the id columns, a block that has one stays as a single row without a step.
    """
    usable = F.col("problem").isNull() & (F.col("_steps") > 0)
    steps = F.when(usable, F.sequence(F.lit(0), F.col("_steps") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    with_rejects = "reason" in id_cols
    step = (F.explode_outer if with_rejects else F.explode)(steps).alias("hour_index")
    exploded = checked.select(*id_cols, "hourly", "variables", "time_start", "interval_seconds", step)
    if with_rejects:
        exploded = exploded.filter("reason IS NOT NULL OR hour_index IS NOT NULL")
    cols = []
    for m in measures:
        pos = F.array_position("hourly", m).cast("int")
        value = F.get(F.get(F.col("variables"), pos - 1), F.col("hour_index"))
        cols.append(F.when(pos > 0, nan_to_null(value)).alias(m))
    date = F.timestamp_seconds(F.col("time_start") + F.col("hour_index").cast("long") * F.col("interval_seconds"))
    return exploded.select(*id_cols, "hour_index", date.alias("date"), *cols)


def decode_positional(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Every decodable block, any resolution, duplicates included: one row per step."""
    checked = check_blocks(blocks, requests).filter(F.col("problem").isNull())
    return explode_blocks(checked, ["block_id"], POSITIONAL_MEASURES)


def response_metadata(blocks: DataFrame) -> DataFrame:
    """Location metadata each positional response reports, one row per block."""
    return blocks.select(
        "block_id",
        "request_id",
        "latitude",
        "longitude",
        nan_to_null("elevation").alias("elevation"),
        "timezone",
        "timezone_abbreviation",
        "utc_offset_seconds",
    )
