"""The monthly mart of a stream of raw rows, kept current from changes alone.

The state of a location and month holds the value that counts for each of its hours, at most 744. A
new load therefore replaces what it revises and nothing else is read: neither the raw table nor the
mart, nor any other month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratus.functions.columns import nan_to_null
from stratus.operators import staging
from stratus.schemas import MART_COLUMNS, MART_SCHEMA

#: What the mart needs of an hour, in the order of the mart's columns.
VALUES = ["rain", "snowfall", "weather_code", "temperature_2m", "relative_humidity_2m"]
HOUR = np.dtype([("date", "<i8"), ("ingest_seq", "<i8"), *((v, "<f8") for v in VALUES)])


def newest_hours(hours: np.ndarray) -> np.ndarray:
    """Of each hour, the value of its latest load."""
    hours = hours[np.lexsort((hours["ingest_seq"], hours["date"]))]
    return hours[np.r_[hours["date"][1:] != hours["date"][:-1], np.ones(min(len(hours), 1), bool)]]


def month_row(hours: np.ndarray) -> list[float | None]:
    """Totals of rain and snow, the highest condition code, and mean temperature and humidity."""
    known = [hours[v][~np.isnan(hours[v])] for v in VALUES]
    return [float(how(x)) if len(x) else None for how, x in zip((np.sum, np.sum, np.max, np.mean, np.mean), known, strict=True)]


def changed_months(raw: DataFrame) -> DataFrame:
    """The mart rows that newly arrived raw rows change; ``raw`` is a stream."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.frombuffer(state.get[0], dtype=HOUR) if state.exists else np.zeros(0, dtype=HOUR)
        hours = before
        for batch in batches:
            new = np.zeros(len(batch), dtype=HOUR)
            for name in HOUR.names:
                new[name] = batch[name].to_numpy()
            hours = newest_hours(np.concatenate([hours, new]))
        if hours.tobytes() != before.tobytes():
            state.update((hours.tobytes(),))
            yield pd.DataFrame([[*key, *month_row(hours)]], columns=MART_COLUMNS).astype({c: "float64" for c in MART_COLUMNS[2:]})

    values = [F.coalesce(nan_to_null(v), F.lit(float("nan"))).alias(v) for v in VALUES]
    rows = staging.filter_valid(raw).select("location_id", F.date_trunc("month", "date").alias("date_month"), F.unix_micros("date").alias("date"), "ingest_seq", *values)
    months = rows.groupBy("location_id", "date_month").applyInPandasWithState(update, MART_SCHEMA, "hours binary", "update", GroupStateTimeout.NoTimeout)
    return months.select(*(nan_to_null(c).alias(c) if c in MART_COLUMNS[2:] else F.col(c) for c in MART_COLUMNS))
