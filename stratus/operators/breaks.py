"""Lasting jumps in the temperature series of a place."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = "location_id long, start_month date, end_month date, months long, change double"


def monthly_departures(staged: DataFrame) -> DataFrame:
    """Mean temperature of each month, less the mean of that calendar month over all years."""
    months = staged.groupBy("location_id", F.trunc("date", "month").alias("month")).agg(F.avg("temperature").alias("mean"))
    same = Window.partitionBy("location_id", F.month("month"))
    return months.select("location_id", "month", (F.col("mean") - F.avg("mean").over(same)).alias("value"))


def best_cuts(values: np.ndarray, shortest: int = 12) -> list[int]:
    """Where to cut a series so that its parts are level at the least cost; the first cut is 0.

    The cost is the sum of squared deviations from the parts' means, plus a penalty for each cut that
    grows with the variance of the series. Every way to cut it is covered. Of equally cheap ones,
    that with the fewest cuts counts.
    """
    n = len(values)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values**2)]
    penalty = 2 * np.log(max(n, 1)) * np.var(values)
    cost, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for end in [*range(shortest, n), n]:
        begin = np.arange(max(end - shortest, 0) + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + penalty
        near = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        best = near[np.argmin(cuts[near])]
        cost[end], cuts[end], last[end] = total[best], cuts[best] + 1, best
    found = [n]
    while found[-1]:
        found.append(int(last[found[-1]]))
    return found[:0:-1]


def series_breaks(staged: DataFrame, shortest: int = 12) -> DataFrame:
    """The level stretches of each place's monthly temperatures, and the jump before each.

    ``staged`` has one row per ``location_id`` and ``date``. A series has a value a month, so one
    place always fits into a task.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        values = series["value"].to_numpy()
        begin = best_cuts(values, shortest)
        end = [*begin[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(begin, end, strict=True)])
        months = series["month"].to_numpy()
        return pd.DataFrame(
            {
                "location_id": series["location_id"].iloc[0],
                "start_month": months[begin],
                "end_month": months[np.array(end) - 1],
                "months": np.diff([*begin, len(values)]),
                "change": [None, *np.diff(means)],
            }
        )

    return monthly_departures(staged).groupBy("location_id").applyInPandas(cut, SEGMENTS)
