"""Lasting shifts in a metric's level, found by an exact search over its whole history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS = 288
PENALTY = 0.05
FLAT = 1e-9


def best_cuts(values: np.ndarray, min_rows: int, penalty: float) -> list[int]:
    """Where to cut ``values`` into levels of at least ``min_rows`` at the least cost.

    The cost is the squared distance from each level's mean, plus ``penalty`` times
    that distance without cuts for every cut. Of equal ways the one with fewest cuts
    wins, then that with the earliest. Running sums give the cost of any level at once.
    """
    n = len(values)
    if n < 2 * min_rows or np.ptp(values) < FLAT:
        return []
    centred = values - values.mean()
    sums = np.concatenate(([0.0], np.cumsum(centred)))
    squares = np.concatenate(([0.0], np.cumsum(centred ** 2)))
    whole = squares[-1]
    # From the end: the least cost, and the fewest cuts and next cut that reach it, of the rows from i on.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - min_rows, -1, -1):
        ends = np.append(np.arange(start + min_rows, n - min_rows + 1), n)
        level = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = level + cost[ends] + penalty * whole * (ends < n)
        number = cuts[ends] + (ends < n)
        equal = total <= total.min() + 1e-12 * whole
        chosen = np.flatnonzero(equal & (number == number[equal].min()))[0]
        cost[start], cuts[start], following[start] = total[chosen], number[chosen], ends[chosen]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def level_shifts(series: DataFrame, min_rows: int = MIN_ROWS, penalty: float = PENALTY, keys=()) -> DataFrame:
    """Each series' levels: first and last bucket, rows, mean and shift from the level before.

    The time of day is taken out first. A series has at most one row per bucket of its
    history, so each is searched whole; series are spread over the tasks.
    """
    names = [*keys, "metric"]
    known = series.where("value IS NOT NULL")
    slot, whole = Window.partitionBy(*names, "slot"), Window.partitionBy(*names)
    adjusted = F.col("value") - F.avg("value").over(slot) + F.avg("value").over(whole)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        values = rows["adjusted"].to_numpy()
        bounds = [0, *best_cuts(values, min_rows, penalty), len(values)]
        parts = list(zip(bounds, bounds[1:]))
        means = np.array([values[a:b].mean() for a, b in parts])
        return pd.DataFrame({
            **{name: [rows[name].iloc[0]] * len(parts) for name in names},
            "start_ts": [rows["ts"].iloc[a] for a, _ in parts], "end_ts": [rows["ts"].iloc[b - 1] for _, b in parts],
            "rows": [b - a for a, b in parts], "level": means, "shift": [None, *np.diff(means)]})

    kinds = ", ".join(f"{name} {series.schema[name].dataType.simpleString()}" for name in names)
    return (known.select(*names, "ts", adjusted.alias("adjusted")).groupBy(*names)
            .applyInPandas(cut, f"{kinds}, start_ts timestamp, end_ts timestamp, rows long, level double, shift double"))
