"""Level shifts against a search through all possible cuts."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from kpiwatch.operators.levels import best_cuts, level_shifts


def all_cuts(values, min_rows, penalty):
    def cost(cuts):
        parts = np.split(values, cuts)
        if min(map(len, parts)) < min_rows:
            return np.inf
        whole = ((values - values.mean()) ** 2).sum()
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * whole * len(cuts)

    ways = [c for n in range(4) for c in combinations(range(1, len(values)), n)]
    costs = [cost(c) for c in ways]
    least = min(costs)
    return list(next(c for c, x in zip(ways, costs) if x <= least + 1e-9))


@pytest.mark.parametrize("seed", range(12))
def test_equals_a_search_through_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 5, 4), rng.integers(2, 7, 4)) + rng.integers(0, 2, 1)[0] * rng.normal(size=1)
    values = values + rng.choice([0, 0.4]) * rng.normal(size=len(values))
    assert best_cuts(values, 3, 0.05) == all_cuts(values, 3, 0.05)


def test_series_are_cut_apart_from_their_daily_rhythm(spark):
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(24 * 12):
        ts = start + dt.timedelta(hours=i)
        rhythm = 10.0 * (i % 24)
        rows.append(("moved", ts, f"{i % 24:02d}:00", rhythm + (5 if i >= 24 * 7 else 0)))
        rows.append(("flat", ts, f"{i % 24:02d}:00", rhythm))
        rows.append(("gaps", ts, f"{i % 24:02d}:00", None if i % 2 else 1.0))
    series = spark.createDataFrame(rows, "metric string, ts timestamp, slot string, value double")
    found = {(r.metric, r.start_ts): r for r in level_shifts(series, min_rows=48).collect()}
    moved = start + dt.timedelta(days=7)
    assert set(found) == {("moved", start), ("moved", moved), ("flat", start), ("gaps", start)}
    assert found["moved", moved]["shift"] == pytest.approx(5)
    assert found["moved", start]["shift"] is None and found["gaps", start]["rows"] == 144
