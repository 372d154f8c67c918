"""Joint anomalies against numpy, and a break that no single metric shows."""

import datetime as dt

import numpy as np
import pytest

from kpiwatch import jobs
from kpiwatch.operators.detector import SERIES_DECOMPOSITION_SQL
from kpiwatch.operators.joint import joint_anomalies

from tests.conftest import duck_rows, sf_dir

START = dt.datetime(2026, 1, 1)


def residuals(spark, columns):
    """Residual rows from one list of values per metric."""
    rows = [(m, START + dt.timedelta(minutes=15 * i), None if v is None else float(v))
            for m, values in columns.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, residual double")


def distances(df, columns):
    return [r.distance for r in joint_anomalies(df, metrics=tuple(columns)).orderBy("ts").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_numpy(spark, folder):
    cols, rows = duck_rows(sf_dir(folder), SERIES_DECOMPOSITION_SQL)
    series = {}
    for row in rows:
        r = dict(zip(cols, row))
        if r["residual"] is not None:
            series.setdefault(r["metric"], {})[r["ts"]] = r["residual"]
    times = sorted(set.intersection(*map(set, series.values())))
    x = np.array([[series[m][t] for m in series] for t in times])
    x -= x.mean(axis=0)
    expected = np.sqrt(np.einsum("ij,jk,ik->i", x, np.linalg.pinv(np.cov(x.T), rcond=1e-13), x))
    found = jobs.joint_anomalies(spark, sf_dir(folder)).orderBy("ts").collect()
    assert [r.ts for r in found] == times
    assert np.allclose([r.distance for r in found], expected, rtol=1e-6)
    assert [r.anomalous for r in found] == [r.distance > 5.28 for r in found]


def test_finds_a_break_between_metrics_that_each_stay_in_range(spark):
    rng = np.random.default_rng(1)
    views = rng.normal(size=400)
    likes = views + 0.05 * rng.normal(size=400)
    views[200], likes[200] = 1.0, -1.0
    columns = {"views": views, "likes": likes}
    found = distances(residuals(spark, columns), columns)
    assert np.argmax(found) == 200 and found[200] > 5.28 and sorted(found)[-2] < 5.28


def test_constant_repeated_and_missing_metrics_change_nothing(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 60))
    plain = distances(residuals(spark, {"a": a, "b": b}), "ab")
    more = {"a": a, "b": 1000 * b, "c": a - 3 * b, "d": [7] * 60, "e": [None] * 60}
    assert np.allclose(distances(residuals(spark, more), more), plain)
    assert np.isclose(np.square(plain).sum(), 59 * 2)
    assert distances(residuals(spark, {"a": [1, 1, 1]}), "a") == [0, 0, 0]
    assert distances(residuals(spark, {"a": [5]}), "a") == [0]
    assert distances(residuals(spark, {"a": [None]}), "a") == []
