"""False-alarm control against a sorted single-machine version."""

import math

import numpy as np
import pytest

from kpiwatch import jobs
from kpiwatch.operators.buckets import CITY_SERIES_SQL
from kpiwatch.operators.detector import scores_sql
from kpiwatch.operators.many_series import control_false_alarms

from tests.conftest import duck_rows, sf_dir


def passing(p, rate=0.05):
    """Which p-values pass, by sorting them all."""
    ordered = np.sort(p)
    last = np.searchsorted(ordered, ordered, side="right")
    good = ordered[ordered <= rate * last / len(p)]
    return p <= (good.max() if len(good) else -1)


@pytest.mark.parametrize("signals,places", [(0, 17), (300, 17), (30_000, 17), (30_000, 3)])
def test_equals_sorting_all_of_100_000_series(spark, signals, places):
    rng = np.random.default_rng(signals)
    p = np.round(rng.random(100_000), places)
    p[:signals] = np.round(p[:signals] ** 6, places)
    rows = spark.createDataFrame([(i, float(x)) for i, x in enumerate(p)], "id int, p_value double")
    found = {r.id: r.alert for r in control_false_alarms(rows).collect()}
    assert [found[i] for i in range(len(p))] == passing(p).tolist()


def test_no_series_and_no_small_value(spark):
    rows = spark.createDataFrame([(0.4,), (1.0,)], "p_value double")
    assert [r.alert for r in control_false_alarms(rows).collect()] == [False, False]
    assert control_false_alarms(rows.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cities(spark, folder):
    fitted = scores_sql(CITY_SERIES_SQL, keys=("city",))
    _, rows = duck_rows(sf_dir(folder), f"SELECT city, metric, ts, value, residual / sigma FROM ({fitted}) "
                                        "WHERE sigma > 1e-9 AND residual IS NOT NULL")
    p = np.array([math.erfc(abs(r[4]) / math.sqrt(2)) for r in rows])
    expected = {r[:2]: (*r[2:4], x, a) for r, x, a in zip(rows, p, passing(p))}
    found = {(r.city, r.metric): r for r in jobs.city_alerts(spark, sf_dir(folder)).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    for key, (ts, value, chance, alert) in expected.items():
        r = found[key]
        assert (r.ts, r.alert) == (ts, alert)
        assert r.value == pytest.approx(value) and r.p_value == pytest.approx(chance, rel=1e-6)
