"""The seasonal detector on small hand-built series."""

import datetime as dt
import math

import pytest

from kpiwatch.operators import detector as D

BASE = [10, 20, 12, 22, 11, 21, 13, 23, 12, 22, 14]


def series(spark, values, step_hours=12, metric="m"):
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i, v in enumerate(values):
        ts = t0 + dt.timedelta(hours=step_hours * i)
        rows.append((metric, ts, ts.strftime("%H:%M"), None if v is None else float(v)))
    return spark.createDataFrame(rows, "metric string, ts timestamp, slot string, value double")


@pytest.mark.parametrize("v,residual,sigma,q25,q75,score", [
    (24, 0.0, 0.5196, 0.0, 0.3, 0),
    (28, 1.6667, 0.7767, -0.3333, 0.6, 1),
    (60, 15.0, 5.2221, -3.0, 0.6, 2),
    (0, -10.0, 3.5029, -0.15, 2.0, 2),
])
def test_two_slot_series(spark, v, residual, sigma, q25, q75, score):
    fitted = D.fit(series(spark, BASE + [v]), period=2)
    last = D.latest_point(fitted).collect()[0]
    assert last["residual"] == pytest.approx(residual, abs=1e-4)
    assert last["sigma"] == pytest.approx(sigma, abs=1e-4)
    assert last["q25"] == pytest.approx(q25, abs=1e-4)
    assert last["q75"] == pytest.approx(q75, abs=1e-4)
    assert last["flags"] == score
    scores = D.alert_scores(series(spark, BASE + [v]), period=2).collect()
    assert [r["score"] for r in scores] == [score]


def test_trend_and_season_of_the_spike(spark):
    fitted = D.fit(series(spark, BASE + [60]), period=2).orderBy("ts").collect()
    trend = [r["trend"] for r in fitted]
    assert trend[0] is None
    assert trend[1:] == pytest.approx([15, 16, 17, 16.5, 16, 17, 18, 17.5, 17, 18, 37])
    seasonal = sorted({round(r["seasonal"], 6) for r in fitted})
    assert seasonal == pytest.approx([-4.6, 8.0])


@pytest.mark.parametrize("value", [5.0, 0.21])
def test_flat_series_never_alerts(spark, value):
    out = D.alert_scores(series(spark, [value] * 12, step_hours=1), period=4).collect()
    assert out[0]["score"] == 0


def test_short_series_has_no_trend_and_scores_zero(spark):
    fitted = D.fit(series(spark, [1, 2, 3], step_hours=1), period=4).collect()
    assert all(r["trend"] is None for r in fitted)
    assert D.alert_scores(series(spark, [1, 2, 3], step_hours=1), period=4).collect()[0]["score"] == 0


def test_undefined_value_keeps_trend_null_for_a_period(spark):
    vals = [1, 2, 3, 4, None, 5, 6, 7, 8, 9]
    fitted = D.fit(series(spark, vals, step_hours=1), period=3).orderBy("ts").collect()
    trend = [r["trend"] for r in fitted]
    assert trend[4:7] == [None, None, None]
    assert trend[7] == pytest.approx(6.0)


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([("m", float(x)) for x in (1, 2, 3, 4)], "metric string, residual double")
    row = D.residual_spread(df).collect()[0]
    assert (row["q25"], row["q75"]) == (1.75, 3.25)
    assert row["n"] == 4 and math.isclose(row["sigma"], 1.2909944, rel_tol=1e-6)


def test_series_do_not_affect_each_other(spark):
    a = series(spark, BASE + [60], metric="a")
    b = series(spark, [5] * 12, metric="b")
    both = {r["metric"]: r["score"] for r in D.alert_scores(a.unionByName(b), period=2).collect()}
    alone = D.alert_scores(a, period=2).collect()[0]["score"]
    assert both == {"a": alone, "b": 0}


def test_residuals_sum_to_zero_per_slot(spark):
    fitted = D.fit(series(spark, BASE + [60]), period=2)
    sums = fitted.groupBy("slot").agg({"residual": "sum"}).collect()
    assert all(abs(r[1]) < 1e-9 for r in sums)


def test_series_tail_keeps_newest_rows(spark):
    fitted = D.fit(series(spark, list(range(20)), step_hours=1), period=2)
    tail = D.series_tail(fitted, periods=3, period=2).collect()
    assert len(tail) == 6
    assert min(r["value"] for r in tail) == 14.0
    assert len(D.series_tail(fitted, periods=30, period=2).collect()) == 20


def test_trend_counts_rows_not_time_across_a_gap(spark):
    t0 = dt.datetime(2026, 1, 1)
    times = [t0 + dt.timedelta(minutes=15 * i) for i in (0, 1, 2, 10, 11)]
    rows = [("m", t, t.strftime("%H:%M"), float(v)) for t, v in zip(times, (1, 2, 3, 4, 5))]
    df = spark.createDataFrame(rows, "metric string, ts timestamp, slot string, value double")
    trend = [r["trend"] for r in D.rolling_trend(df, period=3).orderBy("ts").collect()]
    assert trend == [None, None, 2.0, 3.0, 4.0]


def test_season_slots_are_those_of_the_profile(spark):
    series = spark.createDataFrame([("m", "00:00", 1.0), ("m", "00:15", 2.0), ("m", "00:00", 3.0), ("n", "00:30", None)],
                                   "metric string, slot string, detrended double")
    profile = D.seasonal_profile(series).select("metric", "slot")
    assert sorted(D.season_slots(series).collect()) == sorted(profile.collect()) and profile.count() == 3
