"""The replayed alert check equals running the check at each past time."""

import datetime as dt

from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.plans import alerting as A

from tests.conftest import sf_dir


def test_backtest_equals_single_runs_across_midnight(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.01"))
    last = "2026-02-22 00:20:00"
    got = {(r["run_ts"], r["metric"]): (r["ts"], r["value"], r["score"])
           for r in A.alert_backtest(feed, msgs, last, runs=3).collect()}
    runs = {k[0] for k in got}
    assert runs == {dt.datetime(2026, 2, 22, 0, 0), dt.datetime(2026, 2, 21, 23, 45),
                    dt.datetime(2026, 2, 21, 23, 30)}
    for run_ts in runs:
        as_of = run_ts + dt.timedelta(minutes=15)
        single = D.alert_scores(B.metric_series(feed, msgs, as_of)).collect()
        assert len(single) == 9
        for r in single:
            assert got[(run_ts, r["metric"])] == (r["ts"], r["value"], r["score"])


def test_threshold_sweep_laws(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.01"))
    rows = A.threshold_sweep(feed, msgs, "2026-02-22 13:07:00", runs=8).collect()
    assert len(rows) == 16 * 9
    by = {(r["k_sigma"], r["k_iqr"], r["metric"]): r for r in rows}
    for (ks, ki, m), r in by.items():
        assert max(r["sigma_alerts"], r["iqr_alerts"]) <= r["alerts"] <= r["sigma_alerts"] + r["iqr_alerts"]
        assert r["alerts"] <= 8
        for ks2 in A.SWEEP_K_SIGMA:
            if ks2 > ks:
                assert by[(ks2, ki, m)]["sigma_alerts"] <= r["sigma_alerts"]
                assert by[(ks2, ki, m)]["alerts"] <= r["alerts"]
        for ki2 in A.SWEEP_K_IQR:
            if ki2 > ki:
                assert by[(ks, ki2, m)]["iqr_alerts"] <= r["iqr_alerts"]
                assert by[(ks, ki2, m)]["alerts"] <= r["alerts"]
    default = {r["metric"]: r["alerts"] for r in rows if (r["k_sigma"], r["k_iqr"]) == (2.0, 1.5)}
    replay = A.alert_backtest(feed, msgs, "2026-02-22 13:07:00", runs=8)
    counted = {r["metric"]: r["n"] for r in replay.groupBy("metric")
               .agg(F.count_if(F.col("score") > 0).alias("n")).collect()}
    assert default == counted
