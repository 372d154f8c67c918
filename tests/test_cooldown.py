"""Repeated alerts are held back for a while after one was sent."""

import datetime as dt

from kpiwatch.plans.alerting import hold_back_repeats

START = dt.datetime(2026, 2, 20)


def sent(spark, quarters, cooldown):
    at = [START + dt.timedelta(minutes=15 * q) for q in quarters]
    alerts = spark.createDataFrame([(t, m, t, 1.0, 1) for t in at for m in ("views", "likes")],
                                   "run_ts timestamp, metric string, ts timestamp, value double, score int")
    rows = hold_back_repeats(alerts, cooldown).where("metric = 'views'").orderBy("run_ts").collect()
    return [r.sent for r in rows], [r.last_sent_ts for r in rows]


def test_a_lasting_outage_is_reported_again(spark):
    decided, last = sent(spark, range(11), 4)
    assert [i for i, s in enumerate(decided) if s] == [0, 5, 10]
    assert last[0] is None and last[5] == START and last[6] == START + dt.timedelta(minutes=75)


def test_time_counts_and_no_cooldown_sends_all(spark):
    assert sent(spark, [0, 4, 9], 4)[0] == [True, False, True]
    assert all(sent(spark, range(5), 0)[0])
