"""Approximate estimators stay within their stated error bounds."""

from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.operators import kpis as K

from tests.conftest import sf_dir

AS_OF = "2026-02-22 13:07:00"


def test_daily_dau_estimates_within_five_percent(spark):
    data = sf_dir("sf0.1")
    feed, msgs = jobs.read_logs(spark, data)
    est = {str(r["event_date"]): r for r in K.dau_approx_daily(feed, msgs, "2026-02-22").collect()}
    exact_f = {str(r["event_date"]): r["dau"] for r in K.feed_daily_kpis(feed, "2026-02-22").collect()}
    exact_m = {str(r["event_date"]): r["dau"] for r in K.message_daily_kpis(msgs, "2026-02-22").collect()}
    assert set(est) == set(exact_f) | set(exact_m)
    for d, r in est.items():
        assert abs(r["feed_dau"] - exact_f.get(d, 0)) <= 0.05 * exact_f.get(d, 0)
        assert abs(r["message_dau"] - exact_m.get(d, 0)) <= 0.05 * exact_m.get(d, 0)


def test_repeated_rows_do_not_change_estimates(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.01"))
    a = sorted(tuple(r) for r in K.dau_approx_daily(feed, msgs, "2026-02-22").collect())
    b = sorted(tuple(r) for r in K.dau_approx_daily(feed.unionByName(feed), msgs, "2026-02-22").collect())
    assert a == b


def test_bucket_user_estimates_within_bounds(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.1"))
    est = {(r["service"], r["ts"]): r["users"] for r in B.bucket_users_approx(feed, msgs, AS_OF).collect()}
    exact = {("feed", r["ts"]): r["feed_users"] for r in B.feed_buckets(feed, AS_OF).collect()}
    exact.update({("messages", r["ts"]): r["message_users"] for r in B.message_buckets(msgs, AS_OF).collect()})
    assert est.keys() == exact.keys()
    for k, v in est.items():
        x = exact[k]
        assert abs(v - x) <= (0.05 * x if x >= 100 else 5)


def test_approximate_quartiles_within_rank_error(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.01"))
    dec = D.decompose(B.metric_series(feed, msgs, AS_OF))
    approx = {r["metric"]: r for r in D.residual_quartiles_approx(dec).collect()}
    residuals = (dec.where(F.col("residual").isNotNull()).groupBy("metric")
                 .agg(F.sort_array(F.collect_list("residual")).alias("r")).collect())
    assert {r["metric"] for r in residuals} == set(approx)
    for row in residuals:
        vals, n = row["r"], len(row["r"])
        for p, col in ((0.25, "q25"), (0.75, "q75")):
            lo = vals[max(0, min(n - 1, int((p - 0.01) * n)))]
            hi = vals[max(0, min(n - 1, int((p + 0.01) * n) + 1))]
            assert lo <= approx[row["metric"]][col] <= hi
