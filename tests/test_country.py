"""The per-country alert check: countries are independent series."""

from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.plans import alerting as A
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D

from tests.conftest import sf_dir

AS_OF = "2026-02-22 13:07:00"


def test_countries_do_not_affect_each_other_and_one_country_equals_the_plain_check(spark):
    feed, msgs = jobs.read_logs(spark, sf_dir("sf0.01"))
    country = feed.groupBy("country").count().orderBy(F.desc("count"), "country").first()["country"]
    everyone = {r["metric"]: (r["ts"], r["value"], r["score"])
                for r in A.country_alert_scores(feed, msgs, AS_OF).collect() if r["country"] == country}
    f1, m1 = feed.where(F.col("country") == country), msgs.where(F.col("country") == country)
    alone = {r["metric"]: (r["ts"], r["value"], r["score"])
             for r in A.country_alert_scores(f1, m1, AS_OF).collect()}
    plain = {r["metric"]: (r["ts"], r["value"], r["score"])
             for r in D.alert_scores(B.metric_series(f1, m1, AS_OF)).collect()}
    assert everyone == alone == plain
    assert len(plain) == 9
