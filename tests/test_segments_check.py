"""The alert check per traffic source and OS equals the plain check on that segment's rows."""

from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.operators import buckets, detector

from tests.conftest import sf_dir


def test_each_segment_is_scored_from_its_own_rows(spark):
    folder = sf_dir("sf0.01")
    found = jobs.segment_alert_scores(spark, folder).collect()
    feed, messages = jobs.read_logs(spark, folder)
    for source, os in (("ads", "iOS"), (None, "Android")):
        own = F.col("source").eqNullSafe(F.lit(source)) & F.col("os").eqNullSafe(F.lit(os))
        series = buckets.metric_series(feed.where(own), messages.where(own), jobs.ALERT_AS_OF)
        expected = detector.alert_scores(series).select("metric", "ts", "value", "score").collect()
        assert expected
        assert sorted(map(tuple, expected)) == sorted(
            tuple(r)[2:] for r in found if (r.source, r.os) == (source, os))
