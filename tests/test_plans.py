"""Plan shape: time filters reach the scan, only needed columns are read, no Python UDFs."""

import re

import pytest

from kpiwatch import jobs

from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feed_daily_kpis", "feed_buckets_15m", "alert_scores", "cube_shares",
                                  "report_line_points", "threshold_sweep", "country_alert_scores"])
def test_time_filter_pushed_and_no_python(spark, name):
    text = plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text
    for udf in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert udf not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.feed_daily_kpis(spark, sf_dir("sf0.001")))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "user_id" in schema and "action" in schema and "time" in schema
    for unused in ("city", "country", "post_id", "age", "gender"):
        assert unused not in schema


def test_one_shuffle_on_the_series_key_serves_every_detector_window(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.alert_scores(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning\(metric#\d+, \d+\)", text)) == 1
    assert text.count("Window [") >= 4


def test_day_over_day_reads_the_log_once(spark):
    assert plan(jobs.message_kpi_change(spark, sf_dir("sf0.001"))).count("FileScan") == 1


def test_lateness_shuffles_no_payloads(spark):
    text = plan(jobs.late_arrivals(spark, sf_dir("sf0.001")))
    assert "SortAggregate" not in text
