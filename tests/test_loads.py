"""Loading raw logs: accepted rows unchanged, rejected rows quarantined, reruns idempotent."""

from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

from kpiwatch.sources.loads import load_feed_log, load_message_log, log_path, quarantine_path

from tests.builders import feed_rows, message_rows
from tests.conftest import sf_dir


def test_feed_load_rerun_replaces_partitions(spark, tmp_path):
    data = sf_dir("odd")
    root = str(tmp_path / "feed")
    first = jobs.feed_log_load(spark, data, work_dir=root).count()
    again = jobs.feed_log_load(spark, data, work_dir=root)
    assert again.count() == first
    raw = spark.read.schema(FEED_SCHEMA).parquet(f"{data}/feed_actions.parquet")
    bad = raw.where(~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))).count()
    assert first + bad == raw.count()
    quarantine = spark.read.parquet(quarantine_path(root))
    assert quarantine.count() == bad
    assert {r["reason"] for r in quarantine.select("reason").distinct().collect()} <= {"bad_action", "no_time"}


def test_message_load_sets_aside_rows_without_sender(spark, tmp_path):
    data = sf_dir("odd")
    root = str(tmp_path / "msg")
    loaded = jobs.message_log_load(spark, data, work_dir=root)
    raw = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data}/message_actions.parquet")
    assert loaded.count() == raw.where(F.col("user_id").isNotNull()).count()
    q = spark.read.parquet(quarantine_path(root))
    assert q.count() == raw.where(F.col("user_id").isNull()).count()
    assert {r["reason"] for r in q.select("reason").distinct().collect()} == {"no_sender"}


def test_load_keeps_values_exactly(spark, tmp_path):
    feed = feed_rows(spark, [(1, "view", "2026-02-21 10:00:00", " iOS", "ads "),
                             (2, "View", "2026-02-21 10:00:00", "iOS", "ads"),
                             (None, "like", "2031-01-01 00:00:00", None, None)])
    load_feed_log(feed, str(tmp_path / "f"))
    got = sorted((r["user_id"] or 0, r["os"], r["source"], str(r["event_date"]))
                 for r in spark.read.parquet(log_path(str(tmp_path / "f"))).collect())
    assert got == [(0, None, None, "2031-01-01"), (1, " iOS", "ads ", "2026-02-21")]
    msgs = message_rows(spark, [(None, "2026-02-21 10:00:00", "iOS", "ads"), (3, "2026-02-21 10:00:00", "Web", "x")])
    load_message_log(msgs, str(tmp_path / "m"))
    assert [r["os"] for r in spark.read.parquet(log_path(str(tmp_path / "m"))).collect()] == ["Web"]
    assert [r["reason"] for r in spark.read.parquet(quarantine_path(str(tmp_path / "m"))).collect()] == [
        "no_sender"]


def test_jobs_run_on_a_loaded_log(spark, tmp_path):
    data = sf_dir("sf0.01")
    jobs.feed_log_load(spark, data, work_dir=str(tmp_path))
    expected = jobs.feed_buckets_15m(spark, data).where("views > 0").select("ts", "views").collect()
    spark.conf.set("spark.kpiwatch.feed_actions", f"parquet:{log_path(str(tmp_path))}")
    try:
        found = jobs.feed_buckets_15m(spark, data)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "event_date" in plan[plan.index("PartitionFilters: "):].partition("PushedFilters")[0]
        assert sorted(found.where("views > 0").select("ts", "views").collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.kpiwatch.feed_actions")
