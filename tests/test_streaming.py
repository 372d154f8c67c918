"""Streaming jobs: restart safety and agreement with batch results."""

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import ctr
from kpiwatch.sources.logs import BUS_TABLE, read_bus, table_path
from kpiwatch.streaming import bus, ingest, metrics

from tests.conftest import sf_dir

PARTS = 6


@pytest.fixture(scope="module")
def bus_parts(tmp_path_factory):
    """The bus table cut into files in arrival order, oldest first."""
    table = pq.read_table(table_path(sf_dir("sf0.01"), BUS_TABLE))
    folder = tmp_path_factory.mktemp("bus-parts")
    n = table.num_rows
    paths = []
    for i in range(PARTS):
        lo, hi = n * i // PARTS, n * (i + 1) // PARTS
        path = folder / f"part-{i:02d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def stage(tmp_path, paths, name):
    src = tmp_path / name
    src.mkdir(exist_ok=True)
    for p in paths:
        shutil.copy2(p, src / p.name)
    return str(src)


def two_phase(spark, tmp_path, parts, start, name):
    """Run a stream over the first half of the files, stop, add the rest, restart."""
    root = str(tmp_path / f"{name}-out")
    src = stage(tmp_path, parts[:PARTS // 2], f"{name}-src")
    start(spark, src, root, max_files_per_trigger=1).awaitTermination()
    stage(tmp_path, parts[PARTS // 2:], f"{name}-src")
    start(spark, src, root, max_files_per_trigger=1).awaitTermination()
    return root


def one_phase(spark, tmp_path, parts, start, name):
    root = str(tmp_path / f"{name}-once")
    src = stage(tmp_path, parts, f"{name}-once-src")
    start(spark, src, root, max_files_per_trigger=1).awaitTermination()
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lagging_parts(tmp_path_factory):
    """The bus table with one file per bus partition, as after a backlog of all but the first."""
    table = pq.read_table(table_path(sf_dir("sf0.01"), BUS_TABLE))
    folder = tmp_path_factory.mktemp("lagging-parts")
    keys = table.select(["topic", "partition"]).to_pandas()
    paths = []
    for i, (_, rows_) in enumerate(keys.groupby(["topic", "partition"]).groups.items()):
        path = folder / f"part-{i:02d}.parquet"
        pq.write_table(table.take(list(rows_)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_records_of_lagging_bus_partitions_are_kept(spark, tmp_path, lagging_parts):
    batch = bus.parse_records(bus.distinct_records(read_bus(spark, sf_dir("sf0.01"))))
    root = two_phase(spark, tmp_path, lagging_parts, ingest.start_event_stream_load, "lagging")
    assert rows(ingest.read_ingested(spark, root)) == rows(bus.accepted(batch))
    assert rows(ingest.read_quarantine(spark, root)) == rows(bus.rejected(batch))
    root = two_phase(spark, tmp_path, lagging_parts, metrics.start_daily_kpis, "lagging-daily")
    daily = metrics.read_daily_kpis(spark, root).agg(F.sum("views"), F.sum("messages_sent")).first()
    good = bus.accepted(batch)
    assert daily[0] == good.where("topic = 'feed_actions' AND action = 'view'").count()
    assert daily[1] == good.where("topic = 'message_actions'").count()


def test_ingest_restart_gives_every_record_once(spark, tmp_path, bus_parts):
    root = two_phase(spark, tmp_path, bus_parts, ingest.start_event_stream_load, "ingest")
    got = ingest.read_ingested(spark, root)
    quarantined = ingest.read_quarantine(spark, root)
    batch = bus.parse_records(bus.distinct_records(read_bus(spark, sf_dir("sf0.01"))))
    assert rows(got) == rows(bus.accepted(batch))
    assert rows(quarantined) == rows(bus.rejected(batch))
    keys = got.select(*bus.BUS_KEY).unionByName(quarantined.select(*bus.BUS_KEY))
    assert keys.count() == keys.distinct().count() == batch.count()


def _batch_buckets(recs: pd.DataFrame) -> dict:
    recs = recs.assign(ts=recs["time"].dt.floor("15min"))
    out = {}
    for (topic, ts), g in recs.groupby(["topic", "ts"]):
        if topic == bus.FEED_TOPIC:
            vals = {"feed_users": g["user_id"].nunique(), "views": (g["action"] == "view").sum(),
                    "likes": (g["action"] == "like").sum(), "actions_ios": (g["os"] == "iOS").sum(),
                    "actions_android": (g["os"] == "Android").sum()}
        else:
            vals = {"message_users": g["user_id"].nunique(), "messages_ios": (g["os"] == "iOS").sum(),
                    "messages_android": (g["os"] == "Android").sum()}
        for m, v in vals.items():
            out[(topic, ts.to_pydatetime(), m)] = int(v)
    return out


def assert_within_lateness_bound(spark, got_df):
    """Each emitted count lies between the on-time batch value and the full one.

    On time means arriving no more than 2 hours behind the largest event
    time seen so far. Every bucket closed by the final watermark that holds
    an on-time record is emitted, and none is emitted twice.
    """
    got_rows = got_df.collect()
    got = {(r["topic"], r["ts"], r["metric"]): r["value"] for r in got_rows}
    assert got and len(got) == len(got_rows)
    recs = bus.accepted(bus.parse_records(bus.distinct_records(read_bus(spark, sf_dir("sf0.01")))))
    pdf = recs.select("topic", "offset", "partition", "ingest_time", "time", "user_id", "action", "os") \
        .toPandas().sort_values(["ingest_time", "partition", "offset"])
    running_max = pdf["time"].cummax()
    on_time = pdf[pdf["time"] >= running_max - pd.Timedelta(hours=2)]
    upper, lower = _batch_buckets(pdf), _batch_buckets(on_time)
    watermark = (pdf["time"].max() - pd.Timedelta(hours=2)).to_pydatetime()
    width = dt.timedelta(minutes=15)
    for (topic, ts, metric), v in got.items():
        assert ts + width <= watermark
        if metric != "ctr":
            assert lower.get((topic, ts, metric), 0) <= v <= upper[(topic, ts, metric)]
    assert {k for k in lower if k[1] + width <= watermark} <= set(got)


def test_bucket_stream_counts_lie_within_the_lateness_bound(spark, tmp_path):
    root = str(tmp_path / "bound")
    metrics.start_bucket_metrics(spark, table_path(sf_dir("sf0.01"), BUS_TABLE), root).awaitTermination()
    assert_within_lateness_bound(spark, metrics.read_bucket_metrics(spark, root))


def test_bucket_stream_restart_neither_repeats_nor_skips(spark, tmp_path, bus_parts):
    root = two_phase(spark, tmp_path, bus_parts, metrics.start_bucket_metrics, "buckets")
    assert_within_lateness_bound(spark, metrics.read_bucket_metrics(spark, root))


def test_daily_kpi_stream_restart_equals_batch(spark, tmp_path, bus_parts):
    root = two_phase(spark, tmp_path, bus_parts, metrics.start_daily_kpis, "daily")
    got = metrics.read_daily_kpis(spark, root)
    recs = bus.accepted(bus.parse_records(bus.distinct_records(read_bus(spark, sf_dir("sf0.01")))))
    feed = F.col("topic") == bus.FEED_TOPIC
    msg = F.col("topic") == bus.MESSAGE_TOPIC
    expected = (recs.groupBy(F.to_date("time").alias("event_date"))
                .agg(F.count_distinct(F.when(feed, F.col("user_id"))).alias("feed_dau"),
                     F.count_if(feed & (F.col("action") == "like")).alias("likes"),
                     F.count_if(feed & (F.col("action") == "view")).alias("views"),
                     F.count_distinct(F.when(msg, F.col("user_id"))).alias("message_dau"),
                     F.count_if(msg).alias("messages_sent"))
                .withColumn("ctr", ctr("likes", "views"))
                .select("event_date", "feed_dau", "likes", "views", "ctr", "message_dau", "messages_sent"))
    assert rows(got) == rows(expected)
    assert got.count() == got.select("event_date").distinct().count()


def test_daily_kpi_stream_counts_each_user_day_once(spark, tmp_path, bus_parts):
    root = two_phase(spark, tmp_path, bus_parts, metrics.start_daily_kpis, "daily-keys")
    keys = spark.read.schema(metrics.USER_KEY_SCHEMA).parquet(f"{root}/user_keys")
    assert keys.count() == keys.select("event_date", "topic", "user_id").distinct().count()
