"""Streaming bucket metrics and running daily KPIs from the event bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.functions.scalars import ctr
from kpiwatch.operators.buckets import FEED_METRICS, MESSAGE_METRICS
from kpiwatch.sources.loads import dates_of, write_partitions
from kpiwatch.sources.logs import BUS_SCHEMA, ensure_folder, stream_source
from kpiwatch.streaming.bus import BUS_KEY, FEED_TOPIC, MESSAGE_TOPIC, accepted, parse_records
from kpiwatch.streaming.ingest import first_deliveries, parsed_stream, remember

LATENESS = "2 hours"

BUCKET_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def closed_bucket_metrics(records: DataFrame, lateness: str = LATENESS,
                          minutes: int = 15) -> DataFrame:
    """Long bucket metrics ``(topic, ts, metric, value)`` of parsed bus records.

    A query may define one watermark only, so redelivered copies are dropped
    under the same event-time watermark: a copy arrives seconds after its
    original, long before that state expires.

    Exact distinct users in a stream take two chained aggregations: the
    first keeps one state row per open bucket and user, the second counts
    users per bucket. Each bucket is emitted once, in append mode, when the
    event-time watermark (``lateness`` behind the newest event) passes its
    end; records for an already closed bucket are dropped.
    """
    width = f"{minutes} minutes"
    recs = (accepted(records).withWatermark("time", lateness)
            .dropDuplicatesWithinWatermark(list(BUS_KEY)))
    per_user = (recs.groupBy("topic", F.window("time", width), "user_id")
                .agg(F.count_if(F.col("action") == "view").alias("views"),
                     F.count_if(F.col("action") == "like").alias("likes"),
                     F.count_if(F.col("os") == "iOS").alias("ios"),
                     F.count_if(F.col("os") == "Android").alias("android")))
    per_bucket = (per_user.groupBy("topic", F.window(F.window_time("window"), width).alias("w"))
                  .agg(F.count("user_id").alias("users"), F.sum("views").alias("views"),
                       F.sum("likes").alias("likes"), F.sum("ios").alias("ios"),
                       F.sum("android").alias("android")))
    feed_values = {
        "feed_users": F.col("users"), "views": F.col("views"), "likes": F.col("likes"),
        "ctr": ctr("likes", "views"), "actions_ios": F.col("ios"),
        "actions_android": F.col("android"),
    }
    msg_values = {"message_users": F.col("users"), "messages_ios": F.col("ios"),
                  "messages_android": F.col("android")}

    def pairs(values, names):
        return F.array(*[F.struct(F.lit(n).alias("metric"), values[n].cast("double").alias("value"))
                         for n in names])
    metrics = (F.when(F.col("topic") == FEED_TOPIC, pairs(feed_values, FEED_METRICS))
               .when(F.col("topic") == MESSAGE_TOPIC, pairs(msg_values, MESSAGE_METRICS)))
    return (per_bucket.select("topic", F.col("w.start").alias("ts"), F.explode(metrics).alias("m"))
            .select("topic", "ts", "m.metric", "m.value"))


def start_bucket_metrics(spark: SparkSession, source_path: str, root: str,
                         lateness: str = LATENESS, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream closed buckets into a Parquet table; the file sink commits exactly once."""
    out = closed_bucket_metrics(parsed_stream(spark, source_path, max_files_per_trigger), lateness)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/buckets")
              .option("checkpointLocation", f"{root}/_checkpoints/buckets"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_bucket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Buckets emitted so far by the bucket stream."""
    return spark.read.schema(BUCKET_SCHEMA).parquet(f"{root}/buckets")


DAILY_SCHEMA = T.StructType([
    T.StructField("feed_dau", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("message_dau", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("event_date", T.DateType()),
])

USER_KEY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

DELTA_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("new_feed_users", T.LongType()),
    T.StructField("new_message_users", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def batch_deltas(records: DataFrame, seen_keys: DataFrame, batch_id: int):
    """The new user keys of one batch and its per-date KPI increments.

    ``seen_keys`` holds the (event_date, topic, user_id) keys stored by
    earlier batches; a key counts towards DAU only in the batch that first
    brings it.
    """
    recs = records.withColumn("event_date", F.to_date("time"))
    keys = recs.select("event_date", "topic", "user_id").distinct()
    new_keys = (keys.join(seen_keys.select("event_date", "topic", "user_id"),
                          ["event_date", "topic", "user_id"], "left_anti")
                .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    feed, msg = F.col("topic") == FEED_TOPIC, F.col("topic") == MESSAGE_TOPIC
    counts = recs.groupBy("event_date").agg(
        F.count_if(feed & (F.col("action") == "like")).alias("likes"),
        F.count_if(feed & (F.col("action") == "view")).alias("views"),
        F.count_if(msg).alias("messages_sent"))
    users = new_keys.groupBy("event_date").agg(
        F.count_if(feed).alias("new_feed_users"), F.count_if(msg).alias("new_message_users"))
    zero = F.lit(0).cast("bigint")
    deltas = counts.join(users, "event_date", "full").select(
        "event_date", *[F.coalesce(c, zero).alias(c) for c in
                        ("new_feed_users", "new_message_users", "likes", "views", "messages_sent")],
        F.lit(batch_id).cast("bigint").alias("batch_id"))
    return new_keys, deltas


def daily_kpis_from_deltas(deltas: DataFrame) -> DataFrame:
    """Daily KPIs of both topics as the sum of all batches' increments."""
    return (deltas.groupBy("event_date")
            .agg(F.sum("new_feed_users").alias("feed_dau"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"), F.sum("new_message_users").alias("message_dau"),
                 F.sum("messages_sent").alias("messages_sent"))
            .withColumn("ctr", ctr("likes", "views"))
            .select("event_date", "feed_dau", "likes", "views", "ctr", "message_dau",
                    "messages_sent"))


def start_daily_kpis(spark: SparkSession, source_path: str, root: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep a daily KPI table current from the bus stream; late records count.

    Each micro-batch finds the (date, topic, user) keys that no earlier
    batch stored, by an anti join that reads only the dates it touches,
    stores them and its per-date increments under its batch id, and
    replaces the touched dates of the daily table with the sum of all
    increments. Every user-day is stored once, so the work of a batch grows
    with its own size and the users of its dates, not with the number of
    batches. A replayed batch reads only earlier batches and rewrites its
    own files, so nothing is counted twice; no record is dropped as late.
    """
    records = stream_source(spark, source_path, BUS_SCHEMA, max_files_per_trigger)
    keys_path, deltas_path, seen_path = (f"{root}/{t}" for t in ("user_keys", "deltas", "seen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, batch_id, seen_path)
        recs = accepted(parse_records(new)).persist()
        touched = F.col("event_date").isin(
            dates_of(recs.select(F.to_date("time").alias("event_date")), "event_date"))
        seen = (spark.read.schema(USER_KEY_SCHEMA).parquet(keys_path)
                .where(touched & (F.col("batch_id") < batch_id)))
        new_keys, deltas = batch_deltas(recs, seen, batch_id)
        write_partitions(new_keys, keys_path, ("event_date", "batch_id"))
        write_partitions(deltas, deltas_path, ("event_date", "batch_id"))
        stored = (spark.read.schema(DELTA_SCHEMA).parquet(deltas_path)
                  .where(touched & (F.col("batch_id") <= batch_id)))
        write_partitions(daily_kpis_from_deltas(stored), f"{root}/daily_kpis")
        recs.unpersist()
        remember(new, batch_id, seen_path)

    for path in (keys_path, deltas_path, seen_path, f"{root}/daily_kpis"):
        ensure_folder(spark, path)
    writer = (records.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/_checkpoints/daily"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The daily KPI table kept by the stream."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/daily_kpis").select(
        "event_date", "feed_dau", "likes", "views", "ctr", "message_dau", "messages_sent")
