"""Streaming alert check: closed buckets are stored as they arrive and scored.

The detector's season, spread and quartiles depend on the whole history, so
there is no small running state to keep; each micro-batch instead appends
its closed buckets to a stored history, partitioned by date, and refits the
detector over the last three weeks of it. A micro-batch that closes no bucket
stores nothing and refits nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.functions.scalars import slot_label
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.plans.alerting import alert_items
from kpiwatch.sources.loads import write_partitions
from kpiwatch.sources.logs import ensure_folder
from kpiwatch.sources.outbox import write_outbox
from kpiwatch.streaming.bus import FEED_TOPIC
from kpiwatch.streaming.ingest import parsed_stream
from kpiwatch.streaming.metrics import BUCKET_SCHEMA, LATENESS, closed_bucket_metrics

JOB = "stream_alert_check"


def history_series(history: DataFrame) -> DataFrame:
    """The detector series of a stored bucket history.

    Each metric keeps the buckets from midnight of ``d-21`` (feed) or
    ``d-14`` (messages), ``d`` being the date of its newest bucket.
    """
    days = F.when(F.col("topic") == FEED_TOPIC, F.lit(B.FEED_HISTORY_DAYS)).otherwise(
        F.lit(B.MESSAGE_HISTORY_DAYS))
    newest = F.max("ts").over(Window.partitionBy("metric"))
    start = F.to_timestamp(F.date_sub(F.to_date(newest), days))
    return (history.withColumn("_start", start).where(F.col("ts") >= F.col("_start"))
            .select("metric", "ts", slot_label("ts").alias("slot"), "value"))


def score_history(history: DataFrame) -> DataFrame:
    """Scores of each metric's newest stored bucket."""
    return D.alert_scores(history_series(history)).select("metric", "ts", "value", "score")


def start_stream_alert_check(spark: SparkSession, source_path: str, root: str,
                             lateness: str = LATENESS, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that stores closed buckets and alerts on new ones.

    A micro-batch writes its buckets under its batch id, refits over the
    stored history and stores, as the outbox run of that batch, the alerts
    of metrics whose newest bucket arrived in it. A replayed batch replaces
    both, so every metric and bucket alerts at most once.
    """
    buckets = closed_bucket_metrics(parsed_stream(spark, source_path, max_files_per_trigger),
                                    lateness)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("*", F.to_date("ts").alias("event_date"),
                             F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_partitions(dated, f"{root}/history", ("event_date", "batch_id"))
        history = read_history(spark, root)
        fresh = history.where(F.col("batch_id") == batch_id)
        first_day = fresh.agg(F.min("event_date")).first()[0]
        if first_day is None:
            return
        since = first_day - dt.timedelta(days=max(B.FEED_HISTORY_DAYS, B.MESSAGE_HISTORY_DAYS))
        fitted = D.fit(history_series(history.where(F.col("event_date") >= F.lit(since))))
        fresh = fresh.select("metric", "ts").distinct()
        newest_fresh = D.latest_point(fitted).join(fresh, ["metric", "ts"], "left_semi")
        alerting = fitted.join(newest_fresh.select("metric"), "metric", "left_semi")
        write_outbox(alert_items(alerting), f"{root}/outbox", JOB, f"batch {batch_id:08d}")

    ensure_folder(spark, f"{root}/history")
    for table in ("items", "manifest"):
        ensure_folder(spark, f"{root}/outbox/{table}")
    writer = (buckets.writeStream.foreachBatch(write_batch).outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoints/alerts"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All buckets stored by the alert stream, with the batch that stored them."""
    schema = T.StructType([*BUCKET_SCHEMA.fields, T.StructField("event_date", T.DateType()),
                           T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/history")
