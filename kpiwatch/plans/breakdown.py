"""Which users an anomaly came from: an alerting metric's change by segment."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import bucket_start, ctr
from kpiwatch.functions.times import ts_lit
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.plans.alerting import ALERT_LIST_SQL
from kpiwatch.session import cut_lineage

DIMENSIONS = ("os", "source", "country", "city", "gender", "age", "exp_group")


def alerting_buckets(series: DataFrame) -> DataFrame:
    """Metrics whose newest bucket is anomalous, with that bucket and the one before it."""
    before = series.select("metric", "ts", F.lag("ts").over(
        Window.partitionBy("metric").orderBy("ts")).alias("prev_ts"))
    return D.alert_scores(series).where("score > 0").select("metric", "ts").join(before, ["metric", "ts"])


def segment_metrics(log: DataFrame, buckets: list[dt.datetime], measures: list, metrics,
                    dimensions=DIMENSIONS, minutes: int = 15) -> DataFrame:
    """(bucket, dimension, segment, metric, value) of a log's rows in the listed buckets.

    Grouping sets split the rows by every dimension in one aggregation. The buckets
    are literals, so the scan reads only their time ranges.
    """
    width = dt.timedelta(minutes=minutes)
    inside = reduce(lambda a, b: a | b, [
        (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(start + width)) for start in buckets],
        F.lit(False))
    sides = [F.col(d).cast("string").alias(f"by_{d}") for d in dimensions]
    rows = log.where(inside).select("user_id", *[c for c in ("action", "os") if c in log.columns],
                                    bucket_start("time", minutes).alias("bucket"), *sides)
    names = [f"by_{d}" for d in dimensions]
    wide = (rows.groupingSets([["bucket", n] for n in names], "bucket", *names)
            .agg(*measures, *[F.grouping(n).alias(f"without_{n}") for n in names]))
    if "likes" in wide.columns:
        wide = wide.withColumn("ctr", ctr("likes", "views"))
    # A null value of a dimension is a segment; only the dimensions summed over are left out.
    chosen = [F.when(F.col(f"without_{n}") == 0, F.struct(F.lit(d).alias("dimension"), F.col(n).alias("segment")))
              for d, n in zip(dimensions, names)]
    return (wide.select("bucket", F.coalesce(*chosen).alias("by"),
                        *[F.col(m).cast("double").alias(m) for m in metrics])
            .select("bucket", "by.dimension", "by.segment", *metrics)
            .unpivot(["bucket", "dimension", "segment"], list(metrics), "metric", "value"))


def alert_breakdown(feed: DataFrame, messages: DataFrame, as_of, dimensions=DIMENSIONS) -> DataFrame:
    """Every alerting metric's change since the previous bucket, by value of each dimension.

    A segment without rows in one of the two buckets counts 0 there; its CTR is null.
    The alerts, one per metric at most, are read first, so that only their buckets
    are scanned again.
    """
    spark = feed.sparkSession
    series = cut_lineage(B.metric_series(feed, messages, as_of), "metric-series")
    found = alerting_buckets(series).select(
        "metric", *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) for c in ("ts", "prev_ts")]).collect()
    parts = []
    for log, measures, metrics in ((feed, B.feed_measures(), B.FEED_METRICS),
                                   (messages, B.message_measures(), B.MESSAGE_METRICS)):
        buckets = {t for r in found if r.metric in metrics for t in (r.ts, r.prev_ts) if t}
        parts.append(segment_metrics(log, sorted(map(dt.datetime.fromisoformat, buckets)), measures, metrics,
                                     dimensions))
    alerts = spark.createDataFrame([tuple(r) for r in found], "metric string, ts string, prev_ts string").select(
        "metric", *[F.to_timestamp(c).alias(c) for c in ("ts", "prev_ts")])
    now = F.col("bucket") == F.col("ts")
    sides = (parts[0].unionByName(parts[1]).join(F.broadcast(alerts), "metric")
             .where(now | (F.col("bucket") == F.col("prev_ts")))
             .groupBy("metric", "ts", "prev_ts", "dimension", "segment")
             .agg(F.max(F.when(now, F.col("value"))).alias("current"),
                  F.max(F.when(~now, F.col("value"))).alias("previous")))
    none = F.when(F.col("metric") != "ctr", F.lit(0.0))
    return (sides.withColumn("current", F.coalesce("current", none))
            .withColumn("previous", F.coalesce("previous", none))
            .withColumn("change", F.col("current") - F.col("previous")))


def _breakdown_sql() -> str:
    parts = []
    for metrics, log in ((B.FEED_METRICS, "feed_actions"), (B.MESSAGE_METRICS, "message_actions")):
        likes, views = (f"count(user_id) FILTER (WHERE action = '{x}')" for x in ("like", "view"))
        value = {"feed_users": "count(DISTINCT user_id)", "message_users": "count(DISTINCT user_id)",
                 "views": views, "likes": likes,
                 "ctr": f"round_even({likes}::DOUBLE / nullif({views}, 0) * 100, 0) / 100"}
        for metric in metrics:
            os = "iOS" if metric.endswith("ios") else "Android"
            expression = value.get(metric, f"count(user_id) FILTER (WHERE os = '{os}')")
            for d in DIMENSIONS:
                parts.append(f"""
SELECT a.metric, a.ts, a.prev_ts, '{d}' AS dimension, {d}::VARCHAR AS segment,
       time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') = a.ts AS now,
       ({expression})::DOUBLE AS value
FROM a JOIN {log} ON time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') IN (a.ts, a.prev_ts)
WHERE a.metric = '{metric}' GROUP BY 1, 2, 3, 4, 5, 6""")
    union = "\nUNION ALL".join(parts)
    return f"""
WITH p AS (SELECT metric, ts, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS prev_ts
           FROM ({B.METRIC_SERIES_SQL})),
a AS (SELECT metric, ts, prev_ts FROM ({ALERT_LIST_SQL}) JOIN p USING (metric, ts)),
s AS ({union}),
w AS (SELECT metric, ts, prev_ts, dimension, segment,
             coalesce(max(value) FILTER (WHERE now), CASE WHEN metric <> 'ctr' THEN 0 END) AS current,
             coalesce(max(value) FILTER (WHERE NOT now), CASE WHEN metric <> 'ctr' THEN 0 END) AS previous
      FROM s GROUP BY metric, ts, prev_ts, dimension, segment)
SELECT *, current - previous AS change FROM w
"""


ALERT_BREAKDOWN_SQL = _breakdown_sql()
