"""Fixed-width metric buckets: the input series of the anomaly detector.

The event-to-bucket aggregation is the only step whose cost grows with the
event volume; it is fully distributed, with map-side partial aggregation. A
series has at most one row per bucket of its history, whatever the volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import (
    bucket_start, ctr, direction, relative_change, slot_label,
)
from kpiwatch.functions.times import day_start, open_bucket_start, run_date, ts_lit
from kpiwatch.operators.filters import closed_history
from kpiwatch.operators.kpis import conditional_counts, distinct_users

FEED_METRICS = ("feed_users", "views", "likes", "ctr", "actions_ios", "actions_android")
MESSAGE_METRICS = ("message_users", "messages_ios", "messages_android")
ALL_METRICS = FEED_METRICS + MESSAGE_METRICS

FEED_HISTORY_DAYS = 21
MESSAGE_HISTORY_DAYS = 14


def _with_time_columns(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys, "ts", F.to_date("ts").alias("date"),
                     slot_label("ts").alias("slot"),
                     *[c for c in df.columns if c not in (*keys, "ts")])


def feed_measures() -> list:
    """Aggregates of all feed metrics but the CTR, which follows from two of them.

    ``feed_users`` counts distinct non-null users; views, likes and the OS
    counts take rows with a user whose value matches exactly.
    """
    return [distinct_users().alias("feed_users"), *conditional_counts({
        "views": F.col("action") == "view", "likes": F.col("action") == "like",
        "actions_ios": F.col("os") == "iOS", "actions_android": F.col("os") == "Android",
    }, require_user=True)]


def message_measures() -> list:
    """Aggregates of all messenger metrics."""
    return [distinct_users().alias("message_users"), *conditional_counts({
        "messages_ios": F.col("os") == "iOS", "messages_android": F.col("os") == "Android",
    }, require_user=True)]


def feed_bucket_metrics(feed: DataFrame, minutes: int = 15, keys=()) -> DataFrame:
    """Feed metrics for every bucket holding at least one row."""
    agg = (feed.groupBy(*keys, bucket_start("time", minutes).alias("ts")).agg(*feed_measures())
           .withColumn("ctr", ctr("likes", "views")))
    return _with_time_columns(agg, keys)


def message_bucket_metrics(messages: DataFrame, minutes: int = 15, keys=()) -> DataFrame:
    """Messenger metrics for every bucket holding at least one row."""
    agg = messages.groupBy(*keys, bucket_start("time", minutes).alias("ts")).agg(*message_measures())
    return _with_time_columns(agg, keys)


def feed_buckets(feed: DataFrame, as_of, days: int = FEED_HISTORY_DAYS,
                 minutes: int = 15, keys=()) -> DataFrame:
    """Feed buckets from midnight of ``d-days`` up to the bucket open at ``as_of``."""
    return feed_bucket_metrics(closed_history(feed, as_of, days, minutes), minutes, keys)


def message_buckets(messages: DataFrame, as_of, days: int = MESSAGE_HISTORY_DAYS,
                    minutes: int = 15, keys=()) -> DataFrame:
    """Message buckets from midnight of ``d-days`` up to the open bucket."""
    return message_bucket_metrics(closed_history(messages, as_of, days, minutes), minutes, keys)


def metrics_long(wide: DataFrame, metrics, keys=()) -> DataFrame:
    """Named metric columns of a bucket table as one long series per metric.

    ``unpivot`` keeps NULL values, so an undefined CTR stays a row.
    """
    cast = wide.select(*keys, "ts", "slot", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot([*keys, "ts", "slot"], list(metrics), "metric", "value").select(
        *keys, "metric", "ts", "slot", "value")


def metric_series(feed: DataFrame, messages: DataFrame, as_of, minutes: int = 15,
                  keys=(), feed_days: int = FEED_HISTORY_DAYS,
                  message_days: int = MESSAGE_HISTORY_DAYS) -> DataFrame:
    """The nine detector series in long form, from two scans."""
    f = metrics_long(feed_buckets(feed, as_of, feed_days, minutes, keys), FEED_METRICS, keys)
    m = metrics_long(message_buckets(messages, as_of, message_days, minutes, keys),
                     MESSAGE_METRICS, keys)
    return f.unionByName(m)


# Columns of a stored bucket table (service, ts, users, ...) that hold each metric.
STORED_METRIC_COLUMNS = {
    "feed": (("feed_users", "users"), ("views", "views"), ("likes", "likes"), ("ctr", "ctr"),
             ("actions_ios", "actions_ios"), ("actions_android", "actions_android")),
    "messages": (("message_users", "users"), ("messages_ios", "messages_ios"),
                 ("messages_android", "messages_android")),
}


def series_from_bucket_table(buckets: DataFrame, as_of, minutes: int = 15,
                             feed_days: int = FEED_HISTORY_DAYS,
                             message_days: int = MESSAGE_HISTORY_DAYS) -> DataFrame:
    """The nine detector series read from a stored bucket table.

    ``buckets`` has one row per service and bucket (see the bucket merge).
    Reading it replaces a scan of weeks of raw events by one of at most a few
    thousand rows per service; the series equal ``metric_series``.
    """
    d, end = run_date(as_of), open_bucket_start(as_of, minutes)
    parts = []
    for service, days in (("feed", feed_days), ("messages", message_days)):
        rows = buckets.where((F.col("service") == service)
                             & (F.col("ts") >= ts_lit(day_start(d, days)))
                             & (F.col("ts") < ts_lit(end)))
        wide = rows.select("ts", slot_label("ts").alias("slot"),
                           *[F.col(c).alias(m) for m, c in STORED_METRIC_COLUMNS[service]])
        parts.append(metrics_long(wide, [m for m, _ in STORED_METRIC_COLUMNS[service]]))
    return parts[0].unionByName(parts[1])


def bucket_spine(spark, start: dt.datetime, end: dt.datetime, minutes: int = 15) -> DataFrame:
    """Every bucket start from ``start`` up to, not including, ``end``."""
    n = int((end - start) // dt.timedelta(minutes=minutes))
    return spark.range(n).select(
        F.timestamp_micros(F.unix_micros(ts_lit(start)) + F.col("id") * (minutes * 60_000_000))
        .alias("ts"))


def empty_buckets(feed: DataFrame, messages: DataFrame, as_of, minutes: int = 15,
                  feed_days: int = FEED_HISTORY_DAYS,
                  message_days: int = MESSAGE_HISTORY_DAYS) -> DataFrame:
    """Buckets inside each detector history that hold no row of the log at all.

    The spine of a history is bounded by its length in buckets, not by the
    data; an anti join against the buckets present finds the gaps.
    """
    d = run_date(as_of)
    end = open_bucket_start(as_of, minutes)
    spark = feed.sparkSession
    parts = []
    for service, log, days in (("feed", feed, feed_days), ("messages", messages, message_days)):
        present = (closed_history(log, as_of, days, minutes)
                   .select(bucket_start("time", minutes).alias("ts")).distinct())
        spine = bucket_spine(spark, day_start(d, days), end, minutes)
        parts.append(spine.join(present, "ts", "left_anti")
                     .select(F.lit(service).alias("service"), "ts"))
    return parts[0].unionByName(parts[1])


def previous_point(keys=()):
    """The value of the preceding row of the series, older than one bucket after a gap."""
    return F.lag("value").over(Window.partitionBy(*keys, "metric").orderBy("ts"))


def bucket_change(series: DataFrame, keys=()) -> DataFrame:
    """Each bucket's change from the previous non-empty bucket of its series."""
    return (series.select(*keys, "metric", "ts", "value", previous_point(keys).alias("prev_value"))
            .withColumn("direction", direction("value", "prev_value"))
            .withColumn("rel_change", relative_change("value", "prev_value")))


def bucket_users_approx(feed: DataFrame, messages: DataFrame, as_of, minutes: int = 15,
                        rsd: float = 0.01) -> DataFrame:
    """Distinct users per bucket of both logs, estimated with HyperLogLog++.

    Each task ships one fixed-size sketch per bucket, so the shuffle no
    longer grows with the number of distinct users.
    """
    def est(log, days, service):
        return (closed_history(log, as_of, days, minutes)
                .groupBy(bucket_start("time", minutes).alias("ts"))
                .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))
                .select(F.lit(service).alias("service"), "ts", "users"))
    return est(feed, FEED_HISTORY_DAYS, "feed").unionByName(
        est(messages, MESSAGE_HISTORY_DAYS, "messages"))


def feed_buckets_sql(start: str, end: str, minutes: int = 15, keys=()) -> str:
    """DuckDB SQL for feed buckets with event times in ``[start, end)`` UTC."""
    k = "".join(f"{c}, " for c in keys)
    return f"""
SELECT {k}ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS slot,
       feed_users, views, likes, actions_ios, actions_android,
       round_even(likes::DOUBLE / nullif(views, 0) * 100, 0) / 100 + 0.0 AS ctr
FROM (
  SELECT {k}time_bucket(INTERVAL {minutes} MINUTE, time AT TIME ZONE 'UTC') AS ts,
         count(DISTINCT user_id)::BIGINT AS feed_users,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like')::BIGINT AS likes,
         count(*) FILTER (WHERE user_id IS NOT NULL AND os = 'iOS')::BIGINT AS actions_ios,
         count(*) FILTER (WHERE user_id IS NOT NULL AND os = 'Android')::BIGINT AS actions_android
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '{start}+00' AND time < TIMESTAMPTZ '{end}+00'
  GROUP BY ALL
)
"""


def message_buckets_sql(start: str, end: str, minutes: int = 15, keys=()) -> str:
    """DuckDB SQL for message buckets with event times in ``[start, end)`` UTC."""
    k = "".join(f"{c}, " for c in keys)
    return f"""
SELECT {k}ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS slot,
       message_users, messages_ios, messages_android
FROM (
  SELECT {k}time_bucket(INTERVAL {minutes} MINUTE, time AT TIME ZONE 'UTC') AS ts,
         count(DISTINCT user_id)::BIGINT AS message_users,
         count(*) FILTER (WHERE user_id IS NOT NULL AND os = 'iOS')::BIGINT AS messages_ios,
         count(*) FILTER (WHERE user_id IS NOT NULL AND os = 'Android')::BIGINT AS messages_android
  FROM message_actions
  WHERE time >= TIMESTAMPTZ '{start}+00' AND time < TIMESTAMPTZ '{end}+00'
  GROUP BY ALL
)
"""


def series_sql(feed_start: str, message_start: str, end: str, minutes: int = 15,
               keys=()) -> str:
    """DuckDB SQL for the nine detector series in long form."""
    k = "".join(f"{c}, " for c in keys)
    f = feed_buckets_sql(feed_start, end, minutes, keys)
    m = message_buckets_sql(message_start, end, minutes, keys)
    parts = [f"SELECT {k}'{name}' AS metric, ts, slot, {name}::DOUBLE AS value FROM f"
             for name in FEED_METRICS]
    parts += [f"SELECT {k}'{name}' AS metric, ts, slot, {name}::DOUBLE AS value FROM m"
              for name in MESSAGE_METRICS]
    union = "\nUNION ALL ".join(parts)
    return f"WITH f AS ({f}), m AS ({m})\n{union}\n"


_FEED_START, _MESSAGE_START, _HISTORY_END = (
    "2026-02-01 00:00:00", "2026-02-08 00:00:00", "2026-02-22 13:00:00")

FEED_BUCKETS_15M_SQL = feed_buckets_sql(_FEED_START, _HISTORY_END)

MESSAGE_BUCKETS_15M_SQL = message_buckets_sql(_MESSAGE_START, _HISTORY_END)

METRIC_SERIES_SQL = series_sql(_FEED_START, _MESSAGE_START, _HISTORY_END)

HOURLY_SERIES_SQL = series_sql(_FEED_START, _MESSAGE_START, _HISTORY_END, minutes=60)

COUNTRY_SERIES_SQL = series_sql(_FEED_START, _MESSAGE_START, _HISTORY_END, keys=("country",))

CITY_SERIES_SQL = series_sql(_FEED_START, _MESSAGE_START, _HISTORY_END, keys=("city",))

BUCKET_CHANGE_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), p AS (
  SELECT metric, ts, value, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev_value FROM s
)
SELECT metric, ts, value, prev_value,
       CASE WHEN value > prev_value THEN 'up' ELSE 'down' END AS direction,
       value / nullif(prev_value, 0) - 1 AS rel_change
FROM p
"""

EMPTY_BUCKETS_SQL = """
WITH fs AS (
  SELECT t AS ts FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-02-22 13:00:00',
                            INTERVAL 15 MINUTE) r(t)
), ms AS (
  SELECT t AS ts FROM range(TIMESTAMP '2026-02-08 00:00:00', TIMESTAMP '2026-02-22 13:00:00',
                            INTERVAL 15 MINUTE) r(t)
), fp AS (
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts FROM feed_actions
), mp AS (
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts FROM message_actions
)
SELECT 'feed' AS service, ts FROM fs WHERE ts NOT IN (SELECT ts FROM fp)
UNION ALL
SELECT 'messages', ts FROM ms WHERE ts NOT IN (SELECT ts FROM mp)
"""
