"""Runs of activity without a long pause: user visits, and series that fell silent.

Rows closer together than the longest pause always share a run. They are therefore
first summed per key and interval of that length, in every task. What is then put in
order is bounded by the calendar, however active a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_MINUTES = 30
VISIT_COUNTS = ("views", "likes", "messages_sent")


def spans(rows: DataFrame, keys, minutes: int, time: str = "time", counts=()) -> DataFrame:
    """First and last time and summed counts of every key per interval of ``minutes``."""
    interval = F.floor(F.unix_micros(time) / F.lit(minutes * 60_000_000))
    return (rows.groupBy(*keys, interval.alias("_interval"))
            .agg(F.min(time).alias("start"), F.max(time).alias("end"), *[F.sum(c).alias(c) for c in counts])
            .drop("_interval"))


def joined_spans(parts: DataFrame, keys, minutes: int, counts=()) -> DataFrame:
    """Spans merged into runs: a run ends where more than ``minutes`` pass before the next span.

    Spans may overlap, so results of earlier calls can be merged with new spans.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    late = F.unix_micros("start") - F.unix_micros(reached) > minutes * 60_000_000
    number = F.sum(F.when(late, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("_run", number).groupBy(*keys, "_run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in counts])
            .drop("_run"))


def user_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs' rows with a user, as counts of what each row stands for."""
    zero = F.lit(0).cast("bigint")
    return (feed.select("user_id", "time", (F.col("action") == "view").cast("bigint").alias("views"),
                        (F.col("action") == "like").cast("bigint").alias("likes"), zero.alias("messages_sent"))
            .unionByName(messages.select("user_id", "time", zero.alias("views"), zero.alias("likes"),
                                         F.lit(1).cast("bigint").alias("messages_sent")))
            .where("user_id IS NOT NULL AND time IS NOT NULL"))


def user_sessions(feed: DataFrame, messages: DataFrame, minutes: int = VISIT_MINUTES) -> DataFrame:
    """Each user's visits: activity in either service with no pause over ``minutes``."""
    parts = spans(user_actions(feed, messages), ["user_id"], minutes, counts=VISIT_COUNTS)
    return named_sessions(joined_spans(parts, ["user_id"], minutes, VISIT_COUNTS))


def named_sessions(runs: DataFrame) -> DataFrame:
    """Runs of user activity under the column names of a visit."""
    return runs.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in VISIT_COUNTS])


def silences(parts: DataFrame, newest, keys, minutes: int = 60) -> DataFrame:
    """Pauses of over ``minutes`` in each key's records, with the time an alert was due.

    ``newest`` is the time up to which records are known. A key still silent then
    has a null ``clear_time``.
    """
    runs = joined_spans(parts, keys, minutes)
    following = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    due = F.timestamp_micros(F.unix_micros("end") + minutes * 60_000_000)
    return (runs.select(*keys, F.col("end").alias("last_record"), due.alias("alert_time"),
                        following.alias("clear_time"))
            .where(F.col("clear_time").isNotNull() | (F.col("alert_time") < newest)))


# The visits in a relation ``a`` of user, time and what each row counts for.
VISITS_OF_A_SQL = """b AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, false) AS late
  FROM a WHERE user_id IS NOT NULL
), n AS (
  SELECT *, sum(late::INT) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS run FROM b
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, coalesce(sum(v), 0)::BIGINT AS views,
       coalesce(sum(l), 0)::BIGINT AS likes, sum(m)::BIGINT AS messages_sent
FROM n GROUP BY user_id, run
"""

USER_SESSIONS_SQL = f"""
WITH a AS (
  SELECT user_id, time AT TIME ZONE 'UTC' AS time, (action = 'view')::BIGINT AS v, (action = 'like')::BIGINT AS l,
         0 AS m FROM feed_actions
  UNION ALL SELECT user_id, time AT TIME ZONE 'UTC', 0, 0, 1 FROM message_actions
), {VISITS_OF_A_SQL}
"""
