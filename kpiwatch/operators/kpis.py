"""Daily KPIs of the feed and the messenger.

Distinct users are counted exactly: Spark plans ``count_distinct`` next to the
other aggregates as two hash aggregations, the first on (date, user), each
with a map-side partial step. A hot user or date is therefore pre-aggregated
in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import ctr, pct_change, signed_pct_label
from kpiwatch.functions.times import date_lit, day_start, run_date
from kpiwatch.operators.filters import time_range, trailing_days


def event_date(time="time"):
    """UTC calendar day of an event time."""
    return F.to_date(F.col(time) if isinstance(time, str) else time)


def distinct_users(user="user_id"):
    """Aggregate: exact number of distinct non-null users."""
    return F.count_distinct(user)


def conditional_counts(conditions: dict, require_user: bool = False) -> list:
    """Aggregates counting the rows that meet each named predicate.

    With ``require_user`` only rows with a user count, as bucket metrics
    need; daily likes and views count every row.
    """
    known = F.col("user_id").isNotNull()
    return [F.count_if((known & cond) if require_user else cond).alias(name)
            for name, cond in conditions.items()]


def event_counts(user="user_id"):
    """Aggregate: rows with a non-null user."""
    return F.count(user)


def feed_kpis_by_date(feed: DataFrame) -> DataFrame:
    """Per date: distinct users, likes, views and click-through rate.

    Likes and views count rows whose action is exactly 'like' or 'view',
    rows without a user included.
    """
    return (feed.groupBy(event_date().alias("event_date"))
            .agg(distinct_users().alias("dau"),
                 *conditional_counts({"likes": F.col("action") == "like",
                                      "views": F.col("action") == "view"}))
            .withColumn("ctr", ctr("likes", "views")))


def message_kpis_by_date(messages: DataFrame) -> DataFrame:
    """Per date: distinct senders and messages with a sender."""
    return (messages.groupBy(event_date().alias("event_date"))
            .agg(distinct_users().alias("dau"), event_counts().alias("messages_sent")))


def feed_user_segments(feed: DataFrame) -> DataFrame:
    """Per date, source, OS and user (NULL users kept): rows, likes and views.

    One scan and one shuffle of pre-aggregated rows give a table from which
    both the daily KPIs and the segment tables follow, so a report reads the
    raw log once.
    """
    return (feed.groupBy(event_date().alias("event_date"), "source", "os", "user_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views")))


def message_user_segments(messages: DataFrame) -> DataFrame:
    """Per date, source, OS and sender (NULL senders kept): messages."""
    return (messages.groupBy(event_date().alias("event_date"), "source", "os", "user_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def feed_kpis_from_segments(user_segments: DataFrame) -> DataFrame:
    """Daily feed KPIs from per-user segment counts; equal to ``feed_kpis_by_date``."""
    return (user_segments.groupBy("event_date")
            .agg(F.count_distinct("user_id").alias("dau"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"))
            .withColumn("ctr", ctr("likes", "views")))


def message_kpis_from_segments(user_segments: DataFrame) -> DataFrame:
    """Daily messenger KPIs from per-sender segment counts."""
    known = F.col("user_id").isNotNull()
    return (user_segments.groupBy("event_date")
            .agg(F.count_distinct("user_id").alias("dau"),
                 F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).cast("bigint")
                 .alias("messages_sent")))


def feed_daily_kpis(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Feed KPIs for each of the ``days`` whole days before the run date."""
    return feed_kpis_by_date(trailing_days(feed, as_of, days))


def message_daily_kpis(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Messenger KPIs for each of the ``days`` whole days before the run date."""
    return message_kpis_by_date(trailing_days(messages, as_of, days))


def date_spine(spark, first_day, days: int) -> DataFrame:
    """One row per calendar day, ``first_day`` and the ``days - 1`` after it."""
    return spark.range(days).select(
        F.date_add(date_lit(first_day), F.col("id").cast("int")).alias("event_date"))


def daily_kpis_zero_filled(feed: DataFrame, messages: DataFrame, as_of,
                           days: int = 7) -> DataFrame:
    """Both services' KPIs with a row for every day; empty days count zero."""
    d = run_date(as_of)
    spine = F.broadcast(date_spine(feed.sparkSession, day_start(d, days).date(), days))
    f = feed_daily_kpis(feed, as_of, days).withColumnRenamed("dau", "feed_dau")
    m = message_daily_kpis(messages, as_of, days).withColumnRenamed("dau", "message_dau")
    out = spine.join(f, "event_date", "left").join(m, "event_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "event_date",
        F.coalesce("feed_dau", zero).alias("feed_dau"),
        F.coalesce("likes", zero).alias("likes"),
        F.coalesce("views", zero).alias("views"),
        F.col("ctr"),
        F.coalesce("message_dau", zero).alias("message_dau"),
        F.coalesce("messages_sent", zero).alias("messages_sent"),
    )


def _one_day(log: DataFrame, as_of, days_back: int, kpis_by_date) -> DataFrame:
    d = run_date(as_of)
    lo, hi = day_start(d, days_back), day_start(d, days_back - 1)
    spine = F.broadcast(date_spine(log.sparkSession, lo.date(), 1))
    return spine.join(kpis_by_date(time_range(log, lo, hi)), "event_date", "left")


def feed_kpis_on_date(feed: DataFrame, as_of, days_back: int = 1) -> DataFrame:
    """Feed KPIs of the single day ``d - days_back``; NULL when it has no rows."""
    return _one_day(feed, as_of, days_back, feed_kpis_by_date)


def message_kpis_on_date(messages: DataFrame, as_of, days_back: int = 1) -> DataFrame:
    """Messenger KPIs of the single day ``d - days_back``; NULL when it has no rows."""
    return _one_day(messages, as_of, days_back, message_kpis_by_date)


def kpis_on_date(feed: DataFrame, messages: DataFrame, as_of,
                 days_back: int = 1) -> DataFrame:
    """Both services' KPIs of the single day ``d - days_back``.

    A log without rows that day gives NULL measures, never another day's.
    """
    f = feed_kpis_on_date(feed, as_of, days_back).withColumnRenamed("dau", "feed_dau")
    m = message_kpis_on_date(messages, as_of, days_back).withColumnRenamed("dau", "message_dau")
    return (f.join(m, "event_date", "left")
            .select("event_date", "feed_dau", "likes", "views", "ctr",
                    "message_dau", "messages_sent"))


def day_over_day(daily: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Adds each measure's value on the previous calendar day.

    ``measures`` maps a column to the name of its previous-day column. The
    previous day is found by its date, so after a missing day it is NULL
    rather than an older day's value. ``daily`` has one row per day, few enough
    for one window, and is computed once.
    """
    day_before = Window.orderBy(F.unix_date("event_date")).rangeBetween(-1, -1)
    return daily.select("*", *[F.max(c).over(day_before).alias(p) for c, p in measures.items()])


def message_kpi_change(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Messenger DAU and messages with their change from the previous day."""
    d = run_date(as_of)
    daily = message_kpis_by_date(time_range(messages, day_start(d, days + 1), day_start(d)))
    return kpi_change(daily, as_of, days)


def kpi_change(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Day-over-day change and signed labels of daily messenger KPIs."""
    d = run_date(as_of)
    out = day_over_day(daily, {"dau": "prev_dau", "messages_sent": "prev_messages"})
    return (out.where(F.col("event_date") >= date_lit(day_start(d, days).date()))
            .withColumn("dau_pct", pct_change("dau", "prev_dau"))
            .withColumn("messages_pct", pct_change("messages_sent", "prev_messages"))
            .withColumn("dau_label", signed_pct_label("dau_pct", plus_on_zero=True))
            .withColumn("messages_label", signed_pct_label("messages_pct", plus_on_zero=False))
            .select("event_date", "dau", "messages_sent", "prev_dau", "prev_messages",
                    "dau_pct", "messages_pct", "dau_label", "messages_label"))


def _user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and message rows as (event_date, user_id, service flags)."""
    f = feed.select(event_date().alias("event_date"), "user_id",
                    F.lit(True).alias("in_feed"), F.lit(False).alias("in_messages"))
    m = messages.select(event_date().alias("event_date"), "user_id",
                        F.lit(False).alias("in_feed"), F.lit(True).alias("in_messages"))
    return f.unionByName(m)


def app_dau_overlap(feed: DataFrame, messages: DataFrame, as_of,
                    days: int = 7) -> DataFrame:
    """Per day: users of the feed, of the messenger, of both and of either.

    One shuffle on (date, user) flags each user's services, with map-side
    deduplication; a second, tiny one counts per date.
    """
    both = _user_days(trailing_days(feed, as_of, days), trailing_days(messages, as_of, days))
    per_user = (both.groupBy("event_date", "user_id")
                .agg(F.bool_or("in_feed").alias("f"), F.bool_or("in_messages").alias("m")))
    known = F.col("user_id").isNotNull()
    return (per_user.groupBy("event_date")
            .agg(F.count_if(known & F.col("f")).alias("feed_users"),
                 F.count_if(known & F.col("m")).alias("message_users"),
                 F.count_if(known & F.col("f") & F.col("m")).alias("both_users"),
                 F.count_if(known).alias("app_users")))


def dau_approx_daily(feed: DataFrame, messages: DataFrame, as_of, days: int = 7,
                     rsd: float = 0.01) -> DataFrame:
    """Daily distinct users of each service estimated with HyperLogLog++.

    One shuffle of fixed-size sketches per date instead of one row per user;
    ``rsd`` is the relative standard error of the estimate.
    """
    both = _user_days(trailing_days(feed, as_of, days), trailing_days(messages, as_of, days))
    return (both.groupBy("event_date")
            .agg(F.approx_count_distinct(F.when(F.col("in_feed"), F.col("user_id")), rsd)
                 .cast("double").alias("feed_dau"),
                 F.approx_count_distinct(F.when(F.col("in_messages"), F.col("user_id")), rsd)
                 .cast("double").alias("message_dau")))


FEED_DAILY_KPIS_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       round_even(count(*) FILTER (WHERE action = 'like')::DOUBLE
                  / nullif(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 + 0.0 AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
  AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
GROUP BY 1
"""

MESSAGE_DAILY_KPIS_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(user_id) AS BIGINT) AS messages_sent
FROM message_actions
WHERE time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
  AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
GROUP BY 1
"""

DAILY_KPIS_ZERO_FILLED_SQL = f"""
WITH spine AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM range(DATE '2026-02-15', DATE '2026-02-22', INTERVAL 1 DAY) t(d)
), f AS ({FEED_DAILY_KPIS_SQL}), m AS ({MESSAGE_DAILY_KPIS_SQL})
SELECT s.event_date,
       coalesce(f.dau, 0)::BIGINT AS feed_dau, coalesce(f.likes, 0)::BIGINT AS likes,
       coalesce(f.views, 0)::BIGINT AS views, f.ctr,
       coalesce(m.dau, 0)::BIGINT AS message_dau,
       coalesce(m.messages_sent, 0)::BIGINT AS messages_sent
FROM spine s LEFT JOIN f USING (event_date) LEFT JOIN m USING (event_date)
"""

KPIS_ON_DATE_SQL = f"""
WITH f AS ({FEED_DAILY_KPIS_SQL}), m AS ({MESSAGE_DAILY_KPIS_SQL})
SELECT DATE '2026-02-21' AS event_date,
       f.dau AS feed_dau, f.likes, f.views, f.ctr,
       m.dau AS message_dau, m.messages_sent
FROM (SELECT 1) one
LEFT JOIN f ON f.event_date = DATE '2026-02-21'
LEFT JOIN m ON m.event_date = DATE '2026-02-21'
"""

MESSAGE_KPI_CHANGE_SQL = """
WITH daily AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
         CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(count(user_id) AS BIGINT) AS messages_sent
  FROM message_actions
  WHERE time >= TIMESTAMPTZ '2026-02-14 00:00:00+00'
    AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
  GROUP BY 1
), paired AS (
  SELECT c.event_date, c.dau, c.messages_sent,
         p.dau AS prev_dau, p.messages_sent AS prev_messages,
         round_even((c.dau - p.dau)::DOUBLE / nullif(p.dau, 0) * 100 * 100, 0) / 100 + 0.0 AS dau_pct,
         round_even((c.messages_sent - p.messages_sent)::DOUBLE
                    / nullif(p.messages_sent, 0) * 100 * 100, 0) / 100 + 0.0 AS messages_pct
  FROM daily c LEFT JOIN daily p ON p.event_date = c.event_date - 1
  WHERE c.event_date >= DATE '2026-02-15'
)
SELECT *,
       CASE WHEN dau_pct IS NULL THEN 'n/a'
            WHEN dau_pct >= 0 THEN '+' || printf('%.2f', dau_pct)
            ELSE printf('%.2f', dau_pct) END AS dau_label,
       CASE WHEN messages_pct IS NULL THEN 'n/a'
            WHEN messages_pct > 0 THEN '+' || printf('%.2f', messages_pct)
            ELSE printf('%.2f', messages_pct) END AS messages_label
FROM paired
"""

APP_DAU_OVERLAP_SQL = """
WITH f AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
), m AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id
  FROM message_actions
  WHERE time >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
), days AS (SELECT event_date FROM f UNION SELECT event_date FROM m)
SELECT d.event_date,
       (SELECT count(user_id) FROM f WHERE f.event_date = d.event_date)::BIGINT AS feed_users,
       (SELECT count(user_id) FROM m WHERE m.event_date = d.event_date)::BIGINT AS message_users,
       (SELECT count(*) FROM f JOIN m USING (event_date, user_id)
         WHERE f.event_date = d.event_date)::BIGINT AS both_users,
       (SELECT count(*) FROM (SELECT user_id FROM f WHERE f.event_date = d.event_date AND user_id IS NOT NULL
                              UNION SELECT user_id FROM m WHERE m.event_date = d.event_date AND user_id IS NOT NULL))::BIGINT
         AS app_users
FROM days d
"""
