"""What single users do: daily activity, retention and experiment groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.times import date_lit, day_start, run_date, ts_lit
from kpiwatch.operators.kpis import event_date


ACTIVITY_COUNTS = ("views", "likes", "messages_sent", "messages_received", "users_messaged", "users_heard_from")
DAILY_ACTIVITY = "event_date date, user_id long, " + ", ".join(f"{c} long" for c in ACTIVITY_COUNTS)


def user_daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date and user: views, likes, messages sent and received, and partners of both kinds.

    Messages are first counted per sender and receiver, so repeated partners
    are one row when both sides are added up. Every count is pre-aggregated in
    each task, which keeps a very active user or account from filling one.
    """
    counts = ACTIVITY_COUNTS

    def row(**known):
        return [F.coalesce(known[c], F.lit(0)).cast("bigint").alias(c) if c in known
                else F.lit(0).cast("bigint").alias(c) for c in counts]

    date = event_date().alias("event_date")
    acted = feed.select(date, "user_id", *row(views=(F.col("action") == "view").cast("int"),
                                              likes=(F.col("action") == "like").cast("int")))
    pairs = messages.groupBy(date, "user_id", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(
        F.struct(F.col("user_id").alias("user"), F.col("receiver_id").alias("other"), F.lit(True).alias("sent")),
        F.struct(F.col("receiver_id").alias("user"), F.col("user_id").alias("other"), F.lit(False).alias("sent"))))
    sent, known = F.col("side.sent"), F.col("side.other").isNotNull()
    wrote = pairs.select("event_date", "n", sides.alias("side")).select(
        "event_date", F.col("side.user").alias("user_id"),
        *row(messages_sent=F.when(sent, F.col("n")), messages_received=F.when(~sent, F.col("n")),
             users_messaged=(sent & known).cast("int"), users_heard_from=(~sent & known).cast("int")))
    return (acted.unionByName(wrote).where("event_date IS NOT NULL AND user_id IS NOT NULL")
            .groupBy("event_date", "user_id").agg(*[F.sum(c).alias(c) for c in counts]))


def retention_cohorts(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per first active date and later day: users of that cohort active again.

    A user is active on a date with a feed row or a sent message. Each user's
    dates, at most one per calendar day, meet in one array, from which the
    cohort follows without a second shuffle of users.
    """
    d = run_date(as_of)
    days = feed.select("time", "user_id").unionByName(messages.select("time", "user_id")).where(
        (F.col("time") < ts_lit(day_start(d))) & F.col("user_id").isNotNull())
    users = days.groupBy("user_id").agg(F.collect_set(event_date()).alias("dates"))
    first = F.array_min("dates")
    active = (users.select(first.alias("cohort_date"), F.explode("dates").alias("date"))
              .groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("users")))
    by_day = F.map_from_entries(F.collect_list(F.struct("day_number", "users")))
    last = F.date_diff(date_lit(d - dt.timedelta(days=1)), "cohort_date")
    found = F.coalesce(F.try_element_at("by_day", F.col("day_number")), F.lit(0))
    return (active.groupBy("cohort_date").agg(by_day.alias("by_day"))
            .withColumn("day_number", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("cohort_users", F.try_element_at("by_day", F.lit(0)))
            .select("cohort_date", "day_number", "cohort_users", found.alias("active_users"),
                    (found / F.col("cohort_users")).alias("retention")))


def weekly_audience(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per whole week: active users, and which of them are new, kept or returned, and who was lost.

    Each user's active weeks, at most one per calendar week, meet in one array. It
    tells what the user counts as in each of them, and in the week after a last one.
    """
    d = run_date(as_of)
    monday = d - dt.timedelta(days=d.weekday())
    week = F.to_date(F.date_trunc("week", "time"))
    rows = feed.select("time", "user_id").unionByName(messages.select("time", "user_id")).where(
        (F.col("time") < ts_lit(day_start(monday))) & F.col("user_id").isNotNull())
    users = rows.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    after = F.filter(F.transform("weeks", lambda w: F.date_add(w, 7)),
                     lambda w: ~F.array_contains("weeks", w) & (w < date_lit(monday)))

    def kind(w):
        return (F.when(w == F.array_min("weeks"), "new_users")
                .when(F.array_contains("weeks", F.date_sub(w, 7)), "kept_users").otherwise("returned_users"))

    seen = F.concat(F.transform("weeks", lambda w: F.struct(w.alias("week"), kind(w).alias("kind"))),
                    F.transform(after, lambda w: F.struct(w.alias("week"), F.lit("lost_users").alias("kind"))))
    counts = (users.select(F.explode(seen).alias("s")).groupBy("s.week", "s.kind").agg(F.count(F.lit(1)).alias("n")))
    by_week = F.map_from_entries(F.collect_list(F.struct(F.struct("week", "kind"), "n")))
    spine = (counts.agg(F.min("week").alias("first"), by_week.alias("found")).where("first IS NOT NULL")
             .select("found", F.explode(F.sequence("first", date_lit(monday - dt.timedelta(days=7)),
                                                   F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    kinds = {k: F.coalesce(F.try_element_at("found", F.struct(F.col("week_start").alias("week"),
                                                              F.lit(k).alias("kind"))), F.lit(0)).alias(k)
             for k in ("new_users", "kept_users", "returned_users", "lost_users")}
    return spine.select("week_start", *kinds.values()).select(
        "week_start", F.expr("new_users + kept_users + returned_users").alias("active_users"), *kinds)


def experiment_ctr(feed: DataFrame, as_of) -> DataFrame:
    """Mean click-through rate per user of every pair of experiment groups, with Welch's t.

    Users without views in a group are left out of it. Only the groups' own
    rows, one each, are paired.
    """
    before = feed.where((F.col("time") < ts_lit(day_start(run_date(as_of)))) & F.col("user_id").isNotNull())
    users = before.groupBy("exp_group", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views"))
    rate = F.col("likes") / F.col("views")
    groups = (users.where("views > 0").select("exp_group", rate.alias("ctr")).groupBy("exp_group")
              .agg(F.count("ctr").alias("users"), F.avg("ctr").alias("ctr"), F.var_samp("ctr").alias("var")))
    a = groups.toDF("group_a", "users_a", "ctr_a", "var_a")
    b = groups.toDF("group_b", "users_b", "ctr_b", "var_b")
    diff = F.col("ctr_b") - F.col("ctr_a")
    root = F.sqrt(F.col("var_a") / F.col("users_a") + F.col("var_b") / F.col("users_b"))
    return a.join(b, F.col("group_a") < F.col("group_b")).select(
        "group_a", "group_b", "users_a", "users_b", "ctr_a", "ctr_b", diff.alias("diff"),
        (diff / F.nullif(root, F.lit(0.0))).alias("t_stat"))


USER_DAILY_ACTIVITY_SQL = """
WITH m AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id AS sender, receiver_id FROM message_actions
), a AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, action, NULL AS side, NULL AS other
  FROM feed_actions
  UNION ALL SELECT event_date, sender, NULL, 'sent', receiver_id FROM m
  UNION ALL SELECT event_date, receiver_id, NULL, 'received', sender FROM m
)
SELECT event_date, user_id, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE side = 'sent') AS messages_sent,
       count(*) FILTER (WHERE side = 'received') AS messages_received,
       count(DISTINCT other) FILTER (WHERE side = 'sent') AS users_messaged,
       count(DISTINCT other) FILTER (WHERE side = 'received') AS users_heard_from
FROM a WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""

RETENTION_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id
  FROM (SELECT time, user_id FROM feed_actions UNION ALL SELECT time, user_id FROM message_actions)
  WHERE time < TIMESTAMPTZ '2026-02-22 00:00:00+00' AND user_id IS NOT NULL
), c AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY 1),
s AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY 1),
n AS (SELECT cohort_date, unnest(range(0, DATE '2026-02-22' - cohort_date)) AS day_number, cohort_users FROM s),
r AS (SELECT cohort_date, day - cohort_date AS day_number, count(*) AS users FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_number, cohort_users, coalesce(users, 0) AS active_users,
       coalesce(users, 0) / cohort_users AS retention
FROM n LEFT JOIN r USING (cohort_date, day_number)
"""

WEEKLY_AUDIENCE_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week, user_id
  FROM (SELECT time, user_id FROM feed_actions UNION ALL SELECT time, user_id FROM message_actions)
  WHERE time < TIMESTAMPTZ '2026-02-16 00:00:00+00' AND user_id IS NOT NULL
), w AS (
  SELECT CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP), TIMESTAMP '2026-02-09', INTERVAL 7 DAY)) AS DATE)
         AS week_start
  FROM a
), k AS (
  SELECT a.week, a.week = min(a.week) OVER (PARTITION BY a.user_id) AS new, b.user_id IS NOT NULL AS kept
  FROM a LEFT JOIN a b ON b.user_id = a.user_id AND b.week = a.week - 7
)
SELECT week_start, (SELECT count(*) FROM k WHERE week = week_start) AS active_users,
       (SELECT count(*) FROM k WHERE week = week_start AND new) AS new_users,
       (SELECT count(*) FROM k WHERE week = week_start AND kept) AS kept_users,
       (SELECT count(*) FROM k WHERE week = week_start AND NOT new AND NOT kept) AS returned_users,
       (SELECT count(*) FROM a WHERE week = week_start - 7
          AND user_id NOT IN (SELECT user_id FROM a b WHERE b.week = week_start)) AS lost_users
FROM w
"""

EXPERIMENT_CTR_SQL = """
WITH u AS (
  SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE time < TIMESTAMPTZ '2026-02-22 00:00:00+00' AND user_id IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT exp_group, count(*) AS n, avg(likes / views) AS ctr, var_samp(likes / views) AS v
  FROM u WHERE views > 0 GROUP BY 1
)
SELECT a.exp_group AS group_a, b.exp_group AS group_b, a.n AS users_a, b.n AS users_b, a.ctr AS ctr_a,
       b.ctr AS ctr_b, b.ctr - a.ctr AS diff, (b.ctr - a.ctr) / nullif(sqrt(a.v / a.n + b.v / b.n), 0) AS t_stat
FROM g a JOIN g b ON a.exp_group < b.exp_group
"""
