"""Posts behind other events: a spike of views or likes, or a message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import bucket_start
from kpiwatch.operators.detector import POINT_FLAGS_SQL
from kpiwatch.operators.filters import time_range
from kpiwatch.functions.times import day_start, open_bucket_start, run_date
from kpiwatch.operators.buckets import FEED_HISTORY_DAYS

ACTIONS = {"view": "views", "like": "likes"}


def spike_posts(feed: DataFrame, flags: DataFrame, as_of, top: int = 10, minutes: int = 15) -> DataFrame:
    """The posts whose views or likes rose most against the same bucket of the day before, per spike.

    ``flags`` holds the fitted points of the metric series. Spikes are at most one row
    per metric and bucket. Every post competes: its actions are counted
    in each task before they are shuffled, so a viral post fills none.
    """
    d = run_date(as_of)
    spikes = flags.where(F.col("metric").isin(*ACTIONS.values()) & (F.col("flags") > 0) & (F.col("residual") > 0)
                         ).select("metric", "ts")
    # One count serves its own bucket, and the bucket of a day later as the count to compare with.
    rows = time_range(feed, day_start(d, FEED_HISTORY_DAYS + 1), open_bucket_start(as_of, minutes))
    names = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])
    counts = (rows.where(F.col("user_id").isNotNull() & F.col("action").isin(*ACTIONS))
              .select(names[F.col("action")].alias("metric"), "post_id", bucket_start("time", minutes).alias("bucket"))
              .groupBy("metric", "post_id", "bucket").agg(F.count(F.lit(1)).alias("n")))
    sides = F.explode(F.array(F.struct(F.col("bucket").alias("ts"), F.lit(True).alias("now")),
                              F.struct((F.col("bucket") + F.expr("INTERVAL 24 HOURS")).alias("ts"),
                                       F.lit(False).alias("now"))))
    paired = (counts.select("metric", "post_id", "n", sides.alias("side"))
              .select("metric", "post_id", "n", "side.ts", "side.now").join(spikes, ["metric", "ts"])
              .groupBy("metric", "ts", "post_id")
              .agg(F.coalesce(F.sum(F.when(F.col("now"), F.col("n"))), F.lit(0)).alias("actions"),
                   F.coalesce(F.sum(F.when(~F.col("now"), F.col("n"))), F.lit(0)).alias("day_before"))
              .withColumn("increase", F.col("actions") - F.col("day_before")).where("increase > 0"))
    best = Window.partitionBy("metric", "ts").orderBy(F.desc("increase"), "post_id")
    return (paired.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("metric", "ts", "post_id", "rank", "actions", "day_before", "increase"))


def post_before_message(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every message with the post its sender had last acted on, and how and when.

    Users' rows are put in order hour by hour, so that a very active one is split.
    The last action of the hours before is carried into each hour with messages.
    """
    hour = F.date_trunc("hour", "time")
    action = F.struct("time", "post_id", "action")
    acts = (feed.where("user_id IS NOT NULL AND time IS NOT NULL").groupBy("user_id", "time")
            .agg(F.max(action).alias("act")).withColumn("hour", hour))
    known = F.col("user_id").isNotNull()
    sent = messages.where(known).select(
        "user_id", "time", "receiver_id", F.lit(None).cast(acts.schema["act"].dataType).alias("act"),
        hour.alias("hour"))
    hours = (acts.select("user_id", "hour", "act", F.lit(False).alias("asks"))
             .unionByName(sent.select("user_id", "hour", "act", F.lit(True).alias("asks")))
             .groupBy("user_id", "hour").agg(F.max("act").alias("last"), F.max("asks").alias("asks")))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.withColumn("act", F.max("last").over(earlier)).where("asks AND act IS NOT NULL")
               .select("user_id", F.col("act.time").alias("time"), "act", "hour"))
    message = F.lit(True).alias("message")
    rows = (acts.unionByName(carried).withColumn("receiver_id", F.lit(None).cast("bigint"))
            .withColumn("message", F.lit(False)).unionByName(sent.select("*", message)))
    # Actions at the very time of the message count too, so its peers are included.
    until = Window.partitionBy("user_id", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("act", F.max("act").over(until)).where("message")
    unknown = messages.where(~known).select("user_id", "time", "receiver_id", F.lit(None).cast(
        acts.schema["act"].dataType).alias("act"))
    return found.select("user_id", "time", "receiver_id", "act").unionByName(unknown).select(
        "user_id", "receiver_id", F.col("time").alias("message_time"), "act.post_id", "act.action",
        F.col("act.time").alias("action_time"))


SPIKE_POSTS_SQL = f"""
WITH s AS (SELECT metric, ts FROM ({POINT_FLAGS_SQL})
           WHERE metric IN ('views', 'likes') AND flags > 0 AND residual > 0),
c AS (SELECT CASE action WHEN 'view' THEN 'views' ELSE 'likes' END AS metric, post_id,
             time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(*)::BIGINT AS n
      FROM feed_actions WHERE user_id IS NOT NULL AND action IN ('view', 'like') GROUP BY ALL)
SELECT s.metric, s.ts, c.post_id,
       row_number() OVER (PARTITION BY s.metric, s.ts ORDER BY c.n - coalesce(p.n, 0) DESC, c.post_id)::INT AS rank,
       c.n AS actions, coalesce(p.n, 0) AS day_before, c.n - coalesce(p.n, 0) AS increase
FROM s JOIN c USING (metric, ts)
LEFT JOIN c p ON p.metric = s.metric AND p.post_id = c.post_id AND p.ts = s.ts - INTERVAL 1 DAY
WHERE c.n > coalesce(p.n, 0)
QUALIFY rank <= 10
"""

POST_BEFORE_MESSAGE_SQL = """
WITH a AS (
  SELECT user_id, time, max({'p': post_id, 'a': action}) AS act
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT m.user_id, m.receiver_id, m.time AT TIME ZONE 'UTC' AS message_time, a.act.p AS post_id,
       a.act.a AS action, a.time AT TIME ZONE 'UTC' AS action_time
FROM message_actions m ASOF LEFT JOIN a ON m.user_id = a.user_id AND m.time >= a.time
"""
