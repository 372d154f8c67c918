"""How much each day's figures grew after its report had run, because records came late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions import ctr
from kpiwatch.streaming.bus import (
    BUS_KEY, EVENT_STREAM_LOAD_SQL, FEED_TOPIC, MESSAGE_TOPIC, accepted, distinct_records, parse_records,
)

REPORT_HOUR = 11
MEASURES = ("feed_dau", "likes", "views", "ctr", "message_dau", "messages_sent")


def report_revisions(records: DataFrame, report_hour: int = REPORT_HOUR) -> DataFrame:
    """Per date and measure: its value when the report ran, its value now, and the difference.

    The report on a date runs at ``report_hour`` UTC on the next one. Records are first
    counted per date and user, both ways at once, so distinct users need no second pass.
    """
    date = F.to_date("time")
    due = F.to_timestamp(F.date_add(date, 1)) + F.expr(f"INTERVAL {report_hour} HOURS")
    known = distinct_records(accepted(parse_records(records)).select(
        *BUS_KEY, "user_id", date.alias("event_date"), "action", (F.col("ingest_time") < due).alias("early")))
    ways = {"reported": F.col("early"), "current": F.lit(True)}
    feed, message = F.col("topic") == FEED_TOPIC, F.col("topic") == MESSAGE_TOPIC
    users = known.groupBy("event_date", "topic", "user_id").agg(*[
        F.count_if(way & rows).alias(f"{name}_{kind}") for name, way in ways.items()
        for kind, rows in (("likes", F.col("action") == "like"), ("views", F.col("action") == "view"),
                           ("rows", F.lit(True)))])
    totals = []
    for way in ways:
        seen = F.col(f"{way}_rows") > 0
        totals += [F.count_if(feed & seen).alias(f"{way}_feed_dau"),
                   F.count_if(message & seen).alias(f"{way}_message_dau"),
                   F.sum(F.when(feed, F.col(f"{way}_likes")).otherwise(0)).alias(f"{way}_likes"),
                   F.sum(F.when(feed, F.col(f"{way}_views")).otherwise(0)).alias(f"{way}_views"),
                   F.sum(F.when(message, F.col(f"{way}_rows")).otherwise(0)).alias(f"{way}_messages_sent")]
    days = users.groupBy("event_date").agg(*totals)
    for way in ways:
        days = days.withColumn(f"{way}_ctr", ctr(f"{way}_likes", f"{way}_views"))
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), *[
        F.col(f"{way}_{m}").cast("double").alias(way) for way in ways]) for m in MEASURES]))
    return days.select("event_date", rows.alias("r")).select("event_date", "r.*").withColumn(
        "difference", F.col("current") - F.col("reported"))


def _measures_sql(rows: str) -> str:
    def count(what: str, where: str) -> str:
        return f"(count({what}) FILTER (WHERE {rows} AND {where}))::DOUBLE"
    likes = count("*", f"topic = '{FEED_TOPIC}' AND action = 'like'")
    views = count("*", f"topic = '{FEED_TOPIC}' AND action = 'view'")
    return ", ".join([
        count("DISTINCT user_id", f"topic = '{FEED_TOPIC}'"), likes, views,
        f"round_even({likes} / nullif({views}, 0) * 100, 0) / 100 + 0.0",
        count("DISTINCT user_id", f"topic = '{MESSAGE_TOPIC}'"), count("*", f"topic = '{MESSAGE_TOPIC}'")])


REPORT_REVISIONS_SQL = f"""
WITH a AS (
  SELECT *, CAST(time AS DATE) AS event_date,
         ingest_time < CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 35 HOUR AS early
  FROM ({EVENT_STREAM_LOAD_SQL})
), d AS (
  SELECT event_date, unnest({list(MEASURES)}) AS measure,
         unnest([{_measures_sql("early")}]) AS reported, unnest([{_measures_sql("true")}]) AS current
  FROM a GROUP BY event_date
)
SELECT *, current - reported AS difference FROM d
"""
