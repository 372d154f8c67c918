"""The daily report: KPI texts of both services and the data of nine charts.

Charts are returned as points ``(chart, label, x, y)`` and stored in the
outbox as arrays of points, ready for any drawing or delivery tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import date_label, fmt2
from kpiwatch.functions.times import date_lit, day_start, run_date
from kpiwatch.operators import kpis as K
from kpiwatch.operators import segments as S
from kpiwatch.operators.filters import time_range, trailing_days
from kpiwatch.session import cut_lineage

LINE_CHARTS = (
    ("feed_dau", "dau", "feed_dau"),
    ("feed_views_likes", "views", "views"),
    ("feed_views_likes", "likes", "likes"),
    ("feed_ctr", "ctr", "ctr"),
    ("message_dau", "dau", "message_dau"),
    ("messages", "messages_sent", "messages_sent"),
)

CHART_TITLES = {
    "feed_dau": "Feed: daily active users, last 7 days",
    "feed_views_likes": "Feed: views and likes, last 7 days",
    "feed_ctr": "Feed: click-through rate, last 7 days",
    "message_dau": "Messenger: daily active users, last 7 days",
    "messages": "Messenger: messages sent, last 7 days",
    "service_actions": "Share of feed actions and messages in all activity",
    "service_dau": "Share of feed and messenger in summed segment DAU",
    "source_actions": "Share of activity by service and traffic source",
    "os_actions": "Share of activity by service and OS",
}

FEED_ITEMS = ("feed_dau", "feed_views_likes", "feed_ctr")
MESSAGE_ITEMS = ("message_dau", "messages")


REPORT_ITEMS = ("feed_text", *FEED_ITEMS, "message_text", *MESSAGE_ITEMS,
                *[c for c, _ in S.SHARE_CHARTS])


def _n(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def _spine(spark, as_of, days: int):
    return F.broadcast(K.date_spine(spark, day_start(run_date(as_of), days).date(), days))


def line_points_from(feed_kpis: DataFrame, message_kpis: DataFrame, as_of,
                     days: int = 7) -> DataFrame:
    """Line chart points from the daily KPI tables of both services."""
    f = feed_kpis.withColumnRenamed("dau", "feed_dau")
    m = message_kpis.withColumnRenamed("dau", "message_dau")
    wide = (_spine(feed_kpis.sparkSession, as_of, days)
            .join(f, "event_date", "left").join(m, "event_date", "left"))
    pts = F.explode(F.array(*[
        F.struct(F.lit(chart).alias("chart"), F.lit(label).alias("label"),
                 F.col(col).cast("double").alias("y")) for chart, label, col in LINE_CHARTS]))
    return (wide.select(date_label("event_date").alias("x"), pts.alias("p"))
            .select("p.chart", "p.label", "x", "p.y"))


def share_points_from(totals: DataFrame) -> DataFrame:
    """Share chart points from the segment totals."""
    return S.report_shares(totals).select(
        "chart", "label", date_label("event_date").alias("x"), F.col("share").alias("y"))


def feed_text_from(feed_kpis: DataFrame, as_of, days: int = 1) -> DataFrame:
    """The feed text of yesterday, or of each of the last ``days`` days, from the daily feed KPIs."""
    day = _spine(feed_kpis.sparkSession, as_of, days).join(feed_kpis, "event_date", "left")
    text = F.concat(F.lit("Feed report for "), F.col("report_date"),
                    F.lit(": DAU "), _n("dau"), F.lit(", likes "), _n("likes"),
                    F.lit(", views "), _n("views"), F.lit(", CTR "), fmt2("ctr"))
    return (day.select(date_label("event_date").alias("report_date"), "dau", "likes", "views", "ctr")
            .withColumn("text", text))


def message_text_from(message_kpis: DataFrame, as_of, days: int = 1) -> DataFrame:
    """The messenger text of yesterday, or of each of the last ``days`` days.

    The daily messenger KPIs must hold the day before the first one too.
    """
    change = K.kpi_change(message_kpis, as_of, days)
    row = _spine(message_kpis.sparkSession, as_of, days).join(change, "event_date", "left")
    na = F.lit("n/a")

    def pct(label):
        return F.when(F.col(label).isNull() | (F.col(label) == "n/a"), na).otherwise(
            F.concat(F.col(label), F.lit("%")))
    text = F.concat(F.lit("Messenger report for "), F.col("report_date"),
                    F.lit(": DAU "), _n("dau"), F.lit(" ("), pct("dau_label"),
                    F.lit(" vs day before), messages sent "), _n("messages_sent"),
                    F.lit(" ("), pct("messages_label"), F.lit(" vs day before)"))
    return (row.select(date_label("event_date").alias("report_date"), "dau", "messages_sent",
                       F.coalesce("dau_label", na).alias("dau_label"),
                       F.coalesce("messages_label", na).alias("messages_label"))
            .withColumn("text", text))


def report_line_points(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Points of the five line charts, one per chart, series and day."""
    return line_points_from(K.feed_daily_kpis(feed, as_of, days),
                            K.message_daily_kpis(messages, as_of, days), as_of, days)


def feed_report_text(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's feed summary: date, DAU, likes, views and CTR."""
    return feed_text_from(K.feed_kpis_on_date(feed, as_of, 1), as_of)


def message_report_text(messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's messenger summary: DAU and messages with their change."""
    d = run_date(as_of)
    daily = K.message_kpis_by_date(time_range(messages, day_start(d, 2), day_start(d)))
    return message_text_from(daily, as_of)


def items_from(points: DataFrame, feed_text: DataFrame, message_text: DataFrame, by=()) -> DataFrame:
    """The report's outbox items from its chart points and two texts, for each value of ``by``."""
    seq = {name: i + 1 for i, name in enumerate(REPORT_ITEMS)}
    charts = (points.groupBy(*by, "chart")
              .agg(F.array_sort(F.collect_list(F.struct("label", "x", "y"))).alias("points")))
    seq_map = F.create_map(*[x for k, v in seq.items() for x in (F.lit(k), F.lit(v))])
    title_map = F.create_map(*[x for k, v in CHART_TITLES.items() for x in (F.lit(k), F.lit(v))])
    chart_items = charts.select(
        *by, seq_map[F.col("chart")].alias("seq"), F.lit("chart").alias("kind"),
        title_map[F.col("chart")].alias("title"), F.lit(None).cast("string").alias("text"),
        "points")
    no_points = F.lit(None).cast("array<struct<label:string,x:string,y:double>>")
    f = feed_text.select(*by, F.lit(seq["feed_text"]).alias("seq"), F.lit("text").alias("kind"),
                         F.lit("Feed daily report").alias("title"), "text", no_points.alias("points"))
    m = message_text.select(*by, F.lit(seq["message_text"]).alias("seq"), F.lit("text").alias("kind"),
                            F.lit("Messenger daily report").alias("title"), "text",
                            no_points.alias("points"))
    return f.unionByName(m).unionByName(chart_items)


def daily_report_items(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The report's 11 outbox items in delivery order.

    Feed text, three feed charts, messenger text, two messenger charts and
    the four share charts. Each log is scanned once, into counts per date,
    source, OS and user; that table is stored in the checkpoint folder and
    every KPI, segment table, share and text of the report derives from it.
    Each chart's points are a sorted array, at most days x layers long.
    """
    fu = cut_lineage(K.feed_user_segments(trailing_days(feed, as_of, days)), "feed-user-segments")
    mu = cut_lineage(K.message_user_segments(trailing_days(messages, as_of, days)),
                     "message-user-segments")
    f_kpis, m_kpis = K.feed_kpis_from_segments(fu), K.message_kpis_from_segments(mu)
    totals = S.segment_totals(S.feed_segments_from(fu), S.message_segments_from(mu), as_of, days)
    points = line_points_from(f_kpis, m_kpis, as_of, days).unionByName(share_points_from(totals))
    return items_from(points, feed_text_from(f_kpis, as_of), message_text_from(m_kpis, as_of))


def report_items_of_runs(feed: DataFrame, messages: DataFrame, first, last, days: int = 7) -> DataFrame:
    """The items of ``daily_report_items`` for every run date from ``first`` to ``last``, with their ``run_id``.

    A day's figures are the same in every report that shows it. They are computed once for
    the whole range and then dealt to the runs of the ``days`` days after it.
    """
    first, last = run_date(first), run_date(last)
    runs = (last - first).days + 1
    span = runs - 1 + days
    fu = cut_lineage(K.feed_user_segments(trailing_days(feed, last, span)), "feed-user-segments")
    mu = cut_lineage(K.message_user_segments(trailing_days(messages, last, span)), "message-user-segments")
    f_kpis, m_kpis = K.feed_kpis_from_segments(fu), K.message_kpis_from_segments(mu)
    totals = S.segment_totals(S.feed_segments_from(fu), S.message_segments_from(mu), last, span)
    later = F.explode(F.sequence(F.date_add(F.to_date("x"), 1), F.date_add(F.to_date("x"), days)))
    points = (line_points_from(f_kpis, m_kpis, last, span).unionByName(share_points_from(totals))
              .select("*", later.alias("run_date")).where(F.col("run_date").between(date_lit(first), date_lit(last)))
              .select(date_label("run_date").alias("run_id"), "chart", "label", "x", "y"))
    texts = [text.withColumn("run_id", date_label(F.date_add(F.to_date("report_date"), 1)))
             for text in (feed_text_from(f_kpis, last, runs), message_text_from(m_kpis, last, runs))]
    return items_from(points, *texts, by=("run_id",))


def points_of_items(items: DataFrame, *keep: str) -> DataFrame:
    """Chart points ``(chart, label, x, y)`` back from stored report items, after the columns in ``keep``."""
    charts = F.array(*[F.lit(c) for c in REPORT_ITEMS])
    return (items.where(F.col("kind") == "chart")
            .select(*keep, F.element_at(charts, F.col("seq")).alias("chart"), F.explode("points").alias("p"))
            .select(*keep, "chart", "p.label", "p.x", "p.y"))


REPORT_LINE_POINTS_SQL = f"""
WITH spine AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM range(DATE '2026-02-15', DATE '2026-02-22', INTERVAL 1 DAY) t(d)
), f AS ({K.FEED_DAILY_KPIS_SQL}), m AS ({K.MESSAGE_DAILY_KPIS_SQL}),
w AS (
  SELECT strftime(s.event_date, '%Y-%m-%d') AS x, f.dau AS feed_dau, f.views, f.likes, f.ctr,
         m.dau AS message_dau, m.messages_sent
  FROM spine s LEFT JOIN f USING (event_date) LEFT JOIN m USING (event_date)
)
SELECT 'feed_dau' AS chart, 'dau' AS label, x, feed_dau::DOUBLE AS y FROM w
UNION ALL SELECT 'feed_views_likes', 'views', x, views::DOUBLE FROM w
UNION ALL SELECT 'feed_views_likes', 'likes', x, likes::DOUBLE FROM w
UNION ALL SELECT 'feed_ctr', 'ctr', x, ctr FROM w
UNION ALL SELECT 'message_dau', 'dau', x, message_dau::DOUBLE FROM w
UNION ALL SELECT 'messages', 'messages_sent', x, messages_sent::DOUBLE FROM w
"""

DAILY_REPORT_SQL = f"""
WITH l AS ({REPORT_LINE_POINTS_SQL}),
sh AS (
  SELECT 'service_actions' AS chart, * FROM ({S.ACTIVITY_SHARE_BY_SERVICE_SQL})
  UNION ALL SELECT 'service_dau', * FROM ({S.DAU_SHARE_BY_SERVICE_SQL})
  UNION ALL SELECT 'source_actions', * FROM ({S.ACTIVITY_SHARE_BY_SOURCE_SQL})
  UNION ALL SELECT 'os_actions', * FROM ({S.ACTIVITY_SHARE_BY_OS_SQL})
)
SELECT chart, label, x, y FROM l
UNION ALL
SELECT chart, label, strftime(event_date, '%Y-%m-%d') AS x, share AS y FROM sh
"""


def _report_sql_of(run: str) -> str:
    """The daily report's SQL for another run date, over the logs as the load jobs store them."""
    day = run_date(run)
    first = day_start(day, 7).date().isoformat()
    sql = DAILY_REPORT_SQL.replace("2026-02-15", "<first>").replace("2026-02-22", day.isoformat())
    return f"SELECT DATE '{day}' AS run_date, * FROM ({sql.replace('<first>', first)})"


REPORT_BACKFILL_SQL = """
WITH feed_actions AS (SELECT * FROM main.feed_actions WHERE action IN ('view', 'like')),
message_actions AS (SELECT * FROM main.message_actions WHERE user_id IS NOT NULL)
""" + " UNION ALL ".join(_report_sql_of(f"2026-02-{day:02d}") for day in range(8, 23))
