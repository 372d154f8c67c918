"""Traffic-source and OS segments of both services, and the daily share charts.

Segment tables are aggregated before anything is paired or joined, so every
join here is between tables bounded by days x segment values, never by
events. Joins carry no broadcast hint: adaptive execution measures the
aggregated side at run time and broadcasts it only when it is small,
falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.times import day_start, run_date
from kpiwatch.operators.filters import trailing_days
from kpiwatch.operators.kpis import date_spine, event_date

SERVICES = ("feed", "messages")
LISTED_VALUES = (("source", "organic"), ("source", "ads"), ("os", "iOS"), ("os", "Android"))

# Layers of the report's four stacked share charts, in drawing order.
SHARE_CHARTS = (
    ("service_actions", ("feed", "messages")),
    ("service_dau", ("feed", "messages")),
    ("source_actions", ("feed_organic", "feed_ads", "messages_organic", "messages_ads")),
    ("os_actions", ("feed_iOS", "feed_Android", "messages_iOS", "messages_Android")),
)


def feed_segment_daily(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day, source and OS value: feed actions with a user and distinct users."""
    return (trailing_days(feed, as_of, days)
            .groupBy(event_date().alias("event_date"), "source", "os")
            .agg(F.count("user_id").alias("actions"), F.count_distinct("user_id").alias("dau")))


def message_segment_daily(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day, source and OS value: messages with a sender and distinct senders."""
    return (trailing_days(messages, as_of, days)
            .groupBy(event_date().alias("event_date"), "source", "os")
            .agg(F.count("user_id").alias("messages_sent"),
                 F.count_distinct("user_id").alias("dau")))


def feed_segments_from(user_segments: DataFrame) -> DataFrame:
    """``feed_segment_daily`` from per-user segment counts."""
    known = F.col("user_id").isNotNull()
    return (user_segments.groupBy("event_date", "source", "os")
            .agg(F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).cast("bigint")
                 .alias("actions"),
                 F.count("user_id").alias("dau")))


def message_segments_from(user_segments: DataFrame) -> DataFrame:
    """``message_segment_daily`` from per-sender segment counts."""
    known = F.col("user_id").isNotNull()
    return (user_segments.groupBy("event_date", "source", "os")
            .agg(F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).cast("bigint")
                 .alias("messages_sent"),
                 F.count("user_id").alias("dau")))


def segment_cube(feed_seg: DataFrame, msg_seg: DataFrame) -> DataFrame:
    """Every feed segment paired with every message segment of the same date.

    Pairing on the date alone repeats each feed segment once per message
    segment of its date and the reverse. The size is bounded by the segment
    values per day.
    """
    f = feed_seg.select("event_date", F.col("source").alias("feed_source"),
                        F.col("os").alias("feed_os"), "actions",
                        F.col("dau").alias("feed_dau"))
    m = msg_seg.select("event_date", F.col("source").alias("message_source"),
                       F.col("os").alias("message_os"), "messages_sent",
                       F.col("dau").alias("message_dau"))
    return f.join(m, "event_date", "inner").select(
        "event_date", "feed_source", "feed_os", "message_source", "message_os",
        "actions", "feed_dau", "messages_sent", "message_dau")


def _listed(seg: DataFrame, service: str, activity: str) -> DataFrame:
    pairs = F.explode(F.array(
        F.struct(F.lit("source").alias("dim"), F.col("source").alias("value")),
        F.struct(F.lit("os").alias("dim"), F.col("os").alias("value"))))
    cond = F.lit(False)
    for dim, value in LISTED_VALUES:
        cond = cond | ((F.col("dim") == dim) & (F.col("value") == value))
    return (seg.select("event_date", F.col(activity).alias("activity"), "dau",
                       pairs.alias("p"))
            .select("event_date", F.lit(service).alias("service"), "p.dim", "p.value",
                    "activity", "dau")
            .where(cond))


def segment_totals(feed_seg: DataFrame, msg_seg: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day and service, activity and summed DAU of each listed source and OS.

    Summed DAU counts a user once per segment, so it can exceed distinct users.
    """
    d = run_date(as_of)
    dates = date_spine(feed_seg.sparkSession, day_start(d, days).date(), days)
    return segment_totals_on(F.broadcast(dates), feed_seg, msg_seg)


def segment_totals_on(dates: DataFrame, feed_seg: DataFrame, msg_seg: DataFrame) -> DataFrame:
    """Segment totals for the listed dates, whatever span each of them stands for.

    Every (date, service, dimension, value) has a row, zero when empty.
    """
    rows = _listed(feed_seg, "feed", "actions").unionByName(
        _listed(msg_seg, "messages", "messages_sent"))
    sums = (rows.groupBy("event_date", "service", "dim", "value")
            .agg(F.sum("activity").alias("activity"), F.sum("dau").alias("dau")))
    labels = F.explode(F.array(*[
        F.struct(F.lit(s).alias("service"), F.lit(dim).alias("dim"), F.lit(v).alias("value"))
        for s in SERVICES for dim, v in LISTED_VALUES]))
    spine = (dates.select("event_date", labels.alias("l"))
             .select("event_date", "l.service", "l.dim", "l.value"))
    zero = F.lit(0).cast("bigint")
    return (spine.join(sums, ["event_date", "service", "dim", "value"], "left")
            .select("event_date", "service", "dim", "value",
                    F.coalesce("activity", zero).alias("activity"),
                    F.coalesce("dau", zero).alias("dau")))


def _share(parts: DataFrame, by=("event_date",)) -> DataFrame:
    total = F.sum("part").over(Window.partitionBy(*by))
    return parts.withColumn("share", F.try_divide(F.col("part").cast("double"),
                                                  total.cast("double")))


def service_shares(totals: DataFrame, measure: str) -> DataFrame:
    """Each service's share of a measure, over the listed traffic sources."""
    parts = (totals.where(F.col("dim") == "source")
             .groupBy("event_date", F.col("service").alias("label"))
             .agg(F.sum(measure).alias("part")))
    return _share(parts).select("event_date", "label", "share")


def segment_shares(totals: DataFrame, dim: str, measure: str) -> DataFrame:
    """Shares of a measure by service and value of ``dim``, four layers a day."""
    parts = (totals.where(F.col("dim") == dim)
             .select("event_date", F.concat_ws("_", "service", "value").alias("label"),
                     F.col(measure).alias("part")))
    return _share(parts).select("event_date", "label", "share")


def activity_share_by_service(totals: DataFrame) -> DataFrame:
    """Feed actions against messages, counting organic and ads traffic only."""
    return service_shares(totals, "activity")


def dau_share_by_service(totals: DataFrame) -> DataFrame:
    """Summed segment DAU of the feed against the messenger."""
    return service_shares(totals, "dau")


def dau_share_by_source(totals: DataFrame) -> DataFrame:
    """Summed segment DAU by service and traffic source."""
    return segment_shares(totals, "source", "dau")


def activity_share_by_source(totals: DataFrame) -> DataFrame:
    """Activity by service and traffic source."""
    return segment_shares(totals, "source", "activity")


def activity_share_by_os(totals: DataFrame) -> DataFrame:
    """Activity by service and OS, counting iOS and Android only."""
    return segment_shares(totals, "os", "activity")


def _cube_side(seg: DataFrame, activity: str, prefix: str) -> DataFrame:
    """Per date: segment count and the conditional sums each cube label needs."""
    listed_source = F.col("source").isin("organic", "ads")

    def s(col, cond):
        return F.sum(F.when(cond, F.col(col)).otherwise(0))
    return seg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias(f"{prefix}_segments"),
        s(activity, listed_source).alias(f"{prefix}_service_actions"),
        s("dau", listed_source).alias(f"{prefix}_service_dau"),
        s("dau", F.col("source") == "organic").alias(f"{prefix}_organic_dau"),
        s("dau", F.col("source") == "ads").alias(f"{prefix}_ads_dau"),
        s(activity, F.col("os") == "iOS").alias(f"{prefix}_ios_actions"),
        s(activity, F.col("os") == "Android").alias(f"{prefix}_android_actions"))


def cube_shares(feed_seg: DataFrame, msg_seg: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Share numbers summed over the date-paired segment cube.

    Each feed segment appears in the cube once per message segment of its
    date and the reverse, so a sum over cube rows equals the one-sided sum
    times the other side's segment count. That gives the exact numbers
    without materializing the pairs.
    """
    f = _cube_side(feed_seg, "actions", "f")
    m = _cube_side(msg_seg, "messages_sent", "m")
    d = run_date(as_of)
    spine = date_spine(feed_seg.sparkSession, day_start(d, days).date(), days)
    sides = F.broadcast(spine).join(f, "event_date", "left").join(m, "event_date", "left")
    nf, nm = F.col("f_segments"), F.col("m_segments")
    parts = [
        ("service_actions", "feed", F.col("f_service_actions") * nm),
        ("service_actions", "messages", F.col("m_service_actions") * nf),
        ("service_dau", "feed", F.col("f_service_dau") * nm),
        ("service_dau", "messages", F.col("m_service_dau") * nf),
        ("source_dau", "feed_organic", F.col("f_organic_dau") * nm),
        ("source_dau", "feed_ads", F.col("f_ads_dau") * nm),
        ("source_dau", "messages_organic", F.col("m_organic_dau") * nf),
        ("source_dau", "messages_ads", F.col("m_ads_dau") * nf),
        ("os_actions", "feed_iOS", F.col("f_ios_actions") * nm),
        ("os_actions", "feed_Android", F.col("f_android_actions") * nm),
        ("os_actions", "messages_iOS", F.col("m_ios_actions") * nf),
        ("os_actions", "messages_Android", F.col("m_android_actions") * nf),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("chart"), F.lit(lab).alias("label"),
                 p.cast("bigint").alias("part")) for c, lab, p in parts]))
    long = sides.select("event_date", rows.alias("r")).select(
        "event_date", "r.chart", "r.label", "r.part")
    return _share(long, ("event_date", "chart")).select("event_date", "chart", "label", "share")


def cube_shares_direct(cube: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The same shares summed over materialized cube rows, label by label."""
    def s(col, cond):
        return F.sum(F.when(cond, F.col(col)).otherwise(0))
    fs, ms = F.col("feed_source"), F.col("message_source")
    sums = cube.groupBy("event_date").agg(
        s("actions", fs.isin("organic", "ads")).alias("service_actions|feed"),
        s("messages_sent", ms.isin("organic", "ads")).alias("service_actions|messages"),
        s("feed_dau", fs.isin("organic", "ads")).alias("service_dau|feed"),
        s("message_dau", ms.isin("organic", "ads")).alias("service_dau|messages"),
        s("feed_dau", fs == "organic").alias("source_dau|feed_organic"),
        s("feed_dau", fs == "ads").alias("source_dau|feed_ads"),
        s("message_dau", ms == "organic").alias("source_dau|messages_organic"),
        s("message_dau", ms == "ads").alias("source_dau|messages_ads"),
        s("actions", F.col("feed_os") == "iOS").alias("os_actions|feed_iOS"),
        s("actions", F.col("feed_os") == "Android").alias("os_actions|feed_Android"),
        s("messages_sent", F.col("message_os") == "iOS").alias("os_actions|messages_iOS"),
        s("messages_sent", F.col("message_os") == "Android").alias("os_actions|messages_Android"))
    d = run_date(as_of)
    spine = date_spine(cube.sparkSession, day_start(d, days).date(), days)
    wide = F.broadcast(spine).join(sums, "event_date", "left")
    cols = [c for c in sums.columns if c != "event_date"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(c.split("|")[0]).alias("chart"), F.lit(c.split("|")[1]).alias("label"),
                 F.col(f"`{c}`").alias("part")) for c in cols]))
    long = wide.select("event_date", rows.alias("r")).select("event_date", "r.chart", "r.label",
                                                              "r.part")
    return _share(long, ("event_date", "chart")).select("event_date", "chart", "label", "share")


def report_shares(totals: DataFrame) -> DataFrame:
    """The four share charts of the report as (chart, event_date, label, position, share).

    All four come from one pass over the segment totals: each source row
    feeds the service charts and the source chart, each OS row the OS chart,
    then one aggregation and one window per date and chart.
    """
    svc, val = F.col("service"), F.concat_ws("_", "service", "value")

    def part(chart, label, measure):
        return F.struct(F.lit(chart).alias("chart"), label.alias("label"),
                        F.col(measure).alias("part"))
    parts = F.when(F.col("dim") == "source", F.array(
        part("service_actions", svc, "activity"), part("service_dau", svc, "dau"),
        part("source_actions", val, "activity"))).otherwise(F.array(part("os_actions", val, "activity")))
    sums = (totals.select("event_date", F.explode(parts).alias("p"))
            .groupBy("event_date", "p.chart", "p.label").agg(F.sum("p.part").alias("part")))
    order = F.create_map(*[x for chart, layers in SHARE_CHARTS for i, lab in enumerate(layers)
                           for x in (F.lit(f"{chart}|{lab}"), F.lit(i + 1))])
    position = order[F.concat_ws("|", "chart", "label")].cast("int")
    return (_share(sums, ("event_date", "chart"))
            .select("chart", "event_date", "label", position.alias("position"), "share"))


def stack_layers(shares: DataFrame) -> DataFrame:
    """Lower and upper edge of every layer of each stacked chart, in layer order.

    A NULL share counts as 0, so edges stay defined.
    """
    s = F.coalesce(F.col("share"), F.lit(0.0))
    w = (Window.partitionBy("chart", "event_date").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, -1))
    lower = F.coalesce(F.sum(s).over(w), F.lit(0.0))
    return (shares.withColumn("lower", lower)
            .withColumn("upper", F.col("lower") + s)
            .select("chart", "event_date", "label", "position", "lower", "upper"))


_RANGE = ("time >= TIMESTAMPTZ '2026-02-15 00:00:00+00' "
          "AND time < TIMESTAMPTZ '2026-02-22 00:00:00+00'")

FEED_SEGMENT_DAILY_SQL = f"""
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, source, os,
       count(user_id)::BIGINT AS actions, count(DISTINCT user_id)::BIGINT AS dau
FROM feed_actions WHERE {_RANGE} GROUP BY ALL
"""

MESSAGE_SEGMENT_DAILY_SQL = f"""
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, source, os,
       count(user_id)::BIGINT AS messages_sent, count(DISTINCT user_id)::BIGINT AS dau
FROM message_actions WHERE {_RANGE} GROUP BY ALL
"""

SEGMENT_CUBE_SQL = f"""
WITH f AS ({FEED_SEGMENT_DAILY_SQL}), m AS ({MESSAGE_SEGMENT_DAILY_SQL})
SELECT f.event_date, f.source AS feed_source, f.os AS feed_os,
       m.source AS message_source, m.os AS message_os,
       f.actions, f.dau AS feed_dau, m.messages_sent, m.dau AS message_dau
FROM f JOIN m ON f.event_date = m.event_date
"""

SEGMENT_TOTALS_SQL = f"""
WITH f AS ({FEED_SEGMENT_DAILY_SQL}), m AS ({MESSAGE_SEGMENT_DAILY_SQL}),
seg AS (
  SELECT event_date, 'feed' AS service, source, os, actions AS activity, dau FROM f
  UNION ALL
  SELECT event_date, 'messages', source, os, messages_sent, dau FROM m
),
labels AS (
  SELECT * FROM (VALUES ('source', 'organic'), ('source', 'ads'), ('os', 'iOS'), ('os', 'Android'))
    v(dim, value)
),
spine AS (
  SELECT CAST(d AS DATE) AS event_date, s.service, l.dim, l.value
  FROM range(DATE '2026-02-15', DATE '2026-02-22', INTERVAL 1 DAY) t(d),
       (VALUES ('feed'), ('messages')) s(service), labels l
)
SELECT sp.event_date, sp.service, sp.dim, sp.value,
       coalesce(sum(seg.activity), 0)::BIGINT AS activity,
       coalesce(sum(seg.dau), 0)::BIGINT AS dau
FROM spine sp LEFT JOIN seg
  ON seg.event_date = sp.event_date AND seg.service = sp.service
 AND ((sp.dim = 'source' AND seg.source = sp.value) OR (sp.dim = 'os' AND seg.os = sp.value))
GROUP BY ALL
"""

ACTIVITY_SHARE_BY_SERVICE_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL}),
p AS (SELECT event_date, service AS label, sum(activity) AS part FROM t
      WHERE dim = 'source' GROUP BY ALL)
SELECT event_date, label, part / nullif(sum(part) OVER (PARTITION BY event_date), 0) AS share
FROM p
"""

DAU_SHARE_BY_SERVICE_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL}),
p AS (SELECT event_date, service AS label, sum(dau) AS part FROM t
      WHERE dim = 'source' GROUP BY ALL)
SELECT event_date, label, part / nullif(sum(part) OVER (PARTITION BY event_date), 0) AS share
FROM p
"""

DAU_SHARE_BY_SOURCE_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL})
SELECT event_date, service || '_' || value AS label,
       dau / nullif(sum(dau) OVER (PARTITION BY event_date), 0) AS share
FROM t WHERE dim = 'source'
"""

ACTIVITY_SHARE_BY_SOURCE_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL})
SELECT event_date, service || '_' || value AS label,
       activity / nullif(sum(activity) OVER (PARTITION BY event_date), 0) AS share
FROM t WHERE dim = 'source'
"""

ACTIVITY_SHARE_BY_OS_SQL = f"""
WITH t AS ({SEGMENT_TOTALS_SQL})
SELECT event_date, service || '_' || value AS label,
       activity / nullif(sum(activity) OVER (PARTITION BY event_date), 0) AS share
FROM t WHERE dim = 'os'
"""

CUBE_SHARES_SQL = f"""
WITH c AS ({SEGMENT_CUBE_SQL}),
spine AS (SELECT CAST(d AS DATE) AS event_date
          FROM range(DATE '2026-02-15', DATE '2026-02-22', INTERVAL 1 DAY) t(d)),
labels AS (
  SELECT * FROM (VALUES
    ('service_actions', 'feed'), ('service_actions', 'messages'),
    ('service_dau', 'feed'), ('service_dau', 'messages'),
    ('source_dau', 'feed_organic'), ('source_dau', 'feed_ads'),
    ('source_dau', 'messages_organic'), ('source_dau', 'messages_ads'),
    ('os_actions', 'feed_iOS'), ('os_actions', 'feed_Android'),
    ('os_actions', 'messages_iOS'), ('os_actions', 'messages_Android')) v(chart, label)
),
parts AS (
  SELECT s.event_date, l.chart, l.label,
    (SELECT sum(CASE
       WHEN l.chart = 'service_actions' AND l.label = 'feed' AND c.feed_source IN ('organic', 'ads') THEN c.actions
       WHEN l.chart = 'service_actions' AND l.label = 'messages' AND c.message_source IN ('organic', 'ads') THEN c.messages_sent
       WHEN l.chart = 'service_dau' AND l.label = 'feed' AND c.feed_source IN ('organic', 'ads') THEN c.feed_dau
       WHEN l.chart = 'service_dau' AND l.label = 'messages' AND c.message_source IN ('organic', 'ads') THEN c.message_dau
       WHEN l.chart = 'source_dau' AND l.label = 'feed_' || c.feed_source THEN c.feed_dau
       WHEN l.chart = 'source_dau' AND l.label = 'messages_' || c.message_source THEN c.message_dau
       WHEN l.chart = 'os_actions' AND l.label = 'feed_' || c.feed_os THEN c.actions
       WHEN l.chart = 'os_actions' AND l.label = 'messages_' || c.message_os THEN c.messages_sent
       ELSE 0 END) FROM c WHERE c.event_date = s.event_date) AS part
  FROM spine s, labels l
)
SELECT event_date, chart, label,
       part / nullif(sum(part) OVER (PARTITION BY event_date, chart), 0) AS share
FROM parts
"""

STACK_LAYERS_SQL = f"""
WITH sh AS (
  SELECT 'service_actions' AS chart, * FROM ({ACTIVITY_SHARE_BY_SERVICE_SQL})
  UNION ALL SELECT 'service_dau', * FROM ({DAU_SHARE_BY_SERVICE_SQL})
  UNION ALL SELECT 'source_actions', * FROM ({ACTIVITY_SHARE_BY_SOURCE_SQL})
  UNION ALL SELECT 'os_actions', * FROM ({ACTIVITY_SHARE_BY_OS_SQL})
), pos AS (
  SELECT * FROM (VALUES
    ('service_actions', 'feed', 1), ('service_actions', 'messages', 2),
    ('service_dau', 'feed', 1), ('service_dau', 'messages', 2),
    ('source_actions', 'feed_organic', 1), ('source_actions', 'feed_ads', 2),
    ('source_actions', 'messages_organic', 3), ('source_actions', 'messages_ads', 4),
    ('os_actions', 'feed_iOS', 1), ('os_actions', 'feed_Android', 2),
    ('os_actions', 'messages_iOS', 3), ('os_actions', 'messages_Android', 4)) v(chart, label, position)
), j AS (
  SELECT sh.chart, sh.event_date, sh.label, pos.position, coalesce(sh.share, 0) AS s
  FROM sh JOIN pos USING (chart, label)
)
SELECT chart, event_date, label, position,
       coalesce(sum(s) OVER (PARTITION BY chart, event_date ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower,
       coalesce(sum(s) OVER (PARTITION BY chart, event_date ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + s AS upper
FROM j
"""
