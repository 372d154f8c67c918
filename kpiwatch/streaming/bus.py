"""Parsing event bus records into feed and message events.

A record is accepted when its payload is a JSON object whose ``user_id`` is
a whole number and whose ``time`` is an ISO-8601 instant; otherwise it is
rejected with the first reason that applies. Parsing uses an explicit schema and built-in
JSON functions only, so it runs inside whole-stage code generation, in batch
and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_TOPIC = "feed_actions"
MESSAGE_TOPIC = "message_actions"
BUS_KEY = ("topic", "partition", "offset")

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("user_id", T.DoubleType()),  # null unless a JSON number
    T.StructField("time", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("receiver_id", T.LongType()),
])

# An ISO-8601 instant: date, 'T' or space, hours and minutes, optional seconds
# and fraction, then 'Z' or a numeric offset.
ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
               r"(Z|[+-]\d{2}(:?\d{2})?)$")

ACCEPTED_COLUMNS = ("topic", "partition", "offset", "ingest_time", "user_id", "time", "os",
                    "source", "country", "post_id", "action", "receiver_id")
REJECTED_COLUMNS = ("topic", "partition", "offset", "ingest_time", "payload", "reason")
RECORD_KEY = "key"


def is_json_object(text: str):
    """Whether a column holds one JSON object and nothing after it.

    Spark's JSON functions ignore what follows the first value. Inside an
    array and inside an object it cannot hide: one bracket or the other does
    not match.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"_":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & in_array & in_object, F.lit(False))


def parse_records(records: DataFrame, *keep: str) -> DataFrame:
    """Bus records with their parsed fields and a ``reason`` (NULL when accepted).

    Columns named in ``keep`` stay too.

    Reasons, first that applies: 'null_payload', 'bad_json' (not a JSON
    object), 'no_user' (absent, null or not a whole number), 'no_time' (absent,
    null, not text, or text that is not an ISO-8601 instant).
    """
    j = F.from_json("payload", PAYLOAD_SCHEMA)
    exact = F.from_json("payload", "user_id DECIMAL(38,18)")["user_id"]
    user = F.when(F.col("j.user_id").isNotNull() & (F.col("_exact") == F.floor("_exact")),
                  F.col("_exact").try_cast("bigint"))
    parsed = records.select("*", j.alias("j"), exact.alias("_exact")).withColumn("_user", user)
    text = F.col("j.time")
    iso = text.rlike(ISO_INSTANT)
    when_ = F.when(F.coalesce(iso, F.lit(False)), F.try_to_timestamp(text))
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(~is_json_object("payload"), F.lit("bad_json"))
              .when(F.col("_user").isNull(), F.lit("no_user"))
              .when(when_.isNull(), F.lit("no_time")))
    feed = F.col("topic") == FEED_TOPIC
    msg = F.col("topic") == MESSAGE_TOPIC
    return parsed.select(
        "topic", "partition", "offset", "ingest_time", RECORD_KEY, "payload",
        F.col("_user").alias("user_id"), when_.alias("time"),
        F.col("j.os").alias("os"), F.col("j.source").alias("source"),
        F.col("j.country").alias("country"),
        F.when(feed, F.col("j.post_id")).alias("post_id"),
        F.when(feed, F.col("j.action")).alias("action"),
        F.when(msg, F.col("j.receiver_id")).alias("receiver_id"),
        reason.alias("reason"), *keep)


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted records in the event-log layout, with their bus coordinates."""
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected records as received, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per bus coordinate: redeliveries are exact copies."""
    return records.dropDuplicates(list(BUS_KEY))


LATENESS_BANDS = (
    ("early", None, 0.0),
    ("0-1m", 0.0, 60.0),
    ("1-15m", 60.0, 900.0),
    ("15-60m", 900.0, 3600.0),
    ("1-6h", 3600.0, 21600.0),
    ("6-24h", 21600.0, 86400.0),
    ("24h+", 86400.0, None),
)


def late_arrivals(records: DataFrame) -> DataFrame:
    """How late accepted records arrive after their event time, per topic and band.

    ``lag`` is ingest time minus event time in seconds with fractions; each
    band includes its lower and excludes its upper bound. Redeliveries are
    dropped after parsing, so only bus coordinates and lags are shuffled.
    """
    lag = (F.unix_micros("ingest_time") - F.unix_micros("time")) / 1e6
    recs = distinct_records(accepted(parse_records(records)).select(*BUS_KEY, lag.alias("lag")))
    band = None
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag") < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    out = (recs.withColumn("band", band)
           .groupBy("topic", "band")
           .agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag_seconds")))
    total = F.sum("records").over(Window.partitionBy("topic"))
    return out.select("topic", "band", "records",
                      (F.col("records") / total).alias("share"), "max_lag_seconds")


_ISO_SQL = ISO_INSTANT.replace("\\d", "[0-9]")

# Every distinct record with its parsed payload and the reason for its rejection, as relation r.
PARSED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM event_stream),
v AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM d
),
p AS (
  SELECT topic, partition, "offset", ingest_time AT TIME ZONE 'UTC' AS ingest_time, key, payload, pj,
         coalesce(json_type(pj) = 'OBJECT', false) AS is_object,
         json_type(pj, '$.user_id') AS user_type,
         json_type(pj, '$.time') AS time_type,
         pj->>'$.time' AS time_text
  FROM v
),
r AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT coalesce(is_object, false) THEN 'bad_json'
         WHEN user_type IS NULL OR user_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR try_cast(pj->>'$.user_id' AS DOUBLE) % 1 <> 0 THEN 'no_user'
         WHEN time_type IS DISTINCT FROM 'VARCHAR' OR NOT regexp_matches(time_text, '{_ISO_SQL}')
              OR try_cast(time_text AS TIMESTAMPTZ) IS NULL THEN 'no_time'
    END AS reason
  FROM p
)
"""

STREAM_QUARANTINE_SQL = PARSED_SQL + """
SELECT topic, partition, "offset", ingest_time, payload, reason FROM r WHERE reason IS NOT NULL
"""

EVENT_STREAM_LOAD_SQL = PARSED_SQL + """
SELECT topic, partition, "offset", ingest_time,
       (pj->>'$.user_id')::DECIMAL(38, 9)::BIGINT AS user_id,
       CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time,
       pj->>'$.os' AS os, pj->>'$.source' AS source, pj->>'$.country' AS country,
       CASE WHEN topic = 'feed_actions' THEN (pj->>'$.post_id')::BIGINT END AS post_id,
       CASE WHEN topic = 'feed_actions' THEN pj->>'$.action' END AS action,
       CASE WHEN topic = 'message_actions' THEN (pj->>'$.receiver_id')::BIGINT END AS receiver_id
FROM r WHERE reason IS NULL
"""

LATE_ARRIVALS_SQL = f"""
WITH a AS ({EVENT_STREAM_LOAD_SQL}),
l AS (SELECT topic, (epoch_us(ingest_time) - epoch_us(time)) / 1e6 AS lag FROM a),
b AS (
  SELECT topic, lag,
    CASE WHEN lag < 0 THEN 'early' WHEN lag < 60 THEN '0-1m' WHEN lag < 900 THEN '1-15m'
         WHEN lag < 3600 THEN '15-60m' WHEN lag < 21600 THEN '1-6h'
         WHEN lag < 86400 THEN '6-24h' ELSE '24h+' END AS band
  FROM l
)
SELECT topic, band, count(*)::BIGINT AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       max(lag) AS max_lag_seconds
FROM b GROUP BY topic, band
"""

STREAM_DAILY_KPIS_SQL = f"""
WITH a AS ({EVENT_STREAM_LOAD_SQL})
SELECT CAST(time AS DATE) AS event_date,
       count(DISTINCT user_id) FILTER (WHERE topic = 'feed_actions')::BIGINT AS feed_dau,
       count(*) FILTER (WHERE topic = 'feed_actions' AND action = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE topic = 'feed_actions' AND action = 'view')::BIGINT AS views,
       round_even((count(*) FILTER (WHERE topic = 'feed_actions' AND action = 'like'))::DOUBLE
                  / nullif(count(*) FILTER (WHERE topic = 'feed_actions' AND action = 'view'), 0)
                  * 100, 0) / 100 + 0.0 AS ctr,
       count(DISTINCT user_id) FILTER (WHERE topic = 'message_actions')::BIGINT AS message_dau,
       count(*) FILTER (WHERE topic = 'message_actions')::BIGINT AS messages_sent
FROM a GROUP BY 1
"""
