"""Repair of quarantined bus records, so that a producer's mistake loses no events.

A record without a usable user takes the one that its key names. A record without a usable time
takes it from a number of seconds or from the field ``ts``. Whatever has both then moves to
the log of its topic; the rest stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.sources.loads import write_partitions
from kpiwatch.streaming.bus import ACCEPTED_COLUMNS, FEED_TOPIC, ISO_INSTANT, MESSAGE_TOPIC, PARSED_SQL, parse_records
from kpiwatch.streaming.ingest import open_quarantine, stored_logs

TIME_FIELDS = ("time", "ts")
REPAIRABLE = ("no_user", "no_time")
# The first and last microsecond of the years 1 to 9999, counted from 1970.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def _field(name: str, kind: str):
    return F.from_json("payload", f"{name} {kind}")[name]


def payload_instant(name: str):
    """The instant that a payload field gives: ISO-8601 text, or a number of seconds since 1970."""
    text = _field(name, "STRING")
    written = F.when(text.rlike(ISO_INSTANT), F.unix_micros(F.try_to_timestamp(text)))
    # Only a JSON number reads as a double; the decimal keeps its digits exactly.
    seconds = F.when(_field(name, "DOUBLE").isNotNull(), _field(name, "DECIMAL(38,18)").try_cast("decimal(30,18)"))
    micros = F.coalesce(written, F.floor(seconds * 1_000_000).cast("bigint"))
    return F.when(micros.between(FIRST_MICROS, LAST_MICROS), F.timestamp_micros(micros))


def repaired_records(quarantined: DataFrame) -> DataFrame:
    """The quarantined records that their own content repairs, in the event-log layout with reason and batch."""
    parsed = parse_records(quarantined.where(F.col("reason").isin(*REPAIRABLE)), "batch_id")
    from_key = F.when(F.col("key").rlike(r"^[0-9]+\z"), F.col("key").try_cast("bigint"))
    return (parsed.withColumn("user_id", F.coalesce("user_id", from_key))
            .withColumn("time", F.coalesce(*[payload_instant(f) for f in TIME_FIELDS]))
            .where("user_id IS NOT NULL AND time IS NOT NULL").select(*ACCEPTED_COLUMNS, "reason", "batch_id"))


def replay_quarantine(spark: SparkSession, root: str) -> None:
    """Move the repairable records of an ingest folder's quarantine to the logs.

    Records of batch ``b`` go to a partition of their own, ``-1 - b``. One that is in a log
    counts as out of quarantine, so a rerun, also after a stop midway, adds only what is missing.
    """
    for topic, log in ((FEED_TOPIC, "feed_log"), (MESSAGE_TOPIC, "message_log")):
        found = repaired_records(open_quarantine(spark, root).where(F.col("topic") == topic))
        write_partitions(found.withColumn("event_date", F.to_date("time"))
                         .withColumn("batch_id", -1 - F.col("batch_id")), f"{root}/{log}", ("event_date", "batch_id"))


def read_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Records in the logs that came from quarantine, with the reason they had been rejected for."""
    return stored_logs(spark, root).where("batch_id < 0").select(*ACCEPTED_COLUMNS, "reason")


def _instant_sql(name: str) -> str:
    text, kind = f"(pj->>'$.{name}')", f"json_type(pj, '$.{name}')"
    iso = ISO_INSTANT.replace("\\d", "[0-9]")
    return f"""CASE
      WHEN {kind} = 'VARCHAR' AND regexp_matches({text}, '{iso}') THEN try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
      WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN make_timestamp(floor(try_cast({text} AS DECIMAL(30, 9)) * 1000000)::BIGINT) END"""


QUARANTINE_REPLAY_SQL = PARSED_SQL + f""",
f AS (
  SELECT *, CASE WHEN user_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (pj->>'$.user_id')::DOUBLE % 1 = 0
                 THEN (pj->>'$.user_id')::DECIMAL(38, 9)::BIGINT
                 WHEN regexp_full_match(key, '[0-9]+') THEN try_cast(key AS BIGINT) END AS user_id,
         coalesce({_instant_sql("time")}, {_instant_sql("ts")}) AS time
  FROM r WHERE reason IN ('no_user', 'no_time')
)
SELECT topic, partition, "offset", ingest_time, user_id, time,
       pj->>'$.os' AS os, pj->>'$.source' AS source, pj->>'$.country' AS country,
       CASE WHEN topic = 'feed_actions' THEN (pj->>'$.post_id')::BIGINT END AS post_id,
       CASE WHEN topic = 'feed_actions' THEN pj->>'$.action' END AS action,
       CASE WHEN topic = 'message_actions' THEN (pj->>'$.receiver_id')::BIGINT END AS receiver_id, reason
FROM f WHERE user_id IS NOT NULL AND time IS NOT NULL
"""
