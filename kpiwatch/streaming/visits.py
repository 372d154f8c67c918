"""User visits kept current from the event bus, late records included.

The stored table has a row for every date that a visit touches, so a micro-batch reads only
the dates around its own records. It appends the new version of each visit that it changed and
marks as ended those that became part of another. Readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.operators.sessions import (
    VISIT_COUNTS, VISIT_MINUTES, VISITS_OF_A_SQL, joined_spans, named_sessions, spans, user_actions,
)
from kpiwatch.sources.loads import dates_of, write_partitions
from kpiwatch.sources.logs import BUS_SCHEMA, ensure_folder, stream_source
from kpiwatch.streaming.bus import EVENT_STREAM_LOAD_SQL, FEED_TOPIC, MESSAGE_TOPIC, accepted, parse_records
from kpiwatch.streaming.ingest import first_deliveries, remember

VISIT = ("user_id", "session_start", "session_end", *VISIT_COUNTS)
STORED = ("user_id long, session_start timestamp, session_end timestamp, views long, likes long, "
          "messages_sent long, current boolean, event_date date, batch_id long")


def newest_versions(stored: DataFrame) -> DataFrame:
    """The visits that hold after all stored batches, once for every date that they touch."""
    version = F.max_by(F.struct("session_end", *VISIT_COUNTS, "current"), "batch_id")
    return (stored.groupBy("event_date", "user_id", "session_start").agg(version.alias("v"))
            .where("v.current").select("event_date", "user_id", "session_start", "v.session_end",
                                       *[f"v.{c}" for c in VISIT_COUNTS]))


def changed_visits(new: DataFrame, stored: DataFrame, minutes: int = VISIT_MINUTES) -> DataFrame:
    """New versions of the visits that new spans of activity start, lengthen or join.

    ``new`` holds spans per user. A stored visit near one of them touches a date within
    ``minutes`` of it, so no other dates are read.
    """
    pause = F.make_dt_interval(mins=F.lit(minutes))
    near = new.select(F.explode(F.sequence(F.to_date(F.col("start") - pause), F.to_date(F.col("end") + pause)))
                      .alias("event_date"))
    known = (newest_versions(stored.where(F.col("event_date").isin(dates_of(near, "event_date")))
                             .join(new.select("user_id").distinct(), "user_id", "left_semi"))
             .select(*VISIT).distinct()
             .withColumnsRenamed({"session_start": "start", "session_end": "end"}))
    runs = joined_spans(known.withColumn("added", F.lit(0)).unionByName(new.withColumn("added", F.lit(1))),
                        ["user_id"], minutes, (*VISIT_COUNTS, "added"))
    absorbed = known.join(runs, ["user_id", "start"], "left_anti")
    versions = (named_sessions(runs.where("added > 0")).withColumn("current", F.lit(True))
                .unionByName(named_sessions(absorbed).withColumn("current", F.lit(False))))
    return versions.withColumn("event_date", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))))


def start_visits(spark: SparkSession, source_path: str, root: str, minutes: int = VISIT_MINUTES,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the visits under ``root`` current.

    A batch replayed after a failure reads what earlier ones stored and replaces its own rows.
    """
    records = stream_source(spark, source_path, BUS_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_deliveries(batch, batch_id, f"{root}/seen")
        good = accepted(parse_records(first))
        actions = user_actions(good.where(F.col("topic") == FEED_TOPIC), good.where(F.col("topic") == MESSAGE_TOPIC))
        new = spans(actions, ["user_id"], minutes, counts=VISIT_COUNTS).persist()
        earlier = spark.read.schema(STORED).parquet(f"{root}/visits").where(F.col("batch_id") < batch_id)
        write_partitions(changed_visits(new, earlier, minutes).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                         f"{root}/visits", ("event_date", "batch_id"))
        new.unpersist()
        remember(first, batch_id, f"{root}/seen")

    for table in ("visits", "seen"):
        ensure_folder(spark, f"{root}/{table}")
    writer = (records.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/_checkpoints/visits"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit as it stands now, one row each."""
    stored = spark.read.schema(STORED).parquet(f"{root}/visits")
    return newest_versions(stored.where("event_date = to_date(session_start)")).select(*VISIT)


STREAM_USER_SESSIONS_SQL = f"""
WITH a AS (
  SELECT user_id, time, (topic = 'feed_actions' AND action = 'view')::BIGINT AS v,
         (topic = 'feed_actions' AND action = 'like')::BIGINT AS l, (topic = 'message_actions')::BIGINT AS m
  FROM ({EVENT_STREAM_LOAD_SQL}) WHERE topic IN ('feed_actions', 'message_actions')
), {VISITS_OF_A_SQL}
"""
