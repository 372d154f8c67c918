"""Streaming the event bus into the feed and message logs.

Redeliveries are dropped by comparing each micro-batch with the bus coordinates
that earlier ones stored, so a record counts however far behind it arrives.
Records are parsed with an explicit schema, accepted ones
are appended to the log of their topic and rejected ones to a quarantine
table. Each micro-batch writes partitions keyed by its ``batch_id`` with
dynamic overwrite, so a batch replayed after a failure replaces its own
output, and the checkpoint makes a restart continue where the last
committed batch ended: every record lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.sources.loads import dates_of, write_partitions
from kpiwatch.sources.logs import BUS_SCHEMA, ensure_folder, stream_source
from kpiwatch.streaming.bus import (
    ACCEPTED_COLUMNS, BUS_KEY, FEED_TOPIC, MESSAGE_TOPIC, RECORD_KEY, REJECTED_COLUMNS, accepted,
    distinct_records, parse_records,
)

SEEN_SCHEMA = T.StructType([
    *[BUS_SCHEMA[c] for c in BUS_KEY],
    T.StructField("ingest_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("reason", T.StringType()),  # of records repaired after they were rejected
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("key", T.StringType()),
])


def first_deliveries(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The records of a micro-batch that no earlier one had, each once.

    The table at ``seen_path`` holds the bus coordinates of earlier batches.
    Copies carry the arrival time of their original, so only the arrival dates
    of this batch are read from it. A replayed batch ignores what it stored
    itself.
    """
    spark = batch.sparkSession
    dated = distinct_records(batch).withColumn("ingest_date", F.to_date("ingest_time"))
    seen = (spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
            .where(F.col("ingest_date").isin(dates_of(dated, "ingest_date"))
                   & (F.col("batch_id") < batch_id)))
    return dated.join(seen, [*BUS_KEY, "ingest_date"], "left_anti").persist()


def remember(new: DataFrame, batch_id: int, seen_path: str) -> None:
    """Store the bus coordinates of a batch, the last thing it writes."""
    keys = new.select(*BUS_KEY, "ingest_date", F.lit(batch_id).cast("bigint").alias("batch_id"))
    write_partitions(keys, seen_path, ("ingest_date", "batch_id"))
    new.unpersist()


def parsed_stream(spark: SparkSession, source_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed bus records read as a stream, not yet deduplicated."""
    return parse_records(stream_source(spark, source_path, BUS_SCHEMA, max_files_per_trigger))


def _write_batch_partitions(df: DataFrame, path: str, batch_id: int, by_date: bool) -> None:
    """Write one batch's rows, replacing only partitions of this batch id.

    Logs are laid out by date first, so a reader of some days lists only
    their folders; the batch id below the date makes a replayed batch
    replace exactly what it wrote before.
    """
    cols = ("event_date", "batch_id") if by_date else ("batch_id",)
    write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, cols)


def start_event_stream_load(spark: SparkSession, source_path: str, root: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that fills ``root``'s feed log, message log and quarantine."""
    records = stream_source(spark, source_path, BUS_SCHEMA, max_files_per_trigger)

    def write_batch(records: DataFrame, batch_id: int) -> None:
        new = first_deliveries(records, batch_id, f"{root}/seen")
        batch = parse_records(new)
        good = accepted(batch).withColumn("event_date", F.to_date("time"))
        _write_batch_partitions(good.where(F.col("topic") == FEED_TOPIC), f"{root}/feed_log",
                                batch_id, by_date=True)
        _write_batch_partitions(good.where(F.col("topic") == MESSAGE_TOPIC),
                                f"{root}/message_log", batch_id, by_date=True)
        bad = batch.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS, RECORD_KEY)
        _write_batch_partitions(bad, f"{root}/quarantine", batch_id, by_date=False)
        remember(new, batch_id, f"{root}/seen")

    for table in ("feed_log", "message_log", "quarantine", "seen"):
        ensure_folder(spark, f"{root}/{table}")
    writer = (records.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/_checkpoints/ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of the ingest stream with the batch that wrote each row."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """All accepted records of both logs written by the ingest stream."""
    return stored_logs(spark, root).select(*ACCEPTED_COLUMNS)


def stored_logs(spark: SparkSession, root: str) -> DataFrame:
    """Both logs with the batch of each row; repaired records have negative ones and a reason."""
    feed, messages = (stored_batches(spark, f"{root}/{t}", ACCEPTED_SCHEMA) for t in ("feed_log", "message_log"))
    return feed.unionByName(messages)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records written by the ingest stream, without those repaired since."""
    return open_quarantine(spark, root).select(*REJECTED_COLUMNS)


def open_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records that no log holds yet, with their key and batch."""
    repaired = stored_logs(spark, root).where("batch_id < 0").select(*BUS_KEY)
    return stored_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).join(repaired, list(BUS_KEY), "left_anti")
