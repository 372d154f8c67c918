"""Streaming alerts for series that fall silent: one when records stop, one when they resume.

Each micro-batch stores when the records of every topic and country came, as a few
spans per hour, however many there were. Silences follow from the spans of all batches, so
neither the order in which records are stored nor a restart changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.functions.times import ts_lit
from kpiwatch.operators.sessions import silences, spans
from kpiwatch.session import cut_lineage
from kpiwatch.sources.loads import write_partitions
from kpiwatch.sources.logs import ensure_folder
from kpiwatch.sources.outbox import write_outbox_runs
from kpiwatch.streaming.bus import EVENT_STREAM_LOAD_SQL
from kpiwatch.streaming.ingest import parsed_stream

JOB = "silence_alerts"
SERIES = ["topic", "country"]
SPANS = "topic string, country string, accepted boolean, start timestamp, end timestamp, batch_id long"


def stored_silences(spans_of_batches: DataFrame, minutes: int = 60) -> DataFrame:
    """All silences that the stored spans show: series, last record, alert and all-clear times.

    The newest record of any kind, rejected ones included, tells how late it is.
    """
    newest = spans_of_batches.agg(F.date_format(F.max("end"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    accepted = spans_of_batches.where("accepted").select(*SERIES, "start", "end")
    return silences(accepted, ts_lit(newest or "1970-01-01"), SERIES, minutes)


def silence_items(found: DataFrame) -> DataFrame:
    """An outbox item per alert and one per all-clear; the date of the alert is the run."""
    name = F.concat("topic", F.lit(" of "), F.coalesce("country", F.lit("an unknown country")))
    notes = F.explode(F.filter(F.array(
        F.struct(F.lit("alert").alias("kind"), F.lit("No records: ").alias("what"), F.col("alert_time").alias("at")),
        F.struct(F.lit("all_clear").alias("kind"), F.lit("Records again: ").alias("what"),
                 F.col("clear_time").alias("at"))), lambda x: x["at"].isNotNull()))
    text = F.concat("what", "name", F.lit(", last one before the silence at "), F.col("last_record").cast("string"))
    # Items of a series follow its alerts' order; a number that all share needs no global sort.
    return (found.select(F.to_date("alert_time").cast("string").alias("run_id"), "last_record", name.alias("name"),
                         notes.alias("note"))
            .select("run_id", "last_record", "name", "note.*")
            .select("run_id", F.lit(1).alias("seq"), "kind",
                    F.concat("what", "name", F.lit(" at "), F.col("at").cast("string")).alias("title"),
                    text.alias("text"), F.lit(None).cast("array<struct<label:string,x:string,y:double>>").alias("points")))


def start_silence_alerts(spark: SparkSession, source_path: str, root: str, minutes: int = 60,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that watches for silent series.

    After each micro-batch, the outbox runs of dates whose silences changed are replaced. A
    batch replayed after a failure compares with the same earlier batches and stores the same.
    """
    parsed = parsed_stream(spark, source_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = spans(batch.withColumn("accepted", F.col("reason").isNull()), [*SERIES, "accepted"], minutes,
                     "ingest_time")
        write_partitions(seen.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/spans", ("batch_id",))
        stored = read_spans(spark, root)
        now = cut_lineage(stored_silences(stored.where(F.col("batch_id") <= batch_id), minutes), "silences")
        before = stored_silences(stored.where(F.col("batch_id") < batch_id), minutes)
        changed = now.exceptAll(before).unionByName(before.exceptAll(now))
        dates = sorted(r[0] for r in changed.select(F.to_date("alert_time").cast("string")).distinct().collect())
        if dates:
            items = silence_items(now.where(F.to_date("alert_time").cast("string").isin(dates)))
            write_outbox_runs(items, f"{root}/outbox", JOB, dates)

    for table in ("spans", "outbox/items", "outbox/manifest"):
        ensure_folder(spark, f"{root}/{table}")
    writer = (parsed.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/_checkpoints/silence"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_spans(spark: SparkSession, root: str) -> DataFrame:
    """When the records of each series came, by the batch that read them."""
    return spark.read.schema(SPANS).parquet(f"{root}/spans")


SILENCE_ALERTS_SQL = f"""
WITH a AS (SELECT topic, country, ingest_time FROM ({EVENT_STREAM_LOAD_SQL})),
n AS (SELECT *, lead(ingest_time) OVER (PARTITION BY topic, country ORDER BY ingest_time) AS next FROM a)
SELECT topic, country, ingest_time AS last_record, ingest_time + INTERVAL 1 HOUR AS alert_time, next AS clear_time
FROM n
WHERE coalesce(next, (SELECT max(ingest_time) AT TIME ZONE 'UTC' FROM event_stream)) > ingest_time + INTERVAL 1 HOUR
"""
