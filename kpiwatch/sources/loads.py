"""Loading raw log files into typed logs partitioned by date.

Accepted rows keep all their columns unchanged and gain ``event_date``;
rejected rows go to a quarantine table with the first reason that applies.
Both come from one pass over the input: every row is tagged once and
written under ``status=accepted`` (the log) or ``status=rejected`` (the
quarantine), each partitioned by date. The write overwrites only the
partitions present in the input (dynamic partition overwrite), so a rerun
over the same input replaces what it wrote and never duplicates it, while
other dates stay untouched. Rows are dealt by date before they are written, so that
a date gets few files; one that holds most of the rows is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.kpis import event_date
from kpiwatch.operators.quality import KNOWN_ACTIONS
from kpiwatch.sources.logs import ensure_folder

PARTITION = "event_date"
OPEN_FILES = 32


def write_partitions(df: DataFrame, path: str, partition_cols=(PARTITION,), dealt: bool = False) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    Rows are dealt by partition first, so that a date gets few files. Adaptive
    execution splits large dates and merges small ones. Rows that are ``dealt`` already, as
    those read from such files, stay where they are: each task then meets few partitions and
    keeps a file open for each, instead of sorting its rows.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(OPEN_FILES) if dealt else before)
    try:
        ((df if dealt else df.hint("rebalance", *partition_cols)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))
    finally:
        conf.set(writers, before)


def dates_of(rows: DataFrame, column: str) -> list:
    """The distinct dates of a column, as literals that prune partitions; bounded by the calendar."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def feed_reason():
    """Why a feed row is unusable, or NULL when it is accepted.

    A row is usable when it has a time and its action is exactly 'view' or
    'like'; case and white space matter.
    """
    ok_action = F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False))
    return (F.when(F.col("time").isNull(), F.lit("no_time"))
            .when(~ok_action, F.lit("bad_action")))


def message_reason():
    """Why a message row is unusable (no time, no sender), or NULL."""
    return (F.when(F.col("time").isNull(), F.lit("no_time"))
            .when(F.col("user_id").isNull(), F.lit("no_sender")))


def log_path(root: str) -> str:
    """The loaded log inside a load folder, a table partitioned by date."""
    return f"{root}/status=accepted"


def quarantine_path(root: str) -> str:
    """The quarantine inside a load folder: rejected rows with their reason."""
    return f"{root}/status=rejected"


def load_log(raw: DataFrame, reason, root: str) -> None:
    """Tag every row once and write the log and the quarantine in one pass."""
    status = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    tagged = raw.select("*", event_date().alias(PARTITION), reason.alias("reason"),
                        status.alias("status"))
    write_partitions(tagged, root, ("status", PARTITION))
    ensure_folder(raw.sparkSession, log_path(root))
    ensure_folder(raw.sparkSession, quarantine_path(root))


def load_feed_log(raw: DataFrame, root: str) -> None:
    """Load raw feed rows into the feed log partitioned by date, under ``root``."""
    load_log(raw, feed_reason(), root)


def load_message_log(raw: DataFrame, root: str) -> None:
    """Load raw message rows into the message log partitioned by date, under ``root``."""
    load_log(raw, message_reason(), root)


FEED_LOG_LOAD_SQL = """
SELECT user_id, post_id, action, time AT TIME ZONE 'UTC' AS time, os, source, country, city,
       age, gender, exp_group, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM feed_actions
WHERE time IS NOT NULL AND action IN ('view', 'like')
"""

MESSAGE_LOG_LOAD_SQL = """
SELECT user_id, receiver_id, time AT TIME ZONE 'UTC' AS time, os, source, country, city,
       age, gender, exp_group, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM message_actions
WHERE time IS NOT NULL AND user_id IS NOT NULL
"""
