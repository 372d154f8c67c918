"""Daily data-quality counts of the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.kpis import event_date
from kpiwatch.session import cut_lineage

KNOWN_OS = ("iOS", "Android")
KNOWN_SOURCES = ("organic", "ads")
KNOWN_ACTIONS = ("view", "like")


def log_quality(log: DataFrame, name: str) -> DataFrame:
    """Per UTC date: rows, null users, unknown OS, source and action values, repeats.

    A log without actions has no bad ones. Rows without a time have the date NULL.
    """
    def unknown(column, values):
        return F.count_if(~F.coalesce(F.col(column).isin(*values), F.lit(False)))
    bad_action = unknown("action", KNOWN_ACTIONS) if "action" in log.columns else F.lit(0).cast("bigint")
    counts = log.groupBy(event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("user_id").isNull()).alias("null_users"),
        unknown("os", KNOWN_OS).alias("unknown_os"), unknown("source", KNOWN_SOURCES).alias("unknown_source"),
        bad_action.alias("bad_action"))
    repeats = repeated_rows(log).withColumnRenamed("event_date", "_date")
    return (counts.join(repeats, F.col("event_date").eqNullSafe(F.col("_date")), "left")
            .select(F.lit(name).alias("log"), "event_date", "rows", "null_users", "unknown_os",
                    "unknown_source", "bad_action",
                    F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows")))


def repeated_rows(log: DataFrame) -> DataFrame:
    """Per UTC date with any, the rows that copy another one in every column (NULLs equal).

    Only hashes of the rows are shuffled to find candidates. Rows whose hash
    occurs once are left out; the others are compared in full, so equal
    hashes of different rows do no harm.
    """
    hashed = log.withColumn("_hash", F.xxhash64(*log.columns))
    shared = cut_lineage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "row-hashes")
    copies = (hashed.join(shared, "_hash", "left_semi").groupBy(*log.columns)
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    return copies.groupBy(event_date().alias("event_date")).agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))


def log_quality_summary(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Quality counts of both logs for every date present."""
    return log_quality(feed, "feed_actions").unionByName(log_quality(messages, "message_actions"))


LOG_QUALITY_SUMMARY_SQL = """
WITH f AS (SELECT *, count(*) AS n FROM feed_actions GROUP BY ALL),
m AS (SELECT *, count(*) AS n FROM message_actions GROUP BY ALL)
SELECT 'feed_actions' AS log, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0)::BIGINT AS null_users,
       coalesce(sum(n) FILTER (WHERE os IS NULL OR os NOT IN ('iOS', 'Android')), 0)::BIGINT AS unknown_os,
       coalesce(sum(n) FILTER (WHERE source IS NULL OR source NOT IN ('organic', 'ads')), 0)::BIGINT
         AS unknown_source,
       coalesce(sum(n) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')), 0)::BIGINT
         AS bad_action,
       sum(n - 1)::BIGINT AS repeated_rows
FROM f GROUP BY 1, 2
UNION ALL
SELECT 'message_actions', CAST(time AT TIME ZONE 'UTC' AS DATE),
       sum(n)::BIGINT,
       coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE os IS NULL OR os NOT IN ('iOS', 'Android')), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE source IS NULL OR source NOT IN ('organic', 'ads')), 0)::BIGINT,
       0::BIGINT,
       sum(n - 1)::BIGINT
FROM m GROUP BY 1, 2
"""
