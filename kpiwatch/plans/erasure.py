"""Erasure of users' data from the stored logs, their quarantines and the daily user table.

Only partitions that hold data of these users are written anew. Their remaining rows are first
stored whole beside the log, so that a stop while the log's partitions are being replaced loses
nothing: the next erasure finishes with them. Repeat a stopped erasure before loading again.

A partition that lost all its rows keeps a blank one, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.sources.loads import PARTITION, dates_of, write_partitions
from kpiwatch.sources.logs import ensure_folder

STATUS = "status"
STORED = (STATUS, PARTITION)
# Up to so many users, about 30 MB in memory, every task gets the whole list of them.
LISTED_USERS = 1_000_000


def _load_schema(schema: T.StructType) -> T.StructType:
    """A load folder as one table: the log and its quarantine."""
    return T.StructType([*schema.fields, T.StructField("reason", T.StringType()),
                         T.StructField(STATUS, T.StringType()), T.StructField(PARTITION, T.DateType())])


def _replace_from(staging: str, root: str, spark: SparkSession, schema: T.StructType,
                  dealt: bool = False) -> None:
    """Put stored rows in place of their partitions of a load folder, then empty their store."""
    staged = spark.read.schema(schema).parquet(staging)
    if staged.isEmpty():
        return
    write_partitions(staged, root, STORED, dealt)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(staging)


def erase_from_log(users: DataFrame, root: str, schema: T.StructType, staging: str) -> None:
    """Remove the rows of ``users`` (column ``user_id``) from a load folder's log and quarantine.

    Messages that they received stay without a receiver. Rows without a user stay. Unless the
    users are very many, the log's rows stay in the order of its files and are never shuffled.
    """
    spark, full = users.sparkSession, _load_schema(schema)
    ensure_folder(spark, staging)
    _replace_from(staging, root, spark, full)
    ids = users.where("user_id IS NOT NULL").select("user_id").distinct()
    few = ids.limit(LISTED_USERS + 1).count() <= LISTED_USERS
    ids = F.broadcast(ids) if few else ids
    rows = (spark.read.schema(full).parquet(root).where("time IS NOT NULL OR reason IS NOT NULL")
            .join(ids.withColumn("_gone", F.lit(True)), "user_id", "left"))
    gone, received = F.col("_gone").isNotNull(), F.lit(False)
    if "receiver_id" in schema.fieldNames():
        rows = rows.join(ids.select(F.col("user_id").alias("receiver_id"), F.lit(True).alias("_received")),
                         "receiver_id", "left")
        received = F.col("_received").isNotNull()
        rows = rows.withColumn("receiver_id", F.when(~received, F.col("receiver_id")))
    # One row per status and date: which partitions to write, and which of them end up empty.
    parts = (rows.groupBy(*STORED).agg(F.count_if(gone | received).alias("hit"), F.count_if(~gone).alias("left"))
             .where("hit > 0").collect())
    if not parts:
        return
    name = F.concat_ws("/", STATUS, F.coalesce(F.col(PARTITION).cast("string"), F.lit("undated")))
    names = [f"{p[STATUS]}/{p[PARTITION] or 'undated'}" for p in parts]
    blanks = spark.createDataFrame([(p[STATUS], p[PARTITION]) for p in parts if not p["left"]],
                                   T.StructType([full[c] for c in STORED]))
    kept = rows.where(~gone & name.isin(names)).select(*full.fieldNames())
    kept.unionByName(blanks, allowMissingColumns=True).write.mode("overwrite").parquet(staging)
    _replace_from(staging, root, spark, full, few)


def dates_of_users(users: DataFrame, activity: DataFrame) -> list:
    """Dates on which a daily user table has rows of ``users``: those to compute anew.

    Whoever wrote to an erased user, or heard from one, did so on a date that has a row of that
    user, so all changed counts lie on these dates.
    """
    return dates_of(activity.join(users.select("user_id").distinct(), "user_id", "left_semi"), PARTITION)
