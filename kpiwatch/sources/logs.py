"""Typed readers for the two event logs and the event bus table.

Every reader applies an explicit schema, so nothing is inferred, and selects
columns by name, so the scan reads only what a query uses.

A log is the Parquet table of its name in the data folder, unless the session
setting ``spark.kpiwatch.<name>`` says where it is: ``table:app.feed_log`` for a
table of the catalog, or a format and a path such as ``orc:/logs/feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

BUS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
BUS_TABLE = "event_stream"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: T.StructType, source: str = "parquet",
             **options: str) -> DataFrame:
    """Read a log with its declared schema, in any format that Spark reads.

    With the source ``table``, ``path`` names a table of the catalog. Partition
    columns, such as the date of a loaded log, are kept.
    """
    if source == "table":
        return spark.read.options(**options).table(path)
    return spark.read.format(source).options(**options).schema(schema).load(path)


def read_named(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The log called ``name``, from where the session says or else from the data folder."""
    source, _, path = (spark.conf.get(f"spark.kpiwatch.{name}", None)
                       or f"parquet:{table_path(data_dir, name)}").partition(":")
    return read_log(spark, path, schema, source)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log (one row per view or like) of a data folder."""
    return read_named(spark, data_dir, FEED_TABLE, FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log (one row per sent message) of a data folder."""
    return read_named(spark, data_dir, MESSAGE_TABLE, MESSAGE_SCHEMA)


def read_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event bus records of a data folder, as a batch."""
    return read_named(spark, data_dir, BUS_TABLE, BUS_SCHEMA)


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream.

    A file stream source lists a folder, so a single file is read as its
    folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists at ``path``, on any Hadoop-compatible file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so a table with no rows yet reads as empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
