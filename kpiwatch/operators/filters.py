"""Time-range filters on raw event time.

Both bounds are literals on the raw ``time`` column, so Catalyst pushes them
into the Parquet scan (row-group skipping). When the log is a loaded table
partitioned by ``event_date``, the same range also prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.times import (
    date_lit, day_start, open_bucket_start, run_date, ts_lit,
)


def time_range(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= time < end``."""
    cond = (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))
    if "event_date" in events.columns:
        last_day = (end - dt.timedelta(microseconds=1)).date()
        cond = cond & F.col("event_date").between(date_lit(start.date()), date_lit(last_day))
    return events.where(cond)


def trailing_days(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Whole UTC days ``d-days`` to ``d-1`` of the run date ``d``; today is out."""
    d = run_date(as_of)
    return time_range(events, day_start(d, days), day_start(d))


def closed_history(events: DataFrame, as_of, days: int, minutes: int = 15) -> DataFrame:
    """From midnight of ``d-days`` up to the bucket still open at ``as_of``."""
    d = run_date(as_of)
    return time_range(events, day_start(d, days), open_bucket_start(as_of, minutes))


def time_ordered(df: DataFrame, *by: str) -> DataFrame:
    """Ascending order by date or bucket, for presentation only.

    Operators never rely on row order; series order lives in their window
    specifications. Sort only small final outputs.
    """
    return df.orderBy(*by)
