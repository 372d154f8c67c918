"""Run times: an explicit ``as_of`` replaces the wall clock everywhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def instant(value) -> dt.datetime:
    """A naive UTC datetime from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def run_date(value) -> dt.date:
    """The UTC date of a run time."""
    return instant(value).date()


def day_start(day: dt.date, days_back: int = 0) -> dt.datetime:
    """Midnight UTC of ``day`` minus ``days_back`` days."""
    return dt.datetime(day.year, day.month, day.day) - dt.timedelta(days=days_back)


def open_bucket_start(as_of, minutes: int = 15) -> dt.datetime:
    """Start of the bucket still open at ``as_of``: history ends before it."""
    t = instant(as_of)
    micros = (t - _EPOCH) // dt.timedelta(microseconds=1)
    width = minutes * 60 * 1_000_000
    return _EPOCH + dt.timedelta(microseconds=micros - micros % width)


def ts_lit(value) -> Column:
    """A UTC timestamp literal that does not depend on any time zone setting.

    It folds to a constant, so filters on it reach the Parquet scan.
    """
    micros = (instant(value) - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    """A DATE literal."""
    d = value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else run_date(value)
    return F.lit(d.isoformat()).cast("date")
