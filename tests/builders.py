"""Small hand-built logs for edge-case tests."""

from __future__ import annotations

import datetime as dt

from kpiwatch.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_rows(spark, rows):
    """Feed rows from (user_id, action, time, os, source) tuples."""
    full = [(u, 1, a, ts(t), o, s, "Avaria", None, None, None, 0) for u, a, t, o, s in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark, rows):
    """Message rows from (user_id, time, os, source) tuples."""
    full = [(u, 7, ts(t), o, s, "Avaria", None, None, None, 0) for u, t, o, s in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)
