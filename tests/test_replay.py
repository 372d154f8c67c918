"""Repair of quarantined bus records, on payloads made up for the test."""

import datetime as dt

from kpiwatch.sources.logs import BUS_SCHEMA
from kpiwatch.streaming import ingest, replay

TIME = '"time": "2026-02-01T10:00:00Z"'
TEN = dt.datetime(2026, 2, 1, 10)
CASES = [  # key, payload, repaired user and time, if any
    ("7", '{%s}' % TIME, (7, TEN)),
    ("007", '{"user_id": "8", %s}' % TIME, (7, TEN)),
    ("7\n", '{%s}' % TIME, None),
    ("-7", '{%s}' % TIME, None),
    ("9223372036854775808", '{%s}' % TIME, None),
    (None, '{%s}' % TIME, None),
    ("7", '{"user_id": 8, "time": 1769940000}', (8, TEN)),
    ("7", '{"user_id": 8, "time": 1769940000.1234567}', (8, TEN.replace(microsecond=123456))),
    ("7", '{"user_id": 8, "time": "1769940000"}', None),
    ("7", '{"user_id": 8, "time": "soon", "ts": "2026-02-01T12:00:00+02:00"}', (8, TEN)),
    ("7", '{"user_id": 8, "time": 1e15, "ts": 1769940000}', (8, TEN)),
    ("7", '{"user_id": 8, "time": 1e40, "ts": 1769940000}', (8, TEN)),
    ("7", '{"time": 1769940000, "ts": 5}', (7, TEN)),
    ("7", '{"user_id": 8, "time": true}', None),
    ("7", '{"user_id": 8', None),
    ("7", None, None),
    ("7", '{"user_id": 8, %s}' % TIME, None),  # accepted at once
]


def load(spark, source, root, offsets):
    records = [("feed_actions" if i % 2 else "message_actions", 0, i, TEN, *CASES[i][:2]) for i in offsets]
    spark.createDataFrame(records, BUS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = ingest.start_event_stream_load(spark, source, root)
    query.awaitTermination()
    assert query.exception() is None


def test_records_are_repaired_once_and_the_rest_stays(spark, tmp_path):
    source, root = str(tmp_path / "bus"), str(tmp_path / "work")
    half = len(CASES) // 2
    load(spark, source, root, range(half))
    for _ in range(2):
        replay.replay_quarantine(spark, root)
    load(spark, source, root, range(half, len(CASES)))
    replay.replay_quarantine(spark, root)
    found = [(r.offset, (r.user_id, r.time)) for r in replay.read_repaired(spark, root).collect()]
    assert sorted(found) == [(i, case[2]) for i, case in enumerate(CASES) if case[2]]
    stored = sorted(r.offset for r in ingest.read_ingested(spark, root).collect())
    waiting = sorted(r.offset for r in ingest.read_quarantine(spark, root).collect())
    assert sorted(stored + waiting) == list(range(len(CASES)))
    assert waiting == [i for i, case in enumerate(CASES[:-1]) if not case[2]]
