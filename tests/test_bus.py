"""Which bus payloads are accepted, on records made up for the test."""

import datetime as dt

import pytest

from kpiwatch.sources.logs import BUS_SCHEMA
from kpiwatch.streaming import bus

TIME = '"time": "2026-02-01T10:00:00Z"'


@pytest.mark.parametrize("payload, reason, user", [
    ('{"user_id": 12, %s}', None, 12),
    ('{"user_id": 12.0, %s}', None, 12),
    ('{"user_id": 1e3, %s}', None, 1000),
    ('{"user_id": 9223372036854775807, %s}', None, 9223372036854775807),
    ('{"user_id": 9223372036854775808, %s}', "no_user", None),
    ('{"user_id": 12.5, %s}', "no_user", None),
    ('{"user_id": "12", %s}', "no_user", None),
    ('{"user_id": "NaN", %s}', "no_user", None),
    (' {"user_id": 1, %s} ', None, 1),
    ('{"user_id": 1, %s} and more', "bad_json", None),
    ('{"user_id": 1, %s}}', "bad_json", None),
    ('{"user_id": 1, %s}]', "bad_json", None),
    ('{"user_id": 1, %s}, "x": 1', "bad_json", None),
    ('{"user_id": 1, %s}, 1', "bad_json", None),
    ('[{"user_id": 1, %s}]', "bad_json", None),
    ('{"user_id": 1, "time": "2026-02-01 10:00"}', "no_time", None),
    ('{"user_id": 1, "time": "2026-02-01T10:00:00.123456789012+00:00"}', None, 1),
    ('{"user_id": 1, "time": 1770000000}', "no_time", None),
    (None, "null_payload", None)])
def test_payloads(spark, payload, reason, user):
    text = payload.replace("%s", TIME) if payload else None
    record = ("feed_actions", 0, 1, dt.datetime(2026, 2, 1, 10), None, text)
    row = bus.parse_records(spark.createDataFrame([record], BUS_SCHEMA)).first()
    assert row.reason == reason
    if reason is None:
        assert row.user_id == user
