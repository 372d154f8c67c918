"""Erasure of users: both logs, both quarantines and the daily user table; reruns and stops."""

import pytest
from pyspark.sql import functions as F

from kpiwatch import jobs
from kpiwatch.plans import erasure

from tests.builders import feed_rows, message_rows


def everything(spark, store):
    """All stored rows with their status and date, as text."""
    found = []
    for log in ("feed", "messages"):
        rows = spark.read.parquet(f"{store}/{log}").where("time IS NOT NULL OR reason IS NOT NULL")
        found += [log + r[0] for r in rows.select(F.to_json(F.struct(*sorted(rows.columns)))).collect()]
    return sorted(found)


@pytest.fixture
def data(spark, tmp_path):
    """User 1 is alone on the 1st, user 7 receives every message, and some rows are unusable."""
    feed = [(1, "view", "2026-02-01 10:00:00", "iOS", "ads"), (1, "like", "2026-02-02 10:00:00", "iOS", "ads"),
            (2, "view", "2026-02-02 10:00:00", "iOS", "ads"), (None, "view", "2026-02-02 10:00:00", "iOS", "ads"),
            (1, "VIEW", "2026-02-02 11:00:00", "iOS", "ads"), (2, "VIEW", "2026-02-03 11:00:00", "iOS", "ads")]
    sent = [(u, f"2026-02-0{d} 12:00:00", "iOS", "ads") for u, d in ((1, 2), (2, 2), (2, 3), (None, 3))]
    feed_rows(spark, feed).write.parquet(f"{tmp_path}/data/feed_actions.parquet")
    message_rows(spark, sent).write.parquet(f"{tmp_path}/data/message_actions.parquet")
    return f"{tmp_path}/data"


def requests(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "user_id long")


def test_one_by_one_together_and_repeated(spark, data, tmp_path, monkeypatch):
    one, both = f"{tmp_path}/one", f"{tmp_path}/both"
    table = jobs.erase_users(spark, data, requests(spark, 1, 1, None), one)
    assert {(r.event_date.day, r.user_id, r.users_messaged) for r in table.collect()} == {
        (2, 2, 1), (2, 7, 0), (3, 2, 1), (3, 7, 0)}
    jobs.erase_users(spark, data, requests(spark, 7), one)
    # The first attempt at both stops while the feed log's partitions are being replaced.
    with monkeypatch.context() as stop:
        stop.setattr(erasure, "write_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.erase_users(spark, data, requests(spark, 1, 7), both)
    for _ in range(2):
        table = jobs.erase_users(spark, data, requests(spark, 1, 7), both)
    left = everything(spark, both)
    assert left == everything(spark, one)
    assert len(left) == 6 and not any('"user_id":1,' in r or '"receiver_id":7' in r for r in left)
    assert {(r.event_date.day, r.user_id, r.messages_sent, r.users_messaged) for r in table.collect()} == {
        (2, 2, 1, 0), (3, 2, 1, 0)}
    assert jobs.loaded_logs(spark, data, both)[0].count() == 2


def test_few_users_are_erased_without_dealing_the_log_again(spark, data, tmp_path, monkeypatch):
    store, frame, hints = f"{tmp_path}/store", type(spark.range(0)), []
    jobs.loaded_logs(spark, data, store)
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *columns: hints.append(name) or hint(df, name, *columns))
    erasure.erase_from_log(requests(spark, 1), f"{store}/messages", jobs.MESSAGE_SCHEMA, f"{store}/erasing")
    assert "rebalance" not in hints
    assert [r.user_id for r in jobs.loaded_logs(spark, data, store)[1].collect()] == [2, 2]
