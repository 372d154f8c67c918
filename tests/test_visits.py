"""Visits from the bus: any order of arrival, late records that join visits, restarts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kpiwatch.operators.sessions import user_sessions
from kpiwatch.sources.logs import BUS_SCHEMA
from kpiwatch.streaming import visits
from kpiwatch.streaming.bus import accepted, distinct_records, parse_records


def made_up_records(rng):
    """Records of three users around midnights, at pauses of up to an hour; one in ten comes twice."""
    out, time = [], dt.datetime(2026, 2, 1, 20)
    for offset in range(160):
        time += dt.timedelta(minutes=rng.choice([1, 5, 10, 10, 20, 30]), microseconds=rng.choice([0, 0, 1]))
        topic, rest = rng.choice([("feed_actions", '"action": "view"'), ("feed_actions", '"action": "like"'),
                                  ("feed_actions", '"os": "iOS"'), ("message_actions", '"receiver_id": 9')])
        payload = f'{{"user_id": {rng.randrange(3)}, "time": "{time.isoformat()}Z", {rest}}}'
        out += [(topic, 0, offset, dt.datetime(2026, 2, 9), None, payload)] * rng.choice([1] * 9 + [2])
    return out


def test_shuffled_batches_and_restarts_equal_one_pass(spark, tmp_path):
    rng = random.Random(5)
    records = made_up_records(rng)
    rng.shuffle(records)
    source, root = str(tmp_path / "bus"), str(tmp_path / "work")
    for i in range(4):
        part = spark.createDataFrame(records[i::4], BUS_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(source)
        if i in (1, 3):
            query = visits.start_visits(spark, source, root, max_files_per_trigger=1)
            query.awaitTermination()
            assert query.exception() is None
    good = distinct_records(accepted(parse_records(spark.createDataFrame(records, BUS_SCHEMA))))
    expected = user_sessions(good.where(F.col("topic") == "feed_actions"), good.where(F.col("topic") == "message_actions"))
    found = visits.read_visits(spark, root)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found.where("to_date(session_start) < to_date(session_end)").count() > 0
