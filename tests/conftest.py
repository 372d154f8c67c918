"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from kpiwatch.session import build_session

TABLES = ("feed_actions", "message_actions", "event_stream")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[8]", "kpiwatch-tests", shuffle_partitions=8,
                      spark__driver__memory="8g")
    if not s.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="kpiwatch-test-")
        s.conf.set("spark.checkpoint.dir", root)
        s.sparkContext.setCheckpointDir(root)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row, places):
    return tuple((x is None, str(round(x, places) + 0.0) if isinstance(x, float) else str(x))
                 for x in row)


def assert_same_rows(df, data_dir: str, sql: str, places: int = 4):
    """The DataFrame equals the DuckDB query result, as a multiset of rows.

    Rows are matched after sorting on values rounded to ``places``; doubles
    then agree to 1e-6, since summation order differs between engines.
    """
    cols, duck = duck_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: _key(r, places))
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=lambda r: _key(r, places))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
