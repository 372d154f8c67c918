"""Scalar functions: rounding, ratios, labels and bucket times."""

import datetime as dt

from pyspark.sql import functions as F

from kpiwatch.functions import scalars as X
from kpiwatch.functions.times import open_bucket_start, ts_lit


def one(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0]["v"]


def test_round2_halves_to_even_on_binary_value(spark):
    assert one(spark, X.round2(F.lit(1.0) / 8)) == 0.12
    assert one(spark, X.round2(F.lit(23.0) / 40)) == 0.57
    assert one(spark, X.round2(F.lit(-0.001))) == 0.0


def test_ctr_is_null_without_views(spark):
    assert one(spark, X.ctr(F.lit(1), F.lit(8))) == 0.12
    assert one(spark, X.ctr(F.lit(3), F.lit(0))) is None
    assert one(spark, X.ctr(F.lit(12), F.lit(10))) == 1.2


def test_pct_change_and_labels(spark):
    assert one(spark, X.pct_change(F.lit(122), F.lit(135))) == -9.63
    assert one(spark, X.pct_change(F.lit(5), F.lit(0))) is None
    assert one(spark, X.signed_pct_label(F.lit(0.0), True)) == "+0.00"
    assert one(spark, X.signed_pct_label(F.lit(0.0), False)) == "0.00"
    assert one(spark, X.signed_pct_label(F.lit(3.5), False)) == "+3.50"
    assert one(spark, X.signed_pct_label(F.lit(-9.63), True)) == "-9.63"
    assert one(spark, X.signed_pct_label(F.lit(None).cast("double"), True)) == "n/a"


def test_relative_change_and_direction(spark):
    assert one(spark, X.relative_change(F.lit(7.0), F.lit(8.0))) == -0.125
    assert one(spark, X.relative_change(F.lit(7.0), F.lit(0.0))) is None
    assert one(spark, X.direction(F.lit(2.0), F.lit(2.0))) == "down"
    assert one(spark, X.direction(F.lit(3.0), F.lit(2.0))) == "up"
    assert one(spark, X.direction(F.lit(3.0), F.lit(None).cast("double"))) == "down"


def test_fmt2_prints_null_as_na(spark):
    assert one(spark, X.fmt2(F.lit(2.0))) == "2.00"
    assert one(spark, X.fmt2(F.lit(None).cast("double"))) == "n/a"


def test_bucket_start_floors_to_quarter_hours_also_before_1970(spark):
    t = ts_lit("2026-02-22 12:29:59.999999")
    assert one(spark, X.bucket_start(t)) == dt.datetime(2026, 2, 22, 12, 15)
    assert one(spark, X.bucket_start(ts_lit("1969-12-31 23:59:00"))) == dt.datetime(1969, 12, 31, 23, 45)
    assert one(spark, X.bucket_start(t, 60)) == dt.datetime(2026, 2, 22, 12, 0)
    assert one(spark, X.slot_label(ts_lit("2026-02-22 09:45:00"))) == "09:45"


def test_open_bucket_start():
    assert open_bucket_start("2026-02-22 13:07:00") == dt.datetime(2026, 2, 22, 13, 0)
    assert open_bucket_start("2026-02-22 13:00:00") == dt.datetime(2026, 2, 22, 13, 0)
    assert open_bucket_start("2026-02-22 13:07:00", 60) == dt.datetime(2026, 2, 22, 13, 0)


def test_period_is_buckets_per_day():
    import pytest
    from kpiwatch.operators.detector import period_for
    assert (period_for(15), period_for(60)) == (96, 24)
    with pytest.raises(ValueError):
        period_for(7)
