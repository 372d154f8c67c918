"""Scalar Column expressions used by the KPI and alert operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Undefined ratios are NULL, never NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x) -> Column:
    """Round to two decimals, halves to even, on the binary value of ``x * 100``.

    ``F.round`` rounds halves up and ``F.bround`` works on the decimal value,
    so neither gives 0.12 for 1/8; ``rint`` does. Adding 0.0 clears -0.0.
    """
    return F.rint(_col(x) * 100) / 100 + F.lit(0.0)


def ctr(likes, views) -> Column:
    """Likes per view to two decimals; NULL when there are no views."""
    return round2(F.try_divide(_col(likes).cast("double"), _col(views).cast("double")))


def pct_change(cur, prev) -> Column:
    """``(cur - prev) / prev * 100`` to two decimals; NULL when prev is NULL or 0."""
    cur_d, prev_d = _col(cur).cast("double"), _col(prev).cast("double")
    return round2(F.try_divide(cur_d - prev_d, prev_d) * 100)


def relative_change(cur, prev) -> Column:
    """``cur / prev - 1``; NULL when prev is 0 or either side is NULL."""
    return F.try_divide(_col(cur).cast("double"), _col(prev).cast("double")) - 1


def direction(cur, prev) -> Column:
    """'up' when strictly greater than the previous value, else 'down'."""
    return F.when(_col(cur) > _col(prev), F.lit("up")).otherwise(F.lit("down"))


def fmt2(x, null_text: str = "n/a") -> Column:
    """A number as text with exactly two decimals, ``null_text`` for NULL.

    ``format_string`` prints NULL as 'nu', so NULL is handled first.
    """
    c = _col(x)
    return F.when(c.isNull(), F.lit(null_text)).otherwise(F.format_string("%.2f", round2(c)))


def signed_pct_label(pct, plus_on_zero: bool) -> Column:
    """A percentage with two decimals and '+' on growth; 'n/a' when NULL.

    ``plus_on_zero`` also puts '+' on exactly zero.
    """
    p = _col(pct)
    positive = (p >= 0) if plus_on_zero else (p > 0)
    body = F.format_string("%.2f", round2(p))
    return (F.when(p.isNull(), F.lit("n/a"))
            .when(positive, F.concat(F.lit("+"), body))
            .otherwise(body))


def bucket_start(time, minutes: int = 15) -> Column:
    """Start of the UTC bucket of ``minutes`` that holds ``time``.

    Buckets are aligned to the epoch, which for widths dividing a day is
    midnight UTC; floor division keeps times before 1970 right.
    """
    if (24 * 60) % minutes:
        raise ValueError("bucket width must divide 24 hours")
    width = minutes * 60 * 1_000_000
    micros = F.unix_micros(_col(time))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def slot_label(ts) -> Column:
    """Time of day of a bucket as ``HH:mm``, the seasonal slot."""
    return F.date_format(_col(ts), "HH:mm")


def date_label(day) -> Column:
    """A date as ISO text ``yyyy-MM-dd``."""
    return F.date_format(_col(day), "yyyy-MM-dd")
