"""Alerts over many series at once, with the share of false ones held down.

A rule that is wrong once in a hundred checks raises a hundred false alarms over
ten thousand series. Here every series gets the probability of its newest residual,
and the Benjamini-Hochberg procedure decides how small it must be, so that on
average at most ``rate`` of the alerts are false.
"""

from __future__ import annotations

import math
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.operators import detector as D
from kpiwatch.session import cut_lineage

RATE = 0.05
PARTS = 256


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least ``|z|`` from zero."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


def newest_p_values(series: DataFrame, keys=(), period: int = D.PERIOD) -> DataFrame:
    """The newest bucket of each series and how likely a residual of its size is.

    Series whose newest residual is undefined, or whose residuals do not vary, are left out.
    """
    spread = F.stddev_samp("residual").over(Window.partitionBy(*keys, "metric"))
    fitted = D.decompose(series, period, keys).withColumn("sigma", spread)
    newest = D.latest_point(fitted, keys).where((F.col("sigma") > D.MARGIN) & F.col("residual").isNotNull())
    return newest.select(*keys, "metric", "ts", "value",
                         two_sided_p(F.col("residual") / F.col("sigma")).alias("p_value"))


def control_false_alarms(tests: DataFrame, rate: float = RATE) -> DataFrame:
    """Adds ``alert`` to rows with a ``p_value``: Benjamini-Hochberg at ``rate``.

    Only values up to ``rate`` can pass. Equal ones are counted together, and the
    rest are ranked in ``PARTS`` ranges of about equal size, each range starting at
    the number of values below it, so no task sorts them all. ``tests`` is read
    three times and should be stored.
    """
    p = F.col("p_value")
    cuts = [i / PARTS for i in range(1, PARTS)]
    total, bounds = tests.agg(F.count(p), F.percentile_approx(F.when(p <= rate, p), cuts, 100 * PARTS)).first()
    if not bounds:
        return tests.withColumn("alert", F.lit(False))
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))])
    ranges = (tests.where(p <= rate).groupBy("p_value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("part", F.size(F.filter(edges, lambda edge: edge < p))))
    sizes = dict(ranges.groupBy("part").agg(F.sum("n")).collect())
    parts = sorted(sizes)
    before = dict(zip(parts, accumulate((sizes[x] for x in parts), initial=0)))
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")]
    position = start + F.sum("n").over(Window.partitionBy("part").orderBy("p_value"))
    threshold = (ranges.withColumn("position", position)
                 .where(p <= F.lit(rate) * F.col("position") / F.lit(total)).agg(F.max("p_value")).first()[0])
    return tests.withColumn("alert", F.lit(False) if threshold is None else p <= threshold)


def series_alerts(series: DataFrame, keys=(), rate: float = RATE) -> DataFrame:
    """The newest bucket of every series with its probability and whether it raises an alert."""
    return control_false_alarms(cut_lineage(newest_p_values(series, keys), "p-values"), rate)
