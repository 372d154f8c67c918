"""Buckets whose metrics do not fit together, though each alone may look normal.

Metrics move together: more views bring more likes and more users. The distance
of a bucket's residuals from their mean is measured in units of their common
spread, so a like without its views counts for more than a busy hour.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.buckets import ALL_METRICS
from kpiwatch.session import cut_lineage

LIMIT = 5.28
FLAT = 1e-9


def independent_parts(covariance: np.ndarray) -> np.ndarray:
    """Weights, one row per part, that turn centred residuals into uncorrelated ones of variance one.

    Constant metrics and combinations of other metrics add no part, so the sum of the
    squared parts is the distance over any largest set of independent metrics.
    """
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    moving = spread > FLAT
    if not moving.any():
        return np.zeros((0, len(covariance)))
    scale = spread[moving]
    values, vectors = np.linalg.eigh(covariance[np.ix_(moving, moving)] / np.outer(scale, scale))
    used = values > FLAT
    parts = np.zeros((used.sum(), len(covariance)))
    parts[:, moving] = (vectors[:, used] / np.sqrt(values[used]) / scale[:, None]).T
    return parts


def joint_anomalies(decomposed: DataFrame, limit: float = LIMIT, metrics=ALL_METRICS) -> DataFrame:
    """Distance of every bucket from the metrics' common pattern, and whether it exceeds ``limit``.

    Metrics without residuals are left out, and so are buckets in which another metric
    has none; without any residual the result is empty. Means and covariances are one
    aggregation, of which a single row reaches Spark's driver.
    """
    wide = cut_lineage(decomposed.where("residual IS NOT NULL").groupBy("ts").pivot("metric", list(metrics))
                       .agg(F.first("residual")), "residuals")
    counts = wide.agg(*[F.count(m).alias(m) for m in metrics]).first()
    used = [m for m in metrics if counts[m]]
    whole = wide.dropna(subset=used) if used else wide
    pairs = [(i, j) for i in range(len(used)) for j in range(i + 1)]
    found = whole.agg(F.count(F.lit(1)), *[F.avg(m) for m in used],
                      *[F.covar_samp(used[i], used[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(used), len(used)))
    if found[0] > 1:
        for (i, j), value in zip(pairs, found[1 + len(used):]):
            covariance[i, j] = covariance[j, i] = value
    centred = [F.col(m) - F.lit(mean) for m, mean in zip(used, found[1:])]
    squares = [F.pow(reduce(add, [F.lit(float(w)) * c for w, c in zip(part, centred)]), F.lit(2.0))
               for part in independent_parts(covariance)]
    return (whole.select("ts", F.sqrt(reduce(add, squares, F.lit(0.0))).alias("distance"))
            .withColumn("anomalous", F.col("distance") > limit))
