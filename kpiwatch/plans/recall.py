"""How many drops and jumps of known size the alert check would have caught."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators import detector as D
from kpiwatch.plans.alerting import REPLAY_SQL, replay_series

FACTORS = (0.0, 0.5, 0.8, 1.0, 1.25, 2.0, 5.0)


def detector_recall(feed: DataFrame, messages: DataFrame, last_as_of, runs: int = 96, factors=FACTORS,
                    period: int = D.PERIOD, k_sigma: float = D.K_SIGMA, k_iqr: float = D.K_IQR) -> DataFrame:
    """Per metric and factor: replayed checks, and those that catch the newest value times the factor.

    Each series is fitted once. Changing its newest value by ``x`` moves that row's distance from
    the trend by ``x * (1 - 1 / period)``, and the mean distance of its time of day by an
    ``n``-th of that. All other residuals stay, so every factor needs only a new spread.
    """
    keys = ("run_ts", "metric")
    whole, slot = Window.partitionBy(*keys), Window.partitionBy(*keys, "slot")

    def newest(column: str):
        return F.max_by(column, "ts").over(whole)

    fitted = D.decompose(replay_series(feed, messages, last_as_of, runs), period, ("run_ts",)).select(
        *keys, "ts", "residual", (F.col("slot") == newest("slot")).alias("same_slot"),
        (F.col("ts") == F.max("ts").over(whole)).alias("is_newest"), F.count("detrended").over(slot).alias("n"),
        F.when(newest("detrended").isNotNull(), newest("value")).alias("newest_value"))

    measured, caught = [], []
    for i, factor in enumerate(factors):
        moved = F.coalesce(F.col("newest_value"), F.lit(0.0)) * (factor - 1) * (1 - 1 / period)
        change = F.when(F.col("is_newest"), moved).otherwise(0.0) - moved / F.col("n")
        residual = F.col("residual") + F.when(F.col("same_slot"), change).otherwise(0.0)
        measured += [F.max_by(residual, "ts").alias(f"r{i}"), F.stddev_samp(residual).alias(f"sigma{i}"),
                     F.percentile(residual, [0.25, 0.75]).alias(f"q{i}")]
        r, (low, high) = F.col(f"r{i}"), (F.col(f"q{i}")[0], F.col(f"q{i}")[1])
        fence = k_iqr * (high - low) + D.MARGIN
        hit = (F.coalesce(F.abs(r) > k_sigma * F.col(f"sigma{i}") + D.MARGIN, F.lit(False))
               | F.coalesce((r < low - fence) | (r > high + fence), F.lit(False)))
        caught.append(F.struct(F.lit(float(factor)).alias("factor"), hit.alias("hit")))
    return (fitted.groupBy(*keys).agg(*measured).select("metric", F.explode(F.array(*caught)).alias("c"))
            .groupBy("metric", "c.factor").agg(F.count(F.lit(1)).alias("runs"), F.count_if("c.hit").alias("caught"))
            .withColumn("recall", F.col("caught") / F.col("runs")))


_PLANTED_SQL = f"""
SELECT run_ts, factor, metric, ts, slot,
       CASE WHEN ts = max(ts) OVER (PARTITION BY run_ts, metric) THEN value * factor ELSE value END AS value
FROM ({REPLAY_SQL}), (SELECT unnest({list(FACTORS)})::DOUBLE AS factor)
"""

DETECTOR_RECALL_SQL = f"""
WITH x AS ({D.scores_sql(_PLANTED_SQL, keys=("run_ts", "factor"))})
SELECT metric, factor, count(*) AS runs, count(*) FILTER (WHERE score > 0) AS caught,
       count(*) FILTER (WHERE score > 0) / count(*) AS recall
FROM x GROUP BY ALL
"""
