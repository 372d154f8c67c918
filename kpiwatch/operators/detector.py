"""Seasonal anomaly detector over long metric series.

A series is ``(*keys, metric, ts, slot, value)``. For each series, in time
order::

    trend     = mean of the last ``period`` rows, NULL unless all are defined
    seasonal  = mean of (value - trend) over the rows of the same slot
    forecast  = trend + seasonal
    residual  = value - forecast
    sigma_hit = value outside forecast +- k_sigma * stddev_samp(residual)
    iqr_hit   = residual outside [q25 - k_iqr * iqr, q75 + k_iqr * iqr]

The newest point of each series scores the number of rules it breaks. A
bound must be passed by more than ``MARGIN`` so float noise on a flat series
never alerts.

Everything is built from window functions partitioned by the series key.
Spark shuffles once on that key, and every later window (per slot, per
series) reuses the partitioning. Series length is bounded by the history
span, so exact percentiles per series stay cheap; more keys mean more
series, spread over more tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators.buckets import (
    COUNTRY_SERIES_SQL, HOURLY_SERIES_SQL, METRIC_SERIES_SQL,
)

MARGIN = 1e-9
PERIOD = 96
K_SIGMA = 2.0
K_IQR = 1.5
PERIODS_SHOWN = 3


def period_for(minutes: int) -> int:
    """Buckets in a day: the seasonal period of a series of that bucket width."""
    if (24 * 60) % minutes:
        raise ValueError("bucket width must divide 24 hours")
    return 24 * 60 // minutes


def _series_window(keys):
    return Window.partitionBy(*keys, "metric")


def rolling_trend(series: DataFrame, period: int = PERIOD, keys=()) -> DataFrame:
    """Adds ``trend``, the trailing mean over ``period`` rows, and ``detrended``.

    Rows, not time: missing buckets are skipped, so after a gap the frame
    reaches further back. The count guard keeps warm-up rows and frames
    holding an undefined value NULL.
    """
    w = _series_window(keys).orderBy("ts").rowsBetween(-(period - 1), 0)
    trend = F.when(F.count("value").over(w) == period, F.avg("value").over(w))
    return series.withColumn("trend", trend).withColumn("detrended", detrend())


def detrend(value="value", trend="trend"):
    """Value minus its trailing trend."""
    return F.col(value) - F.col(trend)


def season_slots(series: DataFrame, keys=()) -> DataFrame:
    """The times of day present in each series."""
    return series.select(*keys, "metric", "slot").distinct()


def attach_seasonal(trended: DataFrame, keys=()) -> DataFrame:
    """Gives every row its slot's mean detrended value, warm-up rows included."""
    w = Window.partitionBy(*keys, "metric", "slot")
    return trended.withColumn("seasonal", F.avg("detrended").over(w))


def seasonal_profile(trended: DataFrame, keys=()) -> DataFrame:
    """One row per series and slot: defined points and their mean."""
    return (trended.groupBy(*keys, "metric", "slot")
            .agg(F.count("detrended").alias("points"),
                 F.avg("detrended").alias("seasonal")))


def decompose(series: DataFrame, period: int = PERIOD, keys=()) -> DataFrame:
    """Adds trend, seasonal, forecast and residual to every row."""
    out = attach_seasonal(rolling_trend(series, period, keys), keys)
    return (out.withColumn("forecast", F.col("trend") + F.col("seasonal"))
            .withColumn("residual", F.col("value") - F.col("forecast")))


_SPREAD_NAMES = ("n", "sigma", "q25", "q75")


def _spread_aggs():
    r = F.col("residual")
    return [F.count(r), F.stddev_samp(r), F.percentile(r, 0.25), F.percentile(r, 0.75)]


def residual_spread(decomposed: DataFrame, keys=()) -> DataFrame:
    """Per series: defined residuals, their sample deviation and exact quartiles.

    Quartiles interpolate linearly between sorted values (1.75 and 3.25 on
    1..4), unlike ``percentile_approx``.
    """
    aggs = [a.alias(n) for a, n in zip(_spread_aggs(), _SPREAD_NAMES)]
    return (decomposed.groupBy(*keys, "metric").agg(*aggs)
            .withColumn("iqr", F.col("q75") - F.col("q25")))


def attach_residual_stats(decomposed: DataFrame, keys=()) -> DataFrame:
    """Repeats each series' n, sigma, quartiles and IQR on all of its rows."""
    w = _series_window(keys)
    cols = [a.over(w).alias(n) for a, n in zip(_spread_aggs(), _SPREAD_NAMES)]
    out = decomposed.select("*", *cols)
    return out.withColumn("iqr", F.col("q75") - F.col("q25"))


def detector_bounds(stats: DataFrame, k_sigma: float = K_SIGMA,
                    k_iqr: float = K_IQR) -> DataFrame:
    """Sigma band around the forecast and Tukey fences on the residual."""
    band = F.lit(float(k_sigma)) * F.col("sigma")
    fence = F.lit(float(k_iqr)) * F.col("iqr")
    return (stats.withColumn("lower", F.col("forecast") - band)
            .withColumn("upper", F.col("forecast") + band)
            .withColumn("iqr_low", F.col("q25") - fence)
            .withColumn("iqr_high", F.col("q75") + fence))


def _outside(x, low, high):
    x, low, high = F.col(x), F.col(low), F.col(high)
    defined = x.isNotNull() & low.isNotNull() & high.isNotNull()
    broken = (x < low - MARGIN) | (x > high + MARGIN)
    return F.when(defined, broken).otherwise(F.lit(False))


def point_flags(bounded: DataFrame) -> DataFrame:
    """Adds ``sigma_hit``, ``iqr_hit`` and their count ``flags``.

    A rule that lacks an input is not broken.
    """
    return (bounded.withColumn("sigma_hit", _outside("value", "lower", "upper"))
            .withColumn("iqr_hit", _outside("residual", "iqr_low", "iqr_high"))
            .withColumn("flags", F.col("sigma_hit").cast("int") + F.col("iqr_hit").cast("int")))


def fit(series: DataFrame, period: int = PERIOD, k_sigma: float = K_SIGMA,
        k_iqr: float = K_IQR, keys=()) -> DataFrame:
    """Every point of every series with its decomposition, bounds and flags."""
    stats = attach_residual_stats(decompose(series, period, keys), keys)
    return point_flags(detector_bounds(stats, k_sigma, k_iqr))


def latest_point(df: DataFrame, keys=()) -> DataFrame:
    """The newest row of each series."""
    newest = F.max("ts").over(_series_window(keys))
    return df.withColumn("_newest", newest).where(F.col("ts") == F.col("_newest")).drop("_newest")


def scores_from_fit(fitted: DataFrame, keys=()) -> DataFrame:
    """The newest point of each series and the number of rules it breaks."""
    return (latest_point(fitted, keys)
            .select(*keys, "metric", "ts", "value", "forecast", "residual",
                    "sigma_hit", "iqr_hit", F.col("flags").alias("score")))


def alert_scores(series: DataFrame, period: int = PERIOD, k_sigma: float = K_SIGMA,
                 k_iqr: float = K_IQR, keys=()) -> DataFrame:
    """Score of each series' newest bucket: 0, 1 or 2 broken rules."""
    return scores_from_fit(fit(series, period, k_sigma, k_iqr, keys), keys)


def series_tail(fitted: DataFrame, periods: int = PERIODS_SHOWN, period: int = PERIOD,
                keys=()) -> DataFrame:
    """The newest ``periods * period`` rows of each fitted series (all if fewer)."""
    w = _series_window(keys).orderBy(F.col("ts").desc())
    return (fitted.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= periods * period).drop("_rank"))


def residual_quartiles_approx(decomposed: DataFrame, k_iqr: float = K_IQR,
                              accuracy: int = 10000, keys=()) -> DataFrame:
    """Residual quartiles from a mergeable quantile summary, and the fences.

    ``percentile_approx`` keeps a bounded summary per series, so its memory
    does not grow with the series length; rank error is ``1 / accuracy``.
    """
    q = F.percentile_approx("residual", [0.25, 0.75], accuracy)
    out = (decomposed.where(F.col("residual").isNotNull())
           .groupBy(*keys, "metric").agg(q.alias("_q"))
           .select(*keys, "metric", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75")))
    iqr = F.col("q75") - F.col("q25")
    return (out.withColumn("iqr_low", F.col("q25") - F.lit(float(k_iqr)) * iqr)
            .withColumn("iqr_high", F.col("q75") + F.lit(float(k_iqr)) * iqr))


ROLLING_TREND_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL})
SELECT metric, ts, value, trend, value - trend AS detrended
FROM (
  SELECT metric, ts, value,
         CASE WHEN count(value) OVER w = 96 THEN avg(value) OVER w END AS trend
  FROM s
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
)
"""

_DECOMPOSED_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), t AS (
  SELECT metric, ts, slot, value,
         CASE WHEN count(value) OVER w = 96 THEN avg(value) OVER w END AS trend
  FROM s
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
), d AS (
  SELECT *, avg(value - trend) OVER (PARTITION BY metric, slot) AS seasonal FROM t
)
SELECT metric, ts, slot, value, trend, seasonal, trend + seasonal AS forecast,
       value - (trend + seasonal) AS residual
FROM d
"""

SEASONAL_PROFILE_SQL = f"""
WITH r AS ({ROLLING_TREND_SQL}), s AS ({METRIC_SERIES_SQL})
SELECT s.metric, s.slot, count(r.detrended)::BIGINT AS points, avg(r.detrended) AS seasonal
FROM s JOIN r USING (metric, ts)
GROUP BY 1, 2
"""

SERIES_DECOMPOSITION_SQL = _DECOMPOSED_SQL

RESIDUAL_SPREAD_SQL = f"""
WITH d AS ({_DECOMPOSED_SQL})
SELECT metric, count(residual)::BIGINT AS n, stddev_samp(residual) AS sigma,
       quantile_cont(residual, 0.25) AS q25, quantile_cont(residual, 0.75) AS q75,
       quantile_cont(residual, 0.75) - quantile_cont(residual, 0.25) AS iqr
FROM d GROUP BY metric
"""

def fitted_sql(series_sql: str, period: int = PERIOD, keys=(), k_sigma: float = K_SIGMA,
               k_iqr: float = K_IQR) -> str:
    """DuckDB SQL fitting the detector to the series that ``series_sql`` returns."""
    part = ", ".join([*keys, "metric"])
    return f"""
WITH s AS ({series_sql}), t AS (
  SELECT *,
         CASE WHEN count(value) OVER w = {period} THEN avg(value) OVER w END AS trend
  FROM s
  WINDOW w AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW)
), d AS (
  SELECT *, avg(value - trend) OVER (PARTITION BY {part}, slot) AS seasonal FROM t
), r AS (
  SELECT *, trend + seasonal AS forecast, value - (trend + seasonal) AS residual FROM d
), st AS (
  SELECT *, stddev_samp(residual) OVER (PARTITION BY {part}) AS sigma,
         quantile_cont(residual, 0.25) OVER (PARTITION BY {part}) AS q25,
         quantile_cont(residual, 0.75) OVER (PARTITION BY {part}) AS q75
  FROM r
), b AS (
  SELECT *, forecast - {k_sigma} * sigma AS lower, forecast + {k_sigma} * sigma AS upper,
         q25 - {k_iqr} * (q75 - q25) AS iqr_low, q75 + {k_iqr} * (q75 - q25) AS iqr_high
  FROM st
), h AS (
  SELECT *,
         coalesce(value < lower - 1e-9 OR value > upper + 1e-9, false)
           AND value IS NOT NULL AND lower IS NOT NULL AS sigma_hit,
         coalesce(residual < iqr_low - 1e-9 OR residual > iqr_high + 1e-9, false)
           AND residual IS NOT NULL AND iqr_low IS NOT NULL AS iqr_hit
  FROM b
)
SELECT *, (sigma_hit::INT + iqr_hit::INT) AS flags FROM h
"""


def scores_sql(series_sql: str, period: int = PERIOD, keys=()) -> str:
    """DuckDB SQL for the newest point of each fitted series and its score."""
    part = ", ".join([*keys, "metric"])
    return f"""
WITH f AS ({fitted_sql(series_sql, period, keys)})
SELECT *, flags AS score FROM f
QUALIFY ts = max(ts) OVER (PARTITION BY {part})
"""


_FITTED_SQL = fitted_sql(METRIC_SERIES_SQL)

DETECTOR_BOUNDS_SQL = f"""
WITH f AS ({_FITTED_SQL})
SELECT metric, ts, forecast, lower, upper, iqr_low, iqr_high FROM f
"""

POINT_FLAGS_SQL = f"""
WITH f AS ({_FITTED_SQL})
SELECT metric, ts, value, residual, sigma_hit, iqr_hit,
       (sigma_hit::INT + iqr_hit::INT) AS flags
FROM f
"""

ALERT_SCORES_SQL = f"""
WITH f AS ({_FITTED_SQL})
SELECT metric, ts, value, forecast, residual, sigma_hit, iqr_hit,
       (sigma_hit::INT + iqr_hit::INT) AS score
FROM f
QUALIFY ts = max(ts) OVER (PARTITION BY metric)
"""

SERIES_TAIL_SQL = f"""
WITH d AS ({_DECOMPOSED_SQL})
SELECT metric, ts, value, trend, forecast, residual FROM d
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC) <= 288
"""

HOURLY_ALERT_SCORES_SQL = f"""
WITH x AS ({scores_sql(HOURLY_SERIES_SQL, 24)})
SELECT metric, ts, value, score FROM x
"""

COUNTRY_ALERT_SCORES_SQL = f"""
WITH x AS ({scores_sql(COUNTRY_SERIES_SQL, keys=("country",))})
SELECT country, metric, ts, value, score FROM x
"""

_TAIL_SQL = f"""
WITH f AS ({_FITTED_SQL}), a AS ({scores_sql(METRIC_SERIES_SQL)})
SELECT f.* FROM f SEMI JOIN a ON f.metric = a.metric AND a.score > 0
QUALIFY row_number() OVER (PARTITION BY f.metric ORDER BY f.ts DESC) <= 288
"""

FORECAST_CHART_POINTS_SQL = f"""
WITH t AS ({_TAIL_SQL})
SELECT metric, ts, 'actual' AS label, value AS y FROM t
UNION ALL SELECT metric, ts, 'trend', trend FROM t
UNION ALL SELECT metric, ts, 'forecast', forecast FROM t
UNION ALL SELECT metric, ts, 'lower', lower FROM t
UNION ALL SELECT metric, ts, 'upper', upper FROM t
"""

RESIDUAL_CHART_POINTS_SQL = f"""
WITH t AS ({_TAIL_SQL})
SELECT metric, ts, 'residual' AS label, residual AS y FROM t
UNION ALL SELECT metric, ts, 'sigma_low', -2 * sigma FROM t
UNION ALL SELECT metric, ts, 'sigma_high', 2 * sigma FROM t
UNION ALL SELECT metric, ts, 'iqr_low', iqr_low FROM t
UNION ALL SELECT metric, ts, 'iqr_high', iqr_high FROM t
"""

ALERT_CHECK_SQL = f"""
WITH a AS ({ALERT_SCORES_SQL})
SELECT metric, ts, value, score FROM a
"""
