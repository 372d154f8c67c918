"""The fifteen-minute alert check and the tools built on its detector.

One plan scores all nine metrics: both logs are bucketed in one scan each,
the series are unioned in long form and the detector runs once over them.
Alerts, their texts and chart data are derived from that one fitted frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.scalars import direction, fmt2, relative_change
from kpiwatch.functions.times import day_start, instant, open_bucket_start, ts_lit
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.operators.filters import time_range
from kpiwatch.session import cut_lineage
from kpiwatch.sources.outbox import write_outbox

SWEEP_K_SIGMA = (1.5, 2.0, 2.5, 3.0)
SWEEP_K_IQR = (1.0, 1.5, 2.0, 3.0)


def run_id_of(as_of) -> str:
    """The outbox run id of an alert check: its run time as text."""
    return instant(as_of).strftime("%Y-%m-%d %H:%M:%S")


def alert_list(scores: DataFrame, changes: DataFrame, keys=()) -> DataFrame:
    """Series whose newest bucket scores above zero, with the change it shows."""
    alerts = scores.where(F.col("score") > 0).select(*keys, "metric", "ts", "value", "score")
    ch = changes.select(*keys, "metric", "ts", "prev_value", "direction", "rel_change")
    return alerts.join(ch, [*keys, "metric", "ts"], "left")


def alert_texts(alerts: DataFrame, keys=()) -> DataFrame:
    """One message per alert: direction, metric, value and relative change."""
    change = F.when(F.col("rel_change").isNull(), F.lit("n/a")).otherwise(
        F.concat(fmt2(F.col("rel_change") * 100), F.lit("%")))
    text = F.concat(F.lit("Anomaly, "), F.col("direction"), F.lit(": "), F.col("metric"),
                    F.lit(" is "), fmt2("value"), F.lit(", change from previous bucket "),
                    change)
    return alerts.select(*keys, "metric", "ts", text.alias("text"))


def _chart_points(tail: DataFrame, labels, keys) -> DataFrame:
    pts = F.explode(F.array(*[F.struct(F.lit(name).alias("label"), col.alias("y"))
                              for name, col in labels]))
    return tail.select(*keys, "metric", "ts", pts.alias("p")).select(
        *keys, "metric", "ts", "p.label", "p.y")


def _alerting_tail(fitted: DataFrame, scores: DataFrame, periods: int, period: int, keys):
    alerting = scores.where(F.col("score") > 0).select(*keys, "metric")
    return D.series_tail(fitted.join(alerting, [*keys, "metric"], "left_semi"),
                         periods, period, keys)


def forecast_chart_points(fitted: DataFrame, scores: DataFrame, periods: int = D.PERIODS_SHOWN,
                          period: int = D.PERIOD, keys=()) -> DataFrame:
    """Actual, trend, forecast and sigma band over the chart window of each alert."""
    tail = _alerting_tail(fitted, scores, periods, period, keys)
    labels = [("actual", F.col("value")), ("trend", F.col("trend")),
              ("forecast", F.col("forecast")), ("lower", F.col("lower")),
              ("upper", F.col("upper"))]
    return _chart_points(tail, labels, keys)


def residual_chart_points(fitted: DataFrame, scores: DataFrame, periods: int = D.PERIODS_SHOWN,
                          period: int = D.PERIOD, k_sigma: float = D.K_SIGMA,
                          keys=()) -> DataFrame:
    """Residuals against the sigma band and IQR fences over each alert's window."""
    tail = _alerting_tail(fitted, scores, periods, period, keys)
    band = F.lit(float(k_sigma)) * F.col("sigma")
    labels = [("residual", F.col("residual")), ("sigma_low", -band), ("sigma_high", band),
              ("iqr_low", F.col("iqr_low")), ("iqr_high", F.col("iqr_high"))]
    return _chart_points(tail, labels, keys)


def alert_items(fitted: DataFrame, metric_order=B.ALL_METRICS,
                periods: int = D.PERIODS_SHOWN, period: int = D.PERIOD,
                k_sigma: float = D.K_SIGMA) -> DataFrame:
    """Three outbox items per alerting metric: text, forecast chart, residual chart.

    One window pass per series, newest row first, gives every row its rank,
    the previous bucket's value and the newest row's flags; the text comes
    from the newest row and both charts from the ranks within the chart
    window. Items are numbered per run, metrics in ``metric_order`` and kinds
    in that order; a run has at most three items per metric, so numbering
    them in one small window is cheap.
    """
    w = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = fitted.select(
        "*", F.row_number().over(w).alias("_rank"), F.lead("value").over(w).alias("prev_value"),
        F.first("flags").over(whole).alias("_newest_flags"))
    shown = ranked.where((F.col("_newest_flags") > 0) & (F.col("_rank") <= periods * period))
    newest = (shown.where(F.col("_rank") == 1)
              .withColumn("direction", direction("value", "prev_value"))
              .withColumn("rel_change", relative_change("value", "prev_value")))
    x = F.date_format("ts", "yyyy-MM-dd HH:mm")
    no_points = F.lit(None).cast("array<struct<label:string,x:string,y:double>>")
    texts = alert_texts(newest).select(
        "metric", F.lit("text").alias("kind"),
        F.concat(F.lit("Anomaly in "), F.col("metric"), F.lit(" at "), x).alias("title"),
        "text", no_points.alias("points"))
    band = F.lit(float(k_sigma)) * F.col("sigma")
    labels = [("forecast_chart", "actual", F.col("value")), ("forecast_chart", "trend", F.col("trend")),
              ("forecast_chart", "forecast", F.col("forecast")),
              ("forecast_chart", "lower", F.col("lower")), ("forecast_chart", "upper", F.col("upper")),
              ("residual_chart", "residual", F.col("residual")),
              ("residual_chart", "sigma_low", -band), ("residual_chart", "sigma_high", band),
              ("residual_chart", "iqr_low", F.col("iqr_low")),
              ("residual_chart", "iqr_high", F.col("iqr_high"))]
    pts = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(lab).alias("label"),
                                       x.alias("x"), y.alias("y")) for k, lab, y in labels]))
    titles = {"forecast_chart": ": actual, trend and forecast",
              "residual_chart": ": residuals and bounds"}
    title = F.concat(F.col("metric"), F.when(F.col("kind") == "forecast_chart",
                                             F.lit(titles["forecast_chart"]))
                     .otherwise(F.lit(titles["residual_chart"])))
    charts = (shown.select("metric", pts.alias("p"))
              .groupBy("metric", F.col("p.kind").alias("kind"))
              .agg(F.array_sort(F.collect_list(F.struct("p.label", "p.x", "p.y"))).alias("points"))
              .select("metric", "kind", title.alias("title"),
                      F.lit(None).cast("string").alias("text"), "points"))
    kinds = F.array(F.lit("text"), F.lit("forecast_chart"), F.lit("residual_chart"))
    metrics = F.array(*[F.lit(m) for m in metric_order])
    order = Window.orderBy(F.array_position(metrics, F.col("metric")),
                           F.array_position(kinds, F.col("kind")))
    return texts.unionByName(charts).select(
        F.row_number().over(order).cast("int").alias("seq"), "kind", "title", "text", "points")


def alert_check(feed: DataFrame, messages: DataFrame, as_of, outbox_root: str,
                job: str = "alert_check", period: int = D.PERIOD,
                k_sigma: float = D.K_SIGMA, k_iqr: float = D.K_IQR) -> DataFrame:
    """Score the nine metrics at ``as_of`` and store this run's alerts.

    Writes the run's outbox items (none when every score is 0, which still
    replaces an earlier execution of the same run) and returns the scores.
    The fitted series, at most one row per metric and bucket, is stored once
    in the checkpoint folder; the items and the scores are read from it.
    """
    fitted = cut_lineage(D.fit(B.metric_series(feed, messages, as_of), period, k_sigma, k_iqr),
                         "fitted-series")
    write_outbox(alert_items(fitted, period=period, k_sigma=k_sigma),
                 outbox_root, job, run_id_of(as_of))
    return D.scores_from_fit(fitted).select("metric", "ts", "value", "score")


def alert_check_from_buckets(buckets: DataFrame, as_of, outbox_root: str,
                             job: str = "alert_check", period: int = D.PERIOD,
                             k_sigma: float = D.K_SIGMA, k_iqr: float = D.K_IQR) -> DataFrame:
    """The alert check on a stored bucket table kept current by the bucket merge.

    This is the path for frequent checks at scale: each run reads the few
    thousand stored buckets of its history instead of weeks of raw events,
    and gives the same scores and items as ``alert_check``.
    """
    fitted = cut_lineage(D.fit(B.series_from_bucket_table(buckets, as_of), period, k_sigma, k_iqr),
                         "fitted-series")
    write_outbox(alert_items(fitted, period=period, k_sigma=k_sigma),
                 outbox_root, job, run_id_of(as_of))
    return D.scores_from_fit(fitted).select("metric", "ts", "value", "score")


def hourly_alert_scores(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The detector on hourly buckets with a 24-point daily period."""
    series = B.metric_series(feed, messages, as_of, minutes=60)
    return D.alert_scores(series, period=D.period_for(60)).select("metric", "ts", "value", "score")


def country_alert_scores(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The alert check run independently for every country's rows."""
    keys = ("country",)
    series = B.metric_series(feed, messages, as_of, keys=keys)
    return D.alert_scores(series, keys=keys).select("country", "metric", "ts", "value", "score")


def segment_alert_scores(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The alert check run independently for every pair of traffic source and OS.

    Values are compared exactly, and null is a value of its own.
    """
    keys = ("source", "os")
    series = B.metric_series(feed, messages, as_of, keys=keys)
    return D.alert_scores(series, keys=keys).select(*keys, "metric", "ts", "value", "score")


def replay_series(feed: DataFrame, messages: DataFrame, last_as_of, runs: int = 96,
                  minutes: int = 15) -> DataFrame:
    """The detector series of ``runs`` consecutive checks, keyed by ``run_ts``.

    The checks run at the bucket boundaries ending with the one at or before
    ``last_as_of``; ``run_ts`` is the last bucket each run can see. Buckets
    are computed once over the union of all histories; each bucket is then
    copied into every run whose history holds it. The copy count is bounded
    by ``runs``, and the size by the history length, never by event volume.
    """
    step = dt.timedelta(minutes=minutes)
    last = open_bucket_start(last_as_of, minutes)
    first = last - step * (runs - 1)
    interval = F.expr(f"INTERVAL {minutes} MINUTES")
    parts = []
    for log, metrics, days, fn in (
            (feed, B.FEED_METRICS, B.FEED_HISTORY_DAYS, B.feed_bucket_metrics),
            (messages, B.MESSAGE_METRICS, B.MESSAGE_HISTORY_DAYS, B.message_bucket_metrics)):
        rows = time_range(log, day_start(first.date(), days), last)
        long = B.metrics_long(fn(rows, minutes), metrics)
        lo = F.greatest(F.col("ts") + interval, ts_lit(first))
        runs_seen = F.explode(F.sequence(lo, ts_lit(last), interval))
        copied = long.where(F.col("ts") < ts_lit(last)).select("*", runs_seen.alias("as_of"))
        start = F.to_timestamp(F.date_sub(F.to_date("as_of"), days))
        parts.append(copied.where(F.col("ts") >= start).select(
            (F.col("as_of") - interval).alias("run_ts"), "metric", "ts", "slot", "value"))
    return parts[0].unionByName(parts[1])


def alert_backtest_fit(feed: DataFrame, messages: DataFrame, last_as_of, runs: int = 96,
                       period: int = D.PERIOD, k_sigma: float = D.K_SIGMA,
                       k_iqr: float = D.K_IQR) -> DataFrame:
    """The newest point of every replayed run and metric, fully fitted."""
    keys = ("run_ts",)
    fitted = D.fit(replay_series(feed, messages, last_as_of, runs), period, k_sigma, k_iqr, keys)
    return D.latest_point(fitted, keys)


def alert_backtest(feed: DataFrame, messages: DataFrame, last_as_of, runs: int = 96,
                   period: int = D.PERIOD, k_sigma: float = D.K_SIGMA,
                   k_iqr: float = D.K_IQR) -> DataFrame:
    """The score each metric would have had at each of ``runs`` past checks."""
    newest = alert_backtest_fit(feed, messages, last_as_of, runs, period, k_sigma, k_iqr)
    return newest.select("run_ts", "metric", "ts", "value", F.col("flags").alias("score"))


def hold_back_repeats(alerts: DataFrame, cooldown: int, minutes: int = 15) -> DataFrame:
    """Alerts with ``sent`` and ``last_sent_ts``, the metric's last sent run before this one.

    An alert is held back if one of its metric was sent at most ``cooldown``
    buckets earlier. Alerts held back start no cooldown of their own, so each
    depends on the decision before it. A metric's alerts, one per run at most,
    are therefore walked through in order.
    """
    wait = F.expr(f"INTERVAL {cooldown * minutes} MINUTES")
    row = F.struct("run_ts", "ts", "value", "score")
    kind = "array<struct<run_ts:timestamp,ts:timestamp,value:double,score:int,sent:boolean,last:timestamp>>"
    start = F.struct(F.array().cast(kind).alias("done"), F.lit(None).cast("timestamp").alias("last"))

    def step(state, alert):
        sent = state["last"].isNull() | (alert["run_ts"] > state["last"] + wait)
        decided = F.struct(alert["run_ts"].alias("run_ts"), alert["ts"].alias("ts"),
                           alert["value"].alias("value"), alert["score"].alias("score"),
                           F.coalesce(sent, F.lit(True)).alias("sent"), state["last"].alias("last"))
        return F.struct(F.concat(state["done"], F.array(decided)).alias("done"),
                        F.when(sent, alert["run_ts"]).otherwise(state["last"]).alias("last"))

    walked = (alerts.groupBy("metric").agg(F.array_sort(F.collect_list(row)).alias("alerts"))
              .select("metric", F.explode(F.aggregate("alerts", start, step)["done"]).alias("a")))
    return walked.select("a.run_ts", "metric", "a.ts", "a.value", "a.score", "a.sent",
                         F.col("a.last").alias("last_sent_ts"))


def alert_cooldown(feed: DataFrame, messages: DataFrame, last_as_of, outbox_root: str, runs: int,
                   cooldown: int = 4) -> DataFrame:
    """Replay ``runs`` checks and store a notification for every alert not held back."""
    scored = alert_backtest(feed, messages, last_as_of, runs).where("score > 0")
    alerts = cut_lineage(hold_back_repeats(scored, cooldown), "cooldown")
    at = F.date_format("run_ts", "yyyy-MM-dd HH:mm")
    order = Window.orderBy("run_ts", "metric")  # at most one row per metric and run
    items = alerts.where("sent").select(
        F.row_number().over(order).alias("seq"), F.lit("text").alias("kind"),
        F.concat(F.lit("Anomaly in "), "metric", F.lit(" at "), at).alias("title"),
        F.concat(F.lit("Anomaly: "), "metric", F.lit(" is "), fmt2("value")).alias("text"),
        F.lit(None).alias("points"))
    write_outbox(items, outbox_root, "alert_cooldown", run_id_of(last_as_of))
    return alerts


def threshold_sweep(feed: DataFrame, messages: DataFrame, last_as_of, runs: int = 96,
                    period: int = D.PERIOD, k_sigmas=SWEEP_K_SIGMA,
                    k_iqrs=SWEEP_K_IQR) -> DataFrame:
    """How often the replayed check fires for each pair of multipliers.

    The fit does not depend on the multipliers, so it runs once; only the
    final comparisons are repeated for every grid point.
    """
    newest = alert_backtest_fit(feed, messages, last_as_of, runs, period)
    grid = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("k_sigma"),
                                        F.lit(float(b)).alias("k_iqr"))
                               for a in k_sigmas for b in k_iqrs]))
    base = newest.select("metric", "value", "forecast", "residual", "sigma", "q25", "q75", "iqr",
                         grid.alias("g")).select("*", "g.k_sigma", "g.k_iqr").drop("g")
    bounded = (base.withColumn("lower", F.col("forecast") - F.col("k_sigma") * F.col("sigma"))
               .withColumn("upper", F.col("forecast") + F.col("k_sigma") * F.col("sigma"))
               .withColumn("iqr_low", F.col("q25") - F.col("k_iqr") * F.col("iqr"))
               .withColumn("iqr_high", F.col("q75") + F.col("k_iqr") * F.col("iqr")))
    flagged = D.point_flags(bounded)
    return (flagged.groupBy("k_sigma", "k_iqr", "metric")
            .agg(F.count_if("sigma_hit").alias("sigma_alerts"),
                 F.count_if("iqr_hit").alias("iqr_alerts"),
                 F.count_if(F.col("flags") > 0).alias("alerts")))


ALERT_LIST_SQL = f"""
WITH a AS ({D.ALERT_SCORES_SQL}), c AS ({B.BUCKET_CHANGE_SQL})
SELECT a.metric, a.ts, a.value, a.score, c.prev_value, c.direction, c.rel_change
FROM a JOIN c USING (metric, ts)
WHERE a.score > 0
"""


def _replay_sql() -> str:
    feed = B.feed_buckets_sql("2026-01-31 00:00:00", "2026-02-22 13:00:00")
    msgs = B.message_buckets_sql("2026-02-07 00:00:00", "2026-02-22 13:00:00")
    long = [f"SELECT '{m}' AS metric, ts, slot, {m}::DOUBLE AS value, 21 AS days FROM f"
            for m in B.FEED_METRICS]
    long += [f"SELECT '{m}' AS metric, ts, slot, {m}::DOUBLE AS value, 14 AS days FROM m"
             for m in B.MESSAGE_METRICS]
    union = "\nUNION ALL ".join(long)
    return f"""
WITH f AS ({feed}), m AS ({msgs}), s AS ({union}),
runs AS (
  SELECT t AS run_ts FROM range(TIMESTAMP '2026-02-21 13:00:00', TIMESTAMP '2026-02-22 13:00:00',
                                INTERVAL 15 MINUTE) r(t)
)
SELECT r.run_ts, s.metric, s.ts, s.slot, s.value
FROM s JOIN runs r
  ON s.ts <= r.run_ts
 AND s.ts >= CAST(CAST(r.run_ts + INTERVAL 15 MINUTE AS DATE) AS TIMESTAMP) - s.days * INTERVAL 1 DAY
"""


REPLAY_SQL = _replay_sql()

ALERT_BACKTEST_SQL = f"""
WITH x AS ({D.scores_sql(REPLAY_SQL, keys=("run_ts",))})
SELECT run_ts, metric, ts, value, score FROM x
"""

THRESHOLD_SWEEP_SQL = f"""
WITH f AS ({D.fitted_sql(REPLAY_SQL, keys=("run_ts",))}),
newest AS (SELECT * FROM f QUALIFY ts = max(ts) OVER (PARTITION BY run_ts, metric)),
grid AS (
  SELECT ks::DOUBLE AS k_sigma, ki::DOUBLE AS k_iqr
  FROM (VALUES (1.5), (2.0), (2.5), (3.0)) a(ks), (VALUES (1.0), (1.5), (2.0), (3.0)) b(ki)
),
flags AS (
  SELECT g.k_sigma, g.k_iqr, n.metric,
         coalesce(n.value < n.forecast - g.k_sigma * n.sigma - 1e-9
                  OR n.value > n.forecast + g.k_sigma * n.sigma + 1e-9, false) AS sigma_hit,
         coalesce(n.residual < n.q25 - g.k_iqr * (n.q75 - n.q25) - 1e-9
                  OR n.residual > n.q75 + g.k_iqr * (n.q75 - n.q25) + 1e-9, false) AS iqr_hit
  FROM newest n, grid g
)
SELECT k_sigma, k_iqr, metric,
       count(*) FILTER (WHERE sigma_hit)::BIGINT AS sigma_alerts,
       count(*) FILTER (WHERE iqr_hit)::BIGINT AS iqr_alerts,
       count(*) FILTER (WHERE sigma_hit OR iqr_hit)::BIGINT AS alerts
FROM flags GROUP BY ALL
"""
