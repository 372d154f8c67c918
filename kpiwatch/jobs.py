"""Runnable jobs: each reads the event tables of a data folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` plus optional parameters
and builds a lazy plan from the library's operators. Times are UTC; the run
time ``as_of`` is always explicit, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.functions.times import day_start, run_date
from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.operators import kpis as K
from kpiwatch.operators import joint, levels, many_series, posts, sessions
from kpiwatch.operators import quality as Q
from kpiwatch.operators import segments as S
from kpiwatch.operators import users as U
from kpiwatch.operators.filters import time_range
from kpiwatch.plans import alerting as A
from kpiwatch.plans import breakdown, erasure, recall, weekly
from kpiwatch.plans import maintenance as M
from kpiwatch.plans import report as R
from kpiwatch.session import cut_lineage, new_work_dir, share_package, use_utc
from kpiwatch.sources.loads import dates_of, load_feed_log, load_message_log, log_path, write_partitions
from kpiwatch.sources.logs import (
    BUS_TABLE, FEED_SCHEMA, MESSAGE_SCHEMA, ensure_folder, is_folder, read_bus, read_feed, read_messages, table_path,
)
from kpiwatch.sources.outbox import read_outbox, write_outbox, write_outbox_runs
from kpiwatch.streaming import alerts as stream_alerts
from kpiwatch.streaming import bus, ingest, metrics, replay, revisions, silence, visits

# Default run times: the alert check's as_of and the daily report's date.
ALERT_AS_OF = "2026-02-22 13:07:00"
REPORT_DATE = "2026-02-22"


def read_logs(spark: SparkSession, data_dir: str):
    """The feed and message logs of a data folder, with the session set to UTC."""
    use_utc(spark)
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


# Daily KPIs


def feed_daily_kpis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """DAU, likes, views and CTR for each of the last seven whole days."""
    feed, _ = read_logs(spark, data_dir)
    return K.feed_daily_kpis(feed, as_of)


def message_daily_kpis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Distinct senders and messages sent for each of the last seven days."""
    _, messages = read_logs(spark, data_dir)
    return K.message_daily_kpis(messages, as_of)


def daily_kpis_zero_filled(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Both services' seven-day KPIs with a row for every calendar day."""
    feed, messages = read_logs(spark, data_dir)
    return K.daily_kpis_zero_filled(feed, messages, as_of)


def kpis_on_date(spark: SparkSession, data_dir: str, as_of=REPORT_DATE,
                 days_back: int = 1) -> DataFrame:
    """Both services' KPIs of one day ``days_back`` days before the run date."""
    feed, messages = read_logs(spark, data_dir)
    return K.kpis_on_date(feed, messages, as_of, days_back)


def message_kpi_change(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Messenger KPIs with their day-over-day change and signed labels."""
    _, messages = read_logs(spark, data_dir)
    return K.message_kpi_change(messages, as_of)


def app_dau_overlap(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per day, users of the feed, the messenger, both and either."""
    feed, messages = read_logs(spark, data_dir)
    return K.app_dau_overlap(feed, messages, as_of)


def dau_approx_daily(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily distinct users of both services from HyperLogLog++ sketches."""
    feed, messages = read_logs(spark, data_dir)
    return K.dau_approx_daily(feed, messages, as_of)


# Metric buckets and series


def feed_buckets_15m(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Feed metrics per non-empty quarter hour over three weeks of closed buckets."""
    feed, _ = read_logs(spark, data_dir)
    return B.feed_buckets(feed, as_of)


def message_buckets_15m(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Messenger metrics per non-empty quarter hour over two weeks of closed buckets."""
    _, messages = read_logs(spark, data_dir)
    return B.message_buckets(messages, as_of)


def metric_series(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The nine detector series in long form."""
    feed, messages = read_logs(spark, data_dir)
    return B.metric_series(feed, messages, as_of)


def empty_buckets(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Quarter hours without any event inside each detector history."""
    feed, messages = read_logs(spark, data_dir)
    return B.empty_buckets(feed, messages, as_of)


def bucket_change(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Each bucket's change from the previous non-empty bucket of its series."""
    return B.bucket_change(metric_series(spark, data_dir, as_of))


def bucket_users_approx(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Estimated distinct users per quarter hour of both logs."""
    feed, messages = read_logs(spark, data_dir)
    return B.bucket_users_approx(feed, messages, as_of)


# Detector


def rolling_trend(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                  period: int = D.PERIOD) -> DataFrame:
    """Trailing 96-row mean of each series and each value's distance from it."""
    out = D.rolling_trend(metric_series(spark, data_dir, as_of), period)
    return out.select("metric", "ts", "value", "trend", "detrended")


def seasonal_profile(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                     period: int = D.PERIOD) -> DataFrame:
    """Mean detrended value per time-of-day slot of each series."""
    return D.seasonal_profile(D.rolling_trend(metric_series(spark, data_dir, as_of), period))


def series_decomposition(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                         period: int = D.PERIOD) -> DataFrame:
    """Every point split into trend, seasonal part, forecast and residual."""
    out = D.decompose(metric_series(spark, data_dir, as_of), period)
    return out.select("metric", "ts", "slot", "value", "trend", "seasonal", "forecast", "residual")


def residual_spread(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                    period: int = D.PERIOD) -> DataFrame:
    """Sample deviation and exact quartiles of each series' residuals."""
    return D.residual_spread(D.decompose(metric_series(spark, data_dir, as_of), period))


def fitted_series(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, period: int = D.PERIOD,
                  k_sigma: float = D.K_SIGMA, k_iqr: float = D.K_IQR) -> DataFrame:
    """All nine series fitted by the detector, every column of every point."""
    return D.fit(metric_series(spark, data_dir, as_of), period, k_sigma, k_iqr)


def detector_bounds(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Sigma band and IQR fences of every point of the detector series."""
    return fitted_series(spark, data_dir, as_of).select(
        "metric", "ts", "forecast", "lower", "upper", "iqr_low", "iqr_high")


def point_flags(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Which rules every point of the detector series breaks."""
    return fitted_series(spark, data_dir, as_of).select(
        "metric", "ts", "value", "residual", "sigma_hit", "iqr_hit", "flags")


def alert_scores(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, period: int = D.PERIOD,
                 k_sigma: float = D.K_SIGMA, k_iqr: float = D.K_IQR) -> DataFrame:
    """Score of each metric's newest closed bucket under the seasonal detector."""
    return D.scores_from_fit(fitted_series(spark, data_dir, as_of, period, k_sigma, k_iqr))


def series_tail(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The newest three days of each fitted series."""
    return D.series_tail(fitted_series(spark, data_dir, as_of)).select(
        "metric", "ts", "value", "trend", "forecast", "residual")


def residual_quartiles_approx(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Residual quartiles and IQR fences from an approximate quantile summary."""
    return D.residual_quartiles_approx(D.decompose(metric_series(spark, data_dir, as_of)))


# Segments and shares


def _segments(spark: SparkSession, data_dir: str, as_of):
    feed, messages = read_logs(spark, data_dir)
    return S.feed_segment_daily(feed, as_of), S.message_segment_daily(messages, as_of)


def feed_segment_daily(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Feed actions and distinct users per day, traffic source and OS."""
    return _segments(spark, data_dir, as_of)[0]


def message_segment_daily(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Messages and distinct senders per day, traffic source and OS."""
    return _segments(spark, data_dir, as_of)[1]


def segment_cube(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Feed and message segments of each day paired on the date alone."""
    return S.segment_cube(*_segments(spark, data_dir, as_of))


def segment_totals(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per day and service, activity and summed DAU of each listed source and OS."""
    return S.segment_totals(*_segments(spark, data_dir, as_of), as_of)


def activity_share_by_service(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily share of feed actions and of messages in total activity."""
    return S.activity_share_by_service(segment_totals(spark, data_dir, as_of))


def dau_share_by_service(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily share of feed and messenger in summed segment DAU."""
    return S.dau_share_by_service(segment_totals(spark, data_dir, as_of))


def dau_share_by_source(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily shares of summed segment DAU by service and traffic source."""
    return S.dau_share_by_source(segment_totals(spark, data_dir, as_of))


def activity_share_by_source(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily shares of activity by service and traffic source."""
    return S.activity_share_by_source(segment_totals(spark, data_dir, as_of))


def activity_share_by_os(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily shares of activity by service and OS."""
    return S.activity_share_by_os(segment_totals(spark, data_dir, as_of))


def cube_shares(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Share numbers summed over the date-paired segment cube, row repetition included."""
    return S.cube_shares(*_segments(spark, data_dir, as_of), as_of)


def stack_layers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Edges of every layer of the report's four stacked share charts."""
    return S.stack_layers(S.report_shares(segment_totals(spark, data_dir, as_of)))


# Daily report


def report_line_points(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Points of the report's five seven-day line charts."""
    feed, messages = read_logs(spark, data_dir)
    return R.report_line_points(feed, messages, as_of)


def feed_report_text(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Yesterday's feed summary message."""
    feed, _ = read_logs(spark, data_dir)
    return R.feed_report_text(feed, as_of)


def message_report_text(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Yesterday's messenger summary message with day-over-day changes."""
    _, messages = read_logs(spark, data_dir)
    return R.message_report_text(messages, as_of)


def daily_report(spark: SparkSession, data_dir: str, as_of=REPORT_DATE,
                 outbox_root: str | None = None) -> DataFrame:
    """Store the daily report's 11 outbox items and return its chart points.

    The outbox defaults to a fresh folder under the session's checkpoint
    folder; a rerun of the same date replaces that run's items. The points
    returned are those stored, read back from the outbox.
    """
    feed, messages = read_logs(spark, data_dir)
    root = outbox_root or new_work_dir(spark, "outbox")
    run_id = run_date(as_of).isoformat()
    write_outbox(R.daily_report_items(feed, messages, as_of), root, "daily_report", run_id)
    stored = read_outbox(spark, root).where(
        (F.col("job") == "daily_report") & (F.col("run_id") == run_id))
    return R.points_of_items(stored)


def report_backfill(spark: SparkSession, data_dir: str, first="2026-02-08", as_of=REPORT_DATE,
                    work_dir: str | None = None, outbox_root: str | None = None) -> DataFrame:
    """Rebuild the daily reports of all run dates from ``first`` to ``as_of`` and return their points.

    The logs are those that the load jobs stored in ``work_dir``/feed and ``work_dir``/messages. The
    rebuilt runs' items are replaced in the outbox; those of other runs stay.
    """
    feed, messages = loaded_logs(spark, data_dir, work_dir or new_work_dir(spark, "logs"))
    root = outbox_root or new_work_dir(spark, "outbox")
    start, runs = run_date(first), (run_date(as_of) - run_date(first)).days + 1
    run_ids = [(start + dt.timedelta(days=i)).isoformat() for i in range(runs)]
    write_outbox_runs(R.report_items_of_runs(feed, messages, first, as_of), root, "daily_report", run_ids)
    stored = read_outbox(spark, root).where((F.col("job") == "daily_report") & F.col("run_id").isin(run_ids))
    return R.points_of_items(stored.withColumn("run_date", F.to_date("run_id")), "run_date")


def weekly_report(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, work_dir: str | None = None,
                  outbox_root: str | None = None) -> DataFrame:
    """Both services' KPIs and shares of every whole week, with the change from the week before.

    ``work_dir`` keeps what users did per day, so that a later run reads only new days. The
    newest week's summary is stored in the outbox; a rerun of the same date replaces it.
    """
    feed, messages = read_logs(spark, data_dir)
    store = work_dir or new_work_dir(spark, "daily-activity")
    weekly.update_activity(feed, messages, store, as_of)
    report = cut_lineage(weekly.weekly_report(weekly.read_activity(spark, store), as_of), "weekly-report")
    write_outbox(weekly.weekly_items(report), outbox_root or new_work_dir(spark, "outbox"), "weekly_report",
                 run_date(as_of).isoformat())
    return report


# Alerting


def alert_list(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Metrics whose newest bucket is anomalous, with their bucket change."""
    return A.alert_list(alert_scores(spark, data_dir, as_of), bucket_change(spark, data_dir, as_of))


def alert_texts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """One alert message per anomalous metric."""
    return A.alert_texts(alert_list(spark, data_dir, as_of))


def forecast_chart_points(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Forecast chart data of every alert over the last three days."""
    fitted = fitted_series(spark, data_dir, as_of)
    return A.forecast_chart_points(fitted, D.scores_from_fit(fitted))


def residual_chart_points(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Residual chart data of every alert over the last three days."""
    fitted = fitted_series(spark, data_dir, as_of)
    return A.residual_chart_points(fitted, D.scores_from_fit(fitted))


def alert_check(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                outbox_root: str | None = None) -> DataFrame:
    """The fifteen-minute check: store alerts in the outbox and return the scores."""
    feed, messages = read_logs(spark, data_dir)
    root = outbox_root or new_work_dir(spark, "outbox")
    return A.alert_check(feed, messages, as_of, root)


def bucket_metrics_update(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                          work_dir: str | None = None) -> DataFrame:
    """Bring the quarter-hour metrics stored in ``work_dir`` up to date and return them.

    Once they are stored, a run reads only new dates and the newest stored ones of both logs.
    """
    store = work_dir or new_work_dir(spark, "buckets")
    M.update_bucket_metrics(*read_logs(spark, data_dir), store, as_of)
    return M.read_bucket_metrics(spark, store)


def alert_check_from_buckets(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                             work_dir: str | None = None, outbox_root: str | None = None,
                             update: bool = True) -> DataFrame:
    """The alert check on the quarter-hour metrics stored in ``work_dir``.

    They are first brought up to date. Without ``update`` the raw logs are not read at
    all, for runs between those of the job that keeps the metrics current.
    """
    use_utc(spark)
    store = work_dir or new_work_dir(spark, "buckets")
    if update:
        bucket_metrics_update(spark, data_dir, as_of, store)
    return A.alert_check_from_buckets(M.read_bucket_metrics(spark, store), as_of,
                                      outbox_root or new_work_dir(spark, "outbox"))


def alert_cooldown(spark: SparkSession, data_dir: str, as_of="2026-02-22 13:00:00", runs: int = 532,
                   cooldown: int = 4, outbox_root: str | None = None) -> DataFrame:
    """Alerts of many runs, with repeats held back for ``cooldown`` quarter hours after one was sent."""
    feed, messages = read_logs(spark, data_dir)
    return A.alert_cooldown(feed, messages, as_of, outbox_root or new_work_dir(spark, "outbox"),
                            runs, cooldown)


def hourly_alert_scores(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The detector on hourly buckets with a daily period of 24."""
    feed, messages = read_logs(spark, data_dir)
    return A.hourly_alert_scores(feed, messages, as_of)


def country_alert_scores(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The alert check for every country's own series."""
    feed, messages = read_logs(spark, data_dir)
    return A.country_alert_scores(feed, messages, as_of)


def segment_alert_scores(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The alert check for every traffic source and OS, to see which segment is out of line."""
    feed, messages = read_logs(spark, data_dir)
    return A.segment_alert_scores(feed, messages, as_of)


def alert_backtest(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                   runs: int = 96) -> DataFrame:
    """Scores the check would have given at each quarter hour of the last day."""
    feed, messages = read_logs(spark, data_dir)
    return A.alert_backtest(feed, messages, as_of, runs)


def threshold_sweep(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF,
                    runs: int = 96) -> DataFrame:
    """Alert counts of the replayed check over a grid of multipliers."""
    feed, messages = read_logs(spark, data_dir)
    return A.threshold_sweep(feed, messages, as_of, runs)


def alert_breakdown(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Which users each anomaly came from: the metric's change by OS, source, place, age and so on."""
    return breakdown.alert_breakdown(*read_logs(spark, data_dir), as_of)


def detector_recall(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Share of planted drops and jumps that the check would have caught over the last day."""
    return recall.detector_recall(*read_logs(spark, data_dir), as_of)


def joint_anomalies(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Quarter hours in which the nine metrics do not fit together."""
    return joint.joint_anomalies(series_decomposition(spark, data_dir, as_of))


def city_alerts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Every city's metrics checked at once, with the share of false alarms held down."""
    share_package(spark)
    feed, messages = read_logs(spark, data_dir)
    return many_series.series_alerts(B.metric_series(feed, messages, as_of, keys=("city",)), keys=("city",))


def level_shifts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """When each metric moved to a lasting new level."""
    share_package(spark)
    return levels.level_shifts(metric_series(spark, data_dir, as_of))


def spike_posts(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The posts that caused each quarter hour with unusually many views or likes."""
    feed, _ = read_logs(spark, data_dir)
    return posts.spike_posts(feed, point_flags(spark, data_dir, as_of), as_of)


# Users


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits across both services, with what was done in each."""
    return sessions.user_sessions(*read_logs(spark, data_dir))


def post_before_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the post its sender had last acted on."""
    return posts.post_before_message(*read_logs(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        day: str | None = None) -> DataFrame:
    """What each user did per day in both services, stored by date.

    With ``day`` only that date is computed and replaced.
    """
    feed, messages = read_logs(spark, data_dir)
    root = work_dir or new_work_dir(spark, "user-activity")
    ensure_folder(spark, root)
    if day:
        start = day_start(run_date(day))
        feed, messages = (time_range(log, start, start + dt.timedelta(days=1)) for log in (feed, messages))
    dates = [run_date(day)] if day else dates_of(spark.read.schema(U.DAILY_ACTIVITY).parquet(root), "event_date")
    store_user_activity(feed, messages, root, dates)
    return read_user_activity(spark, root)


def store_user_activity(feed: DataFrame, messages: DataFrame, root: str, dates=()) -> None:
    """Store what users did per day; of ``dates``, also those without any rows left are replaced."""
    blanks = M.dates_frame(feed.sparkSession, dates)
    write_partitions(U.user_daily_activity(feed, messages).unionByName(blanks, allowMissingColumns=True), root)


def read_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily user table."""
    stored = spark.read.schema(U.DAILY_ACTIVITY).parquet(root)
    return stored.where("user_id IS NOT NULL").select("event_date", "user_id", *U.ACTIVITY_COUNTS)


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame, work_dir: str) -> DataFrame:
    """Erase the data of ``users`` (column ``user_id``) and return the daily user table afterwards.

    ``work_dir`` holds the stored logs, as ``loaded_logs`` describes, and the table that
    ``user_daily_activity`` keeps, in ``users``. What is missing is stored first. A repeated
    request changes nothing, or completes one that was stopped.
    """
    users = users.select("user_id").distinct().persist()
    logs, table = loaded_logs(spark, data_dir, work_dir), f"{work_dir}/users"
    if not is_folder(spark, table):
        store_user_activity(*logs, table)
    erasure.erase_from_log(users, f"{work_dir}/feed", FEED_SCHEMA, f"{work_dir}/erasing/feed")
    erasure.erase_from_log(users, f"{work_dir}/messages", MESSAGE_SCHEMA, f"{work_dir}/erasing/messages")
    dates = erasure.dates_of_users(users, read_user_activity(spark, table))
    if dates:
        on_dates = (log.where(F.col("event_date").isin(dates)) for log in loaded_logs(spark, data_dir, work_dir))
        store_user_activity(*on_dates, table, dates)
    users.unpersist()
    return read_user_activity(spark, table)


def weekly_audience(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """New, kept, returned and lost users of every whole week."""
    return U.weekly_audience(*read_logs(spark, data_dir), as_of)


def retention_cohorts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Share of each day's new users that came back on every later day."""
    return U.retention_cohorts(*read_logs(spark, data_dir), as_of)


def experiment_ctr(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Click-through rates of the experiment groups, compared pair by pair."""
    return U.experiment_ctr(read_logs(spark, data_dir)[0], as_of)


# Loading and data quality


def _loaded(spark: SparkSession, path: str, schema) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])
    # Accepted rows have a time; a blank row stands where an erasure left a date without any.
    return spark.read.schema(full).parquet(path).where("time IS NOT NULL")


def loaded_logs(spark: SparkSession, data_dir: str, store: str):
    """Both logs as the load jobs stored them in ``store``/feed and ``store``/messages.

    A log that is not there yet is loaded first.
    """
    use_utc(spark)
    return tuple(_loaded(spark, log_path(root), schema) if is_folder(spark, log_path(root)) else load(spark, data_dir, root)
                 for root, schema, load in ((f"{store}/feed", FEED_SCHEMA, feed_log_load),
                                            (f"{store}/messages", MESSAGE_SCHEMA, message_log_load)))


def feed_log_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the raw feed table into a date-partitioned log; returns the loaded log."""
    feed, _ = read_logs(spark, data_dir)
    root = work_dir or new_work_dir(spark, "feed-load")
    load_feed_log(feed, root)
    return _loaded(spark, log_path(root), FEED_SCHEMA)


def message_log_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the raw message table into a date-partitioned log; returns the loaded log."""
    _, messages = read_logs(spark, data_dir)
    root = work_dir or new_work_dir(spark, "message-load")
    load_message_log(messages, root)
    return _loaded(spark, log_path(root), MESSAGE_SCHEMA)


def log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, null, unknown-value and repeated-row counts of both logs."""
    feed, messages = read_logs(spark, data_dir)
    return Q.log_quality_summary(feed, messages)


# Event bus


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_stream_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table into both logs; returns every accepted record once."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-ingest")
    _drain(ingest.start_event_stream_load(spark, table_path(data_dir, BUS_TABLE), root))
    return ingest.read_ingested(spark, root)


def stream_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table and return the records it set aside, with reasons."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-ingest")
    _drain(ingest.start_event_stream_load(spark, table_path(data_dir, BUS_TABLE), root))
    return ingest.read_quarantine(spark, root)


def quarantine_replay(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table, repair what was set aside and return the repaired records."""
    root = work_dir or new_work_dir(spark, "bus-ingest")
    event_stream_load(spark, data_dir, root)
    replay.replay_quarantine(spark, root)
    return replay.read_repaired(spark, root)


def stream_user_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table into a table of every user's visits; returns the visits."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-visits")
    _drain(visits.start_visits(spark, table_path(data_dir, BUS_TABLE), root))
    return visits.read_visits(spark, root)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's reported figures were off because records came late."""
    use_utc(spark)
    return revisions.report_revisions(read_bus(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of bus records per topic and lateness band."""
    use_utc(spark)
    return bus.late_arrivals(read_bus(spark, data_dir))


def stream_bucket_metrics(spark: SparkSession, data_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Stream the bus table into closed 15-minute buckets; returns the emitted buckets."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-buckets")
    _drain(metrics.start_bucket_metrics(spark, table_path(data_dir, BUS_TABLE), root))
    return metrics.read_bucket_metrics(spark, root)


def stream_daily_kpis(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table into running daily KPIs; returns the final table."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-daily")
    _drain(metrics.start_daily_kpis(spark, table_path(data_dir, BUS_TABLE), root))
    return metrics.read_daily_kpis(spark, root)


def stream_alert_check(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table through the alert check; returns the final scores."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-alerts")
    _drain(stream_alerts.start_stream_alert_check(spark, table_path(data_dir, BUS_TABLE), root))
    return stream_alerts.score_history(stream_alerts.read_history(spark, root))


def silence_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the bus table and return every silence of a topic in a country, with its all-clear."""
    use_utc(spark)
    root = work_dir or new_work_dir(spark, "bus-silence")
    _drain(silence.start_silence_alerts(spark, table_path(data_dir, BUS_TABLE), root))
    return silence.stored_silences(silence.read_spans(spark, root))
