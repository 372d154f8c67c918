"""Edge cases of the daily KPIs, segments, shares and buckets, on hand-built rows."""

import datetime as dt

import pytest

from kpiwatch.operators import buckets as B
from kpiwatch.operators import kpis as K
from kpiwatch.operators import segments as S

from tests.builders import feed_rows, message_rows

AS_OF = "2026-02-22"
DAY = "2026-02-21"


def by_label(df, key="label"):
    return {r[key]: r["share"] for r in df.collect() if str(r["event_date"]) == DAY}


def test_fan_out_of_the_date_pairing(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "iOS", "organic")] * 10
                     + [(2, "view", f"{DAY} 11:00:00", "Android", "ads")] * 20)
    msgs = message_rows(spark, [(3, f"{DAY} 12:00:00", "iOS", "organic")] * 10)
    fs, ms = S.feed_segment_daily(feed, AS_OF), S.message_segment_daily(msgs, AS_OF)
    service = by_label(S.activity_share_by_service(S.segment_totals(fs, ms, AS_OF)))
    assert service["feed"] == pytest.approx(0.75)
    cube = [r for r in S.cube_shares(fs, ms, AS_OF).collect()
            if str(r["event_date"]) == DAY and r["chart"] == "service_actions"]
    assert {r["label"]: r["share"] for r in cube}["feed"] == pytest.approx(0.6)
    assert S.segment_cube(fs, ms).count() == 2


def test_one_sided_day(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "iOS", "organic")])
    msgs = message_rows(spark, [(3, "2026-02-20 12:00:00", "iOS", "organic")])
    fs, ms = S.feed_segment_daily(feed, AS_OF), S.message_segment_daily(msgs, AS_OF)
    assert S.segment_cube(fs, ms).where(f"event_date = '{DAY}'").count() == 0
    cube = [r for r in S.cube_shares(fs, ms, AS_OF).collect() if str(r["event_date"]) == DAY]
    assert len(cube) == 12 and all(r["share"] is None for r in cube)
    service = by_label(S.activity_share_by_service(S.segment_totals(fs, ms, AS_OF)))
    assert service == {"feed": 1.0, "messages": 0.0}


def test_cube_shares_equal_sums_over_materialized_cube(spark):
    feed = feed_rows(spark, [
        (1, "view", f"{DAY} 10:00:00", "iOS", "organic"), (2, "like", f"{DAY} 10:00:00", "Web", "ads"),
        (None, "view", f"{DAY} 10:00:00", None, "referral"), (4, "view", f"{DAY} 10:00:00", "Android", "ads")])
    msgs = message_rows(spark, [
        (3, f"{DAY} 12:00:00", "iOS", "organic"), (5, f"{DAY} 12:00:00", " iOS", None),
        (6, f"{DAY} 12:00:00", "Android", "ads")])
    fs, ms = S.feed_segment_daily(feed, AS_OF), S.message_segment_daily(msgs, AS_OF)
    fast = {(str(r[0]), r[1], r[2]): r[3] for r in S.cube_shares(fs, ms, AS_OF).collect()}
    slow = {(str(r[0]), r[1], r[2]): r[3]
            for r in S.cube_shares_direct(S.segment_cube(fs, ms), AS_OF).collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        assert (fast[k] is None and slow[k] is None) or fast[k] == pytest.approx(slow[k])


def test_double_count_of_summed_segment_dau(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "iOS", "organic"),
                             (1, "view", f"{DAY} 11:00:00", "Android", "organic")])
    msgs = message_rows(spark, [])
    daily = {str(r["event_date"]): r["dau"] for r in K.feed_daily_kpis(feed, AS_OF).collect()}
    assert daily[DAY] == 1
    totals = S.segment_totals(S.feed_segment_daily(feed, AS_OF), S.message_segment_daily(msgs, AS_OF), AS_OF)
    row = totals.where(f"event_date = '{DAY}' AND service = 'feed' AND value = 'organic'").collect()[0]
    assert row["dau"] == 2


def test_unknown_segment_counts_in_dau_only(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "Web", "organic"),
                             (2, "view", f"{DAY} 10:00:00", "iOS", "organic")])
    fs = S.feed_segment_daily(feed, AS_OF)
    totals = S.segment_totals(fs, S.message_segment_daily(message_rows(spark, []), AS_OF), AS_OF)
    os_rows = {r["value"]: r["activity"] for r in totals.where(f"event_date = '{DAY}' AND dim = 'os'").collect()
               if r["service"] == "feed"}
    assert os_rows == {"iOS": 1, "Android": 0}
    assert K.feed_daily_kpis(feed, AS_OF).collect()[0]["dau"] == 2


def test_rounding_tie_and_zero_views(spark):
    feed = feed_rows(spark, [(1, "like", f"{DAY} 10:00:00", "iOS", "organic")]
                     + [(2, "view", f"{DAY} 10:01:00", "iOS", "organic")] * 8
                     + [(3, "like", "2026-02-20 10:00:00", "iOS", "organic")])
    daily = {str(r["event_date"]): r["ctr"] for r in K.feed_daily_kpis(feed, AS_OF).collect()}
    assert daily == {DAY: 0.12, "2026-02-20": None}


def test_missing_previous_day_gives_null_change(spark):
    msgs = message_rows(spark, [(1, "2026-02-21 10:00:00", "iOS", "ads"),
                                (1, "2026-02-19 10:00:00", "iOS", "ads")])
    rows = {str(r["event_date"]): r for r in K.message_kpi_change(msgs, AS_OF).collect()}
    assert rows[DAY]["prev_dau"] is None and rows[DAY]["dau_label"] == "n/a"


def test_range_edges(spark):
    feed = feed_rows(spark, [(1, "view", "2026-02-15 00:00:00", "iOS", "ads"),
                             (2, "view", "2026-02-22 00:00:00", "iOS", "ads")])
    dates = [str(r["event_date"]) for r in K.feed_daily_kpis(feed, AS_OF).collect()]
    assert dates == ["2026-02-15"]


def test_open_bucket_is_left_out(spark):
    feed = feed_rows(spark, [(1, "view", "2026-02-22 12:29:59.999999", "iOS", "ads"),
                             (2, "view", "2026-02-22 12:30:00", "iOS", "ads"),
                             (3, "view", "2026-12-01 00:00:00", "iOS", "ads")])
    got = [r["ts"] for r in B.feed_buckets(feed, "2026-02-22 12:37:00").collect()]
    assert got == [dt.datetime(2026, 2, 22, 12, 15)]


def test_bucket_with_only_null_users_exists_but_counts_nothing(spark):
    feed = feed_rows(spark, [(None, "view", "2026-02-22 12:00:00", "iOS", "ads")])
    row = B.feed_buckets(feed, "2026-02-22 13:07:00").collect()[0]
    assert (row["feed_users"], row["views"], row["actions_ios"], row["ctr"]) == (0, 0, 0, None)
    msgs = message_rows(spark, [(1, "2026-02-22 12:50:00", "iOS", "ads")])
    empty = {(r["service"], r["ts"]) for r in B.empty_buckets(feed, msgs, "2026-02-22 13:07:00").collect()}
    assert ("feed", dt.datetime(2026, 2, 22, 12, 0)) not in empty
    assert ("feed", dt.datetime(2026, 2, 22, 12, 15)) in empty
    assert ("messages", dt.datetime(2026, 2, 22, 12, 45)) not in empty


def test_zero_filled_days_and_overlap(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "iOS", "ads"),
                             (2, "view", f"{DAY} 10:00:00", "iOS", "ads")])
    msgs = message_rows(spark, [(2, f"{DAY} 10:00:00", "iOS", "ads"), (3, f"{DAY} 10:00:00", "iOS", "ads"),
                                (None, f"{DAY} 11:00:00", "iOS", "ads")])
    filled = K.daily_kpis_zero_filled(feed, msgs, AS_OF).collect()
    assert len(filled) == 7
    empty = [r for r in filled if str(r["event_date"]) == "2026-02-18"][0]
    assert (empty["feed_dau"], empty["views"], empty["ctr"], empty["messages_sent"]) == (0, 0, None, 0)
    o = K.app_dau_overlap(feed, msgs, AS_OF).collect()[0]
    assert (o["feed_users"], o["message_users"], o["both_users"], o["app_users"]) == (2, 2, 1, 3)


def test_kpis_on_date_never_borrow_another_day(spark):
    feed = feed_rows(spark, [(1, "view", "2026-02-19 10:00:00", "iOS", "ads")])
    msgs = message_rows(spark, [(1, f"{DAY} 10:00:00", "iOS", "ads")])
    row = K.kpis_on_date(feed, msgs, AS_OF).collect()[0]
    assert str(row["event_date"]) == DAY
    assert row["feed_dau"] is None and row["views"] is None and row["message_dau"] == 1


def test_stack_layers_edges(spark):
    feed = feed_rows(spark, [(1, "view", f"{DAY} 10:00:00", "iOS", "organic")] * 3
                     + [(2, "view", f"{DAY} 10:00:00", "Android", "ads")])
    msgs = message_rows(spark, [(3, f"{DAY} 12:00:00", "iOS", "organic")] * 4)
    totals = S.segment_totals(S.feed_segment_daily(feed, AS_OF), S.message_segment_daily(msgs, AS_OF), AS_OF)
    layers = S.stack_layers(S.report_shares(totals)).where(
        f"chart = 'os_actions' AND event_date = '{DAY}'").orderBy("position").collect()
    assert [r["label"] for r in layers] == ["feed_iOS", "feed_Android", "messages_iOS", "messages_Android"]
    assert [r["upper"] for r in layers] == pytest.approx([0.375, 0.5, 1.0, 1.0])
    empty_day = S.stack_layers(S.report_shares(totals)).where("event_date = '2026-02-16'").collect()
    assert len(empty_day) == 12 and all(r["upper"] == 0.0 for r in empty_day)
