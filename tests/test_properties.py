"""Properties that must hold for any input: order, partitioning, shares, open bucket."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from kpiwatch.operators import buckets as B
from kpiwatch.operators import detector as D
from kpiwatch.operators import kpis as K
from kpiwatch.operators import segments as S

from tests.builders import feed_rows, message_rows

AS_OF = "2026-02-22 13:07:00"
START = dt.datetime(2026, 2, 20, 0, 0)
OSES = ["iOS", "Android", "Web", None, " iOS"]
SOURCES = ["organic", "ads", "Organic", None]
ACTIONS = ["view", "like", "View", "like "]

event = st.tuples(
    st.one_of(st.none(), st.integers(1, 30)),
    st.sampled_from(ACTIONS),
    st.integers(0, 2 * 24 * 60 + 13 * 60 + 30).map(lambda m: (START + dt.timedelta(minutes=m)).isoformat(sep=" ")),
    st.sampled_from(OSES),
    st.sampled_from(SOURCES),
)

SETTINGS = settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def scores(df):
    return sorted(((r["metric"], r["ts"], r["value"], r["score"]) for r in df.collect()), key=_key)


@SETTINGS
@given(events=st.lists(event, min_size=5, max_size=120), seed=st.integers(0, 1000))
def test_order_and_partitioning_do_not_matter(spark, events, seed):
    feed = feed_rows(spark, events)
    msgs = message_rows(spark, [(u, t, o, s) for u, _, t, o, s in events])
    base = scores(D.alert_scores(B.metric_series(feed, msgs, AS_OF), period=8))
    shuffled_feed = feed.repartition(7).sortWithinPartitions(
        (feed["time"].cast("long") * (seed + 1)) % 97)
    shuffled = scores(D.alert_scores(B.metric_series(shuffled_feed, msgs.repartition(3), AS_OF), period=8))
    assert base == shuffled


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=120))
def test_shares_sum_to_one_when_defined(spark, events):
    feed = feed_rows(spark, events)
    msgs = message_rows(spark, [(u, t, o, s) for u, _, t, o, s in events[::2]])
    totals = S.segment_totals(S.feed_segment_daily(feed, "2026-02-22"),
                              S.message_segment_daily(msgs, "2026-02-22"), "2026-02-22")
    for table in (S.activity_share_by_service(totals), S.dau_share_by_service(totals),
                  S.dau_share_by_source(totals), S.activity_share_by_os(totals)):
        sums = {}
        for r in table.collect():
            if r["share"] is not None:
                sums[r["event_date"]] = sums.get(r["event_date"], 0.0) + r["share"]
        assert all(v == pytest.approx(1.0) for v in sums.values())


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=80),
       late=st.lists(st.integers(0, 600), min_size=1, max_size=10))
def test_rows_in_or_after_the_open_bucket_change_nothing(spark, events, late):
    feed = feed_rows(spark, events)
    msgs = message_rows(spark, [(u, t, o, s) for u, _, t, o, s in events])
    extra = [(1, "like", (dt.datetime(2026, 2, 22, 13, 0) + dt.timedelta(days=m % 3, minutes=m)).isoformat(sep=" "),
              "iOS", "ads") for m in late]
    more = feed.unionByName(feed_rows(spark, extra))
    assert (scores(D.alert_scores(B.metric_series(feed, msgs, AS_OF), period=8))
            == scores(D.alert_scores(B.metric_series(more, msgs, AS_OF), period=8)))


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=120))
def test_base_tables_agree_with_direct_aggregates(spark, events):
    feed = feed_rows(spark, events)
    msgs = message_rows(spark, [(u, t, o, s) for u, _, t, o, s in events])

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=_key)
    fu, mu = K.feed_user_segments(feed), K.message_user_segments(msgs)
    assert rows(K.feed_kpis_from_segments(fu)) == rows(K.feed_kpis_by_date(feed))
    assert rows(K.message_kpis_from_segments(mu)) == rows(K.message_kpis_by_date(msgs))
    as_of = "2026-02-23"
    assert rows(S.feed_segments_from(K.feed_user_segments(K.trailing_days(feed, as_of)))) == rows(
        S.feed_segment_daily(feed, as_of))
    assert rows(S.message_segments_from(K.message_user_segments(K.trailing_days(msgs, as_of)))) == rows(
        S.message_segment_daily(msgs, as_of))


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=80), msg_events=st.lists(event, min_size=0, max_size=40))
def test_cube_shares_equal_sums_over_the_materialized_cube(spark, events, msg_events):
    feed = feed_rows(spark, events)
    msgs = message_rows(spark, [(u, t, o, s) for u, _, t, o, s in msg_events])
    as_of = "2026-02-23"
    fs, ms = S.feed_segment_daily(feed, as_of), S.message_segment_daily(msgs, as_of)
    fast = {(r[0], r[1], r[2]): r[3] for r in S.cube_shares(fs, ms, as_of).collect()}
    slow = {(r[0], r[1], r[2]): r[3] for r in S.cube_shares_direct(S.segment_cube(fs, ms), as_of).collect()}
    assert fast.keys() == slow.keys() and len(fast) == 84
    for k, v in fast.items():
        assert (v is None and slow[k] is None) or v == pytest.approx(slow[k])
