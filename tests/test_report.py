"""Report texts and the outbox items of the daily report and the alert check."""

from kpiwatch import jobs

from tests.conftest import sf_dir


def test_feed_report_text_lists_measures_in_order(spark):
    r = jobs.feed_report_text(spark, sf_dir("sf0.01")).collect()
    assert len(r) == 1
    row = r[0]
    assert row["report_date"] == "2026-02-21"
    text = row["text"]
    parts = [text.index(row["report_date"]), text.index(str(row["dau"])), text.index(str(row["likes"])),
             text.index(str(row["views"])), text.index(f"{row['ctr']:.2f}")]
    assert parts == sorted(parts)


def test_message_report_text_shows_signed_changes(spark):
    row = jobs.message_report_text(spark, sf_dir("sf0.01")).collect()[0]
    change = {r["event_date"].isoformat(): r for r in jobs.message_kpi_change(spark, sf_dir("sf0.01")).collect()}
    ref = change["2026-02-21"]
    assert (row["dau"], row["messages_sent"], row["dau_label"], row["messages_label"]) == (
        ref["dau"], ref["messages_sent"], ref["dau_label"], ref["messages_label"])
    t = row["text"]
    assert t.index(str(row["dau"])) < t.index(row["dau_label"] + "%") < t.index(str(row["messages_sent"]))
    assert t.index(str(row["messages_sent"])) < t.index(row["messages_label"] + "%")


def test_report_on_a_day_without_rows_says_na(spark):
    row = jobs.feed_report_text(spark, sf_dir("sf0.01"), as_of="2025-01-10").collect()[0]
    assert row["dau"] is None and row["text"].count("n/a") == 4
    msg = jobs.message_report_text(spark, sf_dir("sf0.01"), as_of="2025-01-10").collect()[0]
    assert msg["dau_label"] == "n/a" and "n/a" in msg["text"]


def test_alert_scores_are_not_vacuous(spark):
    rows = {r["metric"]: r for r in jobs.alert_scores(spark, sf_dir("sf0.01")).collect()}
    assert len(rows) == 9
    assert any(r["score"] > 0 for r in rows.values())
    assert rows["ctr"]["residual"] is not None
    spread = {r["metric"]: r for r in jobs.residual_spread(spark, sf_dir("sf0.01")).collect()}
    assert spread["ctr"]["n"] > 1000
