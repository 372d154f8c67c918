"""Tables kept from run to run: new days are read, stored days are not, vanished ones go."""

import datetime as dt

from kpiwatch import jobs

from tests.builders import feed_rows, message_rows


def view(user, day, month=2):
    return (user, "view", f"2026-{month:02d}-{day:02d} 10:00:00", "iOS", "ads")


def test_user_activity_of_a_vanished_date_goes(spark, tmp_path):
    logs = {}
    for name, rows in (("before", [view(1, 20), view(1, 21)]), ("after", [view(1, 21)])):
        logs[name] = str(tmp_path / name)
        feed_rows(spark, rows).write.parquet(f"{logs[name]}/feed_actions.parquet")
        message_rows(spark, []).write.parquet(f"{logs[name]}/message_actions.parquet")
    store = str(tmp_path / "store")
    assert jobs.user_daily_activity(spark, logs["before"], store).count() == 2
    assert jobs.user_daily_activity(spark, logs["after"], store, "2026-02-20").count() == 1
    assert jobs.user_daily_activity(spark, logs["before"], store).count() == 2
    assert jobs.user_daily_activity(spark, logs["after"], store).count() == 1
