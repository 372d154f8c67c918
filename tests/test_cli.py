"""The command-line runner lists every job and runs one."""

import pytest

from kpiwatch.__main__ import job_names, main

from tests.conftest import sf_dir


def test_job_names_cover_the_jobs():
    names = job_names()
    for n in ("alert_check", "daily_report", "feed_daily_kpis", "event_stream_load", "threshold_sweep"):
        assert n in names
    assert "read_logs" not in names


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "kpis")
    main(["feed_daily_kpis", sf_dir("sf0.001"), "--as-of", "2026-02-22", "--output", out])
    assert spark.read.parquet(out).count() == 7


def test_prints_rows_in_order_of_time(spark, capfd):
    main(["feed_daily_kpis", sf_dir("sf0.001"), "--as-of", "2026-02-22"])
    dates = [line.split("|")[1] for line in capfd.readouterr().out.splitlines() if line.startswith("|2026")]
    assert len(dates) == 7 and dates == sorted(dates)


def test_jobs_that_store_something_need_a_folder():
    with pytest.raises(SystemExit):
        main(["alert_check", "/nowhere"])
