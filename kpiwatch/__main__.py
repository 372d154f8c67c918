"""Run one job from the command line.

    python -m kpiwatch alert_check /data/app --as-of "2026-02-22 13:07:00" --outbox /shared/outbox
    python -m kpiwatch event_stream_load /data/app --work-dir /shared/bus

Jobs that store something must be told where: notifications go to
``--outbox``, tables and stream checkpoints to ``--work-dir``. A later run with
the same folders replaces the items of its own run time and resumes streams.

Without ``--output`` the first rows are printed, in order of time; with it the result is
written as Parquet (replacing that folder). Any scheduler can call this. The
master and all other Spark settings are those of the cluster or of
``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from kpiwatch import jobs
from kpiwatch.operators.filters import time_ordered
from kpiwatch.session import build_session


def job_names() -> list[str]:
    """Public jobs: functions taking (spark, data_dir, ...) and returning a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        if (fn.__module__ == jobs.__name__ and not name.startswith("_")
                and list(sig.parameters)[:2] == ["spark", "data_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame)):
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kpiwatch", description="Run one kpiwatch job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the event tables")
    parser.add_argument("--as-of", help="run time (alert jobs) or run date (report jobs)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--outbox", help="folder that keeps the notifications of all runs")
    parser.add_argument("--work-dir", help="folder that keeps the job's tables and checkpoints")
    parser.add_argument("--master", help="Spark master, if not set elsewhere")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    takes = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in takes:
        kwargs["as_of"] = args.as_of
    for option, parameter, folder in (("--outbox", "outbox_root", args.outbox),
                                      ("--work-dir", "work_dir", args.work_dir)):
        if parameter in takes:
            if not folder:
                parser.error(f"{args.job} needs {option}")
            kwargs[parameter] = folder
    spark = build_session(args.master)
    df = fn(spark, args.data_dir, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        times = [c for c in ("event_date", "week_start", "run_ts", "ts") if c in df.columns]
        (time_ordered(df, *times) if times else df).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
