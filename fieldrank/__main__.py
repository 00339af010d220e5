"""Run one job from the command line.

    python -m fieldrank <job> <source_dir> [--as-of DAY] [--n N] [--state S]
                        [--district D] [--crop C] [--name NAME] [--retailer-id ID]
                        [--start-day DAY] [--days DAY,DAY] [--drop-censored]
                        [--format csv] [--show N] [--output PATH]

``<job>`` is any function of :mod:`fieldrank.jobs` that takes
``(spark, source_dir)``, e.g. ``morning_refresh`` or ``daily_visit_plan``.
Options are passed on to jobs that take them. With ``--output`` the result is written to a new Parquet folder
(an existing one is an error); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fieldrank import jobs
from fieldrank.session import build_session
from fieldrank.sources.feeds import FORMAT_CONF


def runnable_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="fieldrank", description="Run one fieldrank job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the feeds as <table>.parquet")
    parser.add_argument("--as-of", dest="as_of", type=dt.date.fromisoformat, help="as-of day, yyyy-MM-dd")
    parser.add_argument("--n", type=int, help="plan size")
    parser.add_argument("--state")
    parser.add_argument("--district")
    parser.add_argument("--crop")
    parser.add_argument("--name", help="shop name to look up")
    parser.add_argument("--retailer-id", dest="retailer_id")
    parser.add_argument("--start-day", dest="start_day", type=dt.date.fromisoformat, help="first day of a stored table")
    parser.add_argument("--days", type=lambda days: [dt.date.fromisoformat(d) for d in days.split(",")],
                        help="days to work on, separated by commas")
    parser.add_argument("--drop-censored", dest="drop_censored", action="store_true", default=None,
                        help="leave out training days whose labels are incomplete")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the feeds")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result to this new Parquet folder instead of printing")
    args = parser.parse_args(argv)
    job = available[args.job]
    accepted = inspect.signature(job).parameters
    names = ("as_of", "n", "state", "district", "crop", "name", "retailer_id", "start_day", "days", "drop_censored")
    options = {k: getattr(args, k) for k in names if getattr(args, k) is not None}
    unknown = sorted(set(options) - set(accepted))
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    spark = build_session()
    spark.conf.set(FORMAT_CONF, args.format)
    result = job(spark, args.source_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
