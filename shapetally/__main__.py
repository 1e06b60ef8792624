"""Run one job from the command line and write its result as Parquet.

    python -m shapetally range_report /data/annotation --out /data/out/range
    spark-submit --py-files shapetally.zip shapetally/__main__.py \\
        daily_pull /data/annotation --day 2025-6-14 --step 1 --warehouse /data/reports

Jobs that load report tables (daily_pull, range_pull, backfill_load,
request_stream_pull, submission_stream_intake,
live_submission_totals) write them themselves; ``--out``
then also stores what they return.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from shapetally import jobs
from shapetally.session import build_session

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
}


def _options(args: argparse.Namespace, fn) -> dict:
    wanted = inspect.signature(fn).parameters
    given = {
        "project_ids": [int(p) for p in args.projects.split(",")] if args.projects else None,
        "day": args.day,
        "day_text": args.day,
        "step": int(args.step) if args.step else None,
        "step_text": args.step,
        "start": args.start,
        "end": args.end,
        "warehouse": args.warehouse,
        "n": args.n,
        "store": args.store,
        "target": args.target,
    }
    return {k: v for k, v in given.items() if k in wanted and v is not None}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shapetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder with one Parquet table per relation")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--projects", help="comma-separated project ids (default: all)")
    parser.add_argument("--day", help="reporting day, year-month-day")
    parser.add_argument("--step", choices=["1", "2"], help="workflow step")
    parser.add_argument("--start", help="first reporting day of a range")
    parser.add_argument("--end", help="reporting day after the range")
    parser.add_argument("--warehouse", help="folder of the report tables")
    parser.add_argument("--store", help="folder of streamed submissions; name it again to resume")
    parser.add_argument("--target", help="folder for published requests")
    parser.add_argument("-n", type=int, help="rows to keep (top_report_rows)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(app_name=f"shapetally-{args.job}")
    fn = JOBS[args.job]
    result = fn(spark, args.source_dir, **_options(args, fn))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
