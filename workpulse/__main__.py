"""Run one job from the command line and store its result as Parquet.

    python -m workpulse list
    python -m workpulse run department_complexity /data/lake /data/out/dept \\
        --as-of "2024-03-29 01:00:00" --hours 1

The result is written by the executors (``--format`` parquet, json or csv);
nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from workpulse.jobs.registry import JOBS
from workpulse.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m workpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding the tables, one <name>.parquet each")
    run.add_argument("output", help="where to write the result (must not exist)")
    run.add_argument("--as-of", help="UTC clock for windowed jobs, e.g. '2024-03-29 01:00:00'")
    run.add_argument("--hours", type=int, help="window length in hours")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.hours is not None and "hours" in params:
        kwargs["hours"] = args.hours
    spark = build_session(f"workpulse-{args.job}", master=args.master)
    job(spark, args.root, **kwargs).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
