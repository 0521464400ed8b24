"""Run one named job from the command line.

    python -m hangar JOB LANDED_FOLDER [--out FOLDER] [--warehouse FOLDER] [--master local[8]]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet. Built tables are kept in ``--warehouse`` and reused by later runs. ``python -m hangar --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from hangar.plans import jobs
from hangar.runtime import WAREHOUSE, build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hangar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="shared folder that keeps the built tables for later runs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for n in job_names():
            print(f"{n:32s} {(getattr(jobs, n).__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and the landed folder")
    spark = build_session(args.master, extra={WAREHOUSE: args.warehouse} if args.warehouse else None)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
