"""Run one job from the command line.

    python -m fundlens income_by_year /data/fund --show 20
    python -m fundlens fee_breakdown /data/fund --out /data/reports/fee_breakdown
    python -m fundlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fundlens import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fundlens", description="Run one fund analysis job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder with one <table>.parquet per extract")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they return")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="also write the result as Parquet under this folder (new version)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = " ".join((getattr(jobs, name).__doc__ or "").split())
            print(f"{name}: {doc}")
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job name from --list and the folder of extracts")
    from fundlens.session import build_session
    from fundlens.sources.sinks import write_table

    spark = build_session(f"fundlens {args.job}", args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        print(write_table(result, args.out))
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
