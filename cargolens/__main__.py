"""Run one job from the command line and write its result as Parquet.

    python -m cargolens <job> <tables-folder> <output-folder> [--master local[8]] [--partitions 16]
    python -m cargolens --list
"""

from __future__ import annotations

import argparse
import inspect

from cargolens import jobs
from cargolens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="cargolens", description="Run a cargolens job over a folder of tables.")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    ap.add_argument("--partitions", type=int, default=200, help="shuffle partitions")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        ap.error(f"unknown job {args.job}")
    if not (args.tables and args.output):
        ap.error("give the tables folder and the output folder")
    spark = build_session(args.master or "local[*]", shuffle_partitions=args.partitions)
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
