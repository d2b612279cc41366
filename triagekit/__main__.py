"""Command line: run one job over a tables folder.

    python -m triagekit <job> <tables_dir> [--master local[8]] [--checkpoint-dir DIR]
                        [--output DIR] [--show N]

With ``--output`` the result is written as Parquet; otherwise ``--show`` rows
(default 20) are printed. ``python -m triagekit --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagekit.plans import datasets, evaluation, feedback, knowledge, retrieval, tickets, training
from triagekit.session import build_session
from triagekit.streaming import analyze_stream, review_stream, service_stream

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job of the library by name."""
    found: dict[str, Job] = {}
    for module in (datasets, evaluation, feedback, knowledge, retrieval, tickets, training):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    found["analyze_stream"] = analyze_stream.analyze_stream_job
    found["review_stream"] = review_stream.review_stream_job
    found["service_stream"] = service_stream.service_stream_job
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m triagekit", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and stores")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"triagekit-{args.job}", master=args.master, **conf)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
