"""Command line: run one named job over a study folder.

    python -m labelwise JOB DATA_DIR [--output PATH] [--show N] [--path NAME=PATH] [--checkpoint-dir DIR]
    python -m labelwise --list

The result is written as Parquet to the new folder ``--output`` or its first
rows are printed.  ``--path`` sets one of the job's own paths, such as
``log_path`` for jobs that log model runs.  ``--checkpoint-dir`` sets ``spark.checkpoint.dir`` when the
session does not name one; on a cluster it must be a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = ["profile", "evaluation", "preparation", "rawtext", "results", "modeling", "merging", "experiments"]


def available_jobs() -> dict[str, Callable]:
    """Every public function of ``(spark, data_dir)`` in the ``labelwise.jobs`` modules."""
    import importlib

    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"labelwise.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[fname] = fn
    return jobs


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="labelwise", description="Run one named labelwise job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--path", action="append", default=[], metavar="NAME=PATH", help="a path that the job takes by name")
    parser.add_argument("--checkpoint-dir", help="spark.checkpoint.dir when the session has none")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        print(f"unknown job {args.job!r} or missing data folder; use --list", file=sys.stderr)
        return 2
    paths = dict(x.partition("=")[::2] for x in args.path)
    known = [x for x in inspect.signature(jobs[args.job]).parameters if x == "target" or x.endswith("_path")]
    if not all(paths.values()) or not paths.keys() <= set(known):
        print(f"{args.job} takes these paths, as NAME=PATH: {', '.join(known) or 'none'}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"labelwise-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **paths)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
