"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m changelake <job> --tables DIR --out PATH [--master local[*]] [--checkpoint-dir DIR]
    python -m changelake --list

The result is written with mode ``errorifexists``: an existing output path is
never replaced.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "changelake.plans.approx_reports",
    "changelake.plans.capture_reports",
    "changelake.plans.graphs",
    "changelake.plans.lake_maintenance",
    "changelake.plans.lake_quality",
    "changelake.plans.lake_reports",
    "changelake.plans.models",
    "changelake.plans.records",
    "changelake.plans.similarity",
    "changelake.plans.topic_reports",
    "changelake.streaming.analytics",
    "changelake.streaming.ingest",
    "changelake.streaming.publish",
]


def jobs() -> dict:
    """Every ``run_<name>(spark, tables_dir)`` of the job modules, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module_name:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changelake", description="Run a changelake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. ingest_job or changes_by_wiki_type")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="Parquet path for the result (must not exist)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and scratch tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out (see --list)")
    from changelake.session import build_session

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
