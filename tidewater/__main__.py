"""Run one job from the command line.

    python -m tidewater list
    python -m tidewater run <job> <data_dir> [--out <folder>] [--show N]

``data_dir`` holds the raw tables as ``<table>.parquet``.  With ``--out`` the result is
written there as Parquet; otherwise its row count (and ``--show`` rows) are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater.plans import event_jobs, exploration_jobs, folder_jobs, landing_jobs, reconcile_jobs, refinement_jobs

MODULES = [refinement_jobs, event_jobs, landing_jobs, folder_jobs, reconcile_jobs, exploration_jobs]


def jobs() -> dict:
    """Public job functions of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(df.count())
        if args.show:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
