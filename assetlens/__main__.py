"""Command line: list the named jobs, or run one over a folder of tables.

    python -m assetlens list
    python -m assetlens run maintenance_insights /data/tables /data/out/maintenance_insights
    python -m assetlens run etl_cost /data/tables - --show 20

``run`` writes the job's result as Parquet (overwriting the output folder),
or prints rows when the output is ``-``. Spark settings come from the usual
``spark-submit`` / ``SPARK_CONF`` mechanisms; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assetlens.plans import equipment, ingest, questions, search, usage
from assetlens.session import RECOMMENDED_CONF

MODULES = (equipment, questions, usage, ingest, search)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public plan functions of ``(spark, tables_dir)`` (other parameters defaulted) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_defaulted and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assetlens", description="Run assetlens jobs over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output", help="output folder for Parquet, or - to print rows")
    run.add_argument("--show", type=int, default=20, help="rows to print when the output is -")
    run.add_argument("--master", default=None, help="Spark master for local runs, such as local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try `python -m assetlens list`", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"assetlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output == "-":
        result.show(args.show, truncate=80)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
