"""Command line: list the jobs, or run one over a folder of tables.

    python -m lakeshelf list
    python -m lakeshelf run daily_book_sales /data/bookstore --show 20
    python -m lakeshelf run daily_book_sales /data/bookstore --output /data/reports/daily_book_sales

Jobs are the functions of ``lakeshelf.plans`` that take (spark, tables_dir).
The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, checkpoint folder, memory) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

import lakeshelf.plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(lakeshelf.plans.__path__):
        if info.name == "inputs":
            continue
        module = importlib.import_module(f"lakeshelf.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if signature.return_annotation not in ("DataFrame", DataFrame):
                continue
            params = list(signature.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeshelf")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakeshelf-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
