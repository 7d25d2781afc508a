"""Command line: run one job over a data folder and show or save its result.

    python -m millrace list
    python -m millrace run top_products /data/warehouse --show 10
    python -m millrace run cast_lists /data/warehouse --output /data/out/cast --format parquet
    python -m millrace run daily_completed_revenue /data/warehouse --explain

Submitted with ``spark-submit`` the session takes the cluster's settings;
run directly it starts a local session.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    addresses, calendar, credits, demand, graph, loyalty, models, ratings, retail, sales, search, stock, text, visits,
    weblog)
from millrace.session import build_session
from millrace.streaming import carts
from millrace.streaming import jobs as streaming

MODULES = (text, search, credits, graph, retail, sales, calendar, stock, demand, addresses, ratings, loyalty, weblog,
           visits, models, streaming, carts)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_") or not fn.__doc__:
        return False
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return ([p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of ``(spark, data_dir)`` returning a DataFrame in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (no --output)")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, ...)")
    run.add_argument("--explain", action="store_true",
                     help="print the formatted physical plan before running")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:32s} {inspect.getdoc(fn).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'millrace list'")
    spark = build_session(app_name=f"millrace-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
