"""Command line: run one query over a folder of tables, or a full warehouse refresh.

    python -m salesmart list
    python -m salesmart query top_states_by_revenue --folder /data/marketplace --show 20
    python -m salesmart query sales_wide --folder /data/marketplace --output /data/out/sales_wide
    python -m salesmart refresh --extracts /data/extracts --warehouse /data/warehouse --namespace sales

The master and cluster settings come from ``spark-submit`` or the Spark
defaults; ``--master`` overrides them for a local run.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (
    approx, checks, dashboard, data_quality, fulfilment, line_grain, models, payments, refresh, reviews, sales_analysis,
    star,
)
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import jobs as streams

MODULES = [star, checks, dashboard, sales_analysis, fulfilment, payments, reviews, data_quality, line_grain, approx,
           models, streams]


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public queries of the query modules by name: what needs only ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code and code.co_argcount - len(fn.__defaults__ or ()) == 2 and code.co_varnames[:2] == ("spark", "folder"):
                found[name] = fn
    found["build_star_schema"] = refresh.build_star_schema
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    query = sub.add_parser("query", help="run one query over a folder of <table>.parquet files")
    query.add_argument("name")
    query.add_argument("--folder", required=True)
    query.add_argument("--output", help="write the result as Parquet here instead of printing it")
    query.add_argument("--show", type=int, default=20)
    run = sub.add_parser("refresh", help="load CSV extracts, build the star schema, checks and dashboard")
    run.add_argument("--extracts", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--namespace", default="salesmart")
    run.add_argument("--encoding", action="append", default=[], metavar="TABLE=ENCODING",
                     help="pin a table's file encoding (skips the UTF-8 check), e.g. customers=ISO-8859-1")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        width = max(map(len, queries))
        for name, fn in queries.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:<{width}}  {summary}")
        return 0
    spark = build_session(master=args.master)
    if args.command == "query":
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; see `list`")
        result = queries[args.name](spark, args.folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    else:
        encodings = dict(pair.split("=", 1) for pair in args.encoding)
        warehouse = Warehouse(spark, args.warehouse, args.namespace)
        refresh.refresh_warehouse(spark, args.extracts, warehouse, encodings).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
