"""Run one refresh from the command line, for example with spark-submit::

    spark-submit ontime/__main__.py --source s3://bucket/delivery/2024-02 \\
        --store s3://bucket/punctuality --top 10 --order desc --mark-rule gapless

with the ``ontime`` package shipped to the cluster (for example zipped and
passed with ``--py-files``), or ``python -m ontime ...`` where PySpark is installed.

``--source`` is a directory holding ``flights.csv``, ``airlines.csv`` and
``airports.csv``, or, with ``--format parquet``, a folder of
``<name>.parquet`` tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ontime.plans.refresh import MARK_RULES, refresh
from ontime.sources.csv import read_sources
from ontime.sources.tables import read_airlines, read_airports, read_flights


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ontime", description="Fold a flight delivery into a snapshot store.")
    parser.add_argument("--source", required=True, help="directory of the delivery")
    parser.add_argument("--store", required=True, help="snapshot store folder")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--top", type=int, default=10, help="rows per ranking (default 10)")
    parser.add_argument("--order", default="desc", help="asc or desc (default desc)")
    parser.add_argument("--mark-rule", choices=MARK_RULES, default="gapless")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--keep-late", action="store_true", help="keep rows dated on or before the mark")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("ontime-refresh").getOrCreate()
    if args.format == "csv":
        flights, airlines, airports = read_sources(spark, args.source)
    else:
        flights = read_flights(spark, args.source)
        airlines, airports = read_airlines(spark, args.source), read_airports(spark, args.source)
    result = refresh(
        spark,
        flights,
        airlines,
        airports,
        args.store,
        n=args.top,
        order=args.order,
        mark_rule=args.mark_rule,
        run_date=args.run_date,
        keep_late=args.keep_late,
    )
    if result.version is None:
        print("no flight with a valid date: nothing published")
    else:
        print(
            f"committed version {result.version}: {result.left_bound_date} to {result.right_bound_date}, "
            f"{result.clean_flights} clean and {result.flown_flights} flown flights"
        )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
