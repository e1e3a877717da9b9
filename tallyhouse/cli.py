"""CLI to list reports, run a report, or load staged files and write the daily reports."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans
from tallyhouse.plans.deliveries.daily_run import load_and_report
from tallyhouse.plans.prices.feed import shared_feed
from tallyhouse.session import build_session
from tallyhouse.warehouse.tables import Warehouse


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` queries in :mod:`tallyhouse.plans`, keyed by name."""
    reports = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_candidate = func.__module__ == module.__name__ and not name.startswith(
                ("_", "read_")
            )
            parameters = inspect.signature(func).parameters.values()
            required_params = [p.name for p in parameters if p.default is p.empty]
            if is_candidate and required_params == ["spark", "data_dir"]:
                reports[name] = func
    return reports


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        report_docs = sorted(
            (name, inspect.getdoc(report))
            for name, report in discover_reports().items()
        )
        print("\n".join(f"{name:30}{doc.splitlines()[0]}" for name, doc in report_docs))
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "report":
        result_df = discover_reports()[args.name](spark, args.data_dir)
    else:
        warehouse = Warehouse(
            spark, args.warehouse, args.namespace, cluster_size=args.cluster_size
        )
        feed = shared_feed(spark, args.data_dir)
        result_df = load_and_report(warehouse, args.companies, args.filings, feed)

    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data-dir", required=True, help="folder of the input tables")
    common.add_argument(
        "--out", help="new folder for the result as Parquet; otherwise it is shown"
    )
    common.add_argument("--master", help="Spark master, if not set by spark-submit")

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")
    report = commands.add_parser("report", parents=[common], help="run one report")
    report.add_argument("name", choices=sorted(discover_reports()), metavar="NAME")
    daily = commands.add_parser(
        "daily", parents=[common], help="load both stages and write reports"
    )
    daily.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    daily.add_argument("--namespace", default="main")
    daily.add_argument(
        "--companies", required=True, help="stage folder of company CSV files"
    )
    daily.add_argument(
        "--filings", required=True, help="stage folder of filing JSON files"
    )
    daily.add_argument("--cluster-size", help="label under which load times are logged")
    return parser
