"""Command-line interface: `python -m reelstar <command>`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelstar.analytics.reports import standard_reports, table_counts
from reelstar.plans.audits import warnings_after_load
from reelstar.plans.end_to_end import run_end_to_end
from reelstar.plans.etl import EtlOptions, MalformedInputError, run_etl
from reelstar.plans.load import UnfinishedExportsError, load_warehouse
from reelstar.plans.maintenance import load_delivery
from reelstar.queries.catalogue import discover_queries
from reelstar.schema import UNKNOWN_RELEASE_YEAR
from reelstar.scratch import OUTPUT_SETTING, write_and_read
from reelstar.session import build_session
from reelstar.warehouse.base import Warehouse
from reelstar.warehouse.catalog import CatalogWarehouse
from reelstar.warehouse.jdbc import JdbcWarehouse
from reelstar.warehouse.parquet import ParquetWarehouse
from reelstar.warehouse.versions import Snapshot

MAX_DISPLAY_ROWS = 500


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelstar").setLevel(logging.INFO)
    try:
        results = args.job(
            build_session(args.local_cores, {"spark.log.level": args.log_level}), args
        )
    except (AnalysisException, MalformedInputError, UnfinishedExportsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    for title, df in results.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def open_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Open the warehouse at `target`: a `jdbc:` URL, `catalog:<database>` or a Parquet directory."""
    if target.startswith("jdbc:"):
        return JdbcWarehouse(spark, target)
    if target.startswith("catalog:"):
        return CatalogWarehouse(spark, target.removeprefix("catalog:"))
    return ParquetWarehouse(spark, target)


def _etl(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    return {
        "exports": run_etl(
            spark, args.ratings, args.titles, args.output, _etl_options(args)
        )
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    summary = load_warehouse(
        spark, args.exports, open_warehouse(spark, args.warehouse), args.rejected
    )
    return {
        "tables": summary,
        "warnings": warnings_after_load(summary, args.exports, args.rejected),
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    reports = standard_reports(open_warehouse(spark, args.warehouse).read())
    if args.output is None:
        return reports
    return {
        name: write_and_read(df, f"{args.output}/{name}")
        for name, df in reports.items()
    }


def _extend(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    warehouse = ParquetWarehouse(spark, args.warehouse)
    load_delivery(warehouse, args.ratings, args.titles)
    return {"tables": table_counts(warehouse.read())}


def _expired(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    for folder in Snapshot.open(spark, args.tables).expired_folders(args.keep):
        print(folder)
    return {}


def _run(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    warehouse = open_warehouse(spark, args.warehouse)
    return run_end_to_end(
        spark, args.ratings, args.titles, args.output, warehouse, _etl_options(args)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    if args.files is not None:
        spark.conf.set(OUTPUT_SETTING, args.files)
    result = discover_queries()[args.name](spark, args.data)
    if args.output is None:
        return {args.name: result}
    result.write.parquet(args.output)
    return {}


def _etl_options(args: argparse.Namespace) -> EtlOptions:
    return EtlOptions(
        not args.skip_malformed, args.cap, args.default_year, args.date_spelling
    )


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--ratings", nargs="+", required=True, help="rating block files, in order"
    )
    input_args.add_argument("--titles", required=True, help="the title file")

    etl_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    etl_args.add_argument("--output", required=True, help="folder for the exports")
    etl_args.add_argument(
        "--cap", type=int, help="take only this many rating records from the start"
    )
    etl_args.add_argument(
        "--skip-malformed",
        action="store_true",
        help="set malformed lines aside and go on",
    )
    etl_args.add_argument(
        "--default-year",
        type=int,
        default=UNKNOWN_RELEASE_YEAR,
        help="for unreadable years",
    )
    etl_args.add_argument(
        "--date-spelling",
        action="append",
        default=[],
        help="also accept, e.g. MM/dd/yyyy",
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="a folder, catalog:<database> or a jdbc: URL"
    )

    parser = argparse.ArgumentParser(
        prog="reelstar", description="A movie-ratings warehouse on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many threads"
    )
    parser.add_argument("--log-level", default="ERROR", help="for Spark's own log")
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser(
        "etl", parents=[etl_args], help="turn raw files into CSV exports"
    ).set_defaults(job=_etl)

    load = commands.add_parser(
        "load", parents=[warehouse_args], help="load CSV exports into a warehouse"
    )
    load.add_argument("--exports", required=True, help="folder with the four exports")
    load.add_argument(
        "--rejected", help="folder for rejected lines, if not beside the exports"
    )
    load.set_defaults(job=_load)

    report = commands.add_parser(
        "report", parents=[warehouse_args], help="show the five reports"
    )
    report.add_argument(
        "--output", help="also write them, whole, as Parquet tables in this folder"
    )
    report.set_defaults(job=_report)

    commands.add_parser(
        "run", parents=[etl_args, warehouse_args], help="etl, load and report"
    ).set_defaults(job=_run)

    extend = commands.add_parser(
        "extend", parents=[input_args], help="add raw files to a filled warehouse"
    )
    extend.add_argument("--warehouse", required=True, help="its folder")
    extend.set_defaults(job=_extend)

    expired = commands.add_parser(
        "expired", help="list the data folders that old versions alone still use"
    )
    expired.add_argument(
        "tables", help="the folder of a warehouse or of a stream's tables"
    )
    expired.add_argument(
        "--keep",
        type=int,
        default=1,
        help="so many of the latest versions stay readable",
    )
    expired.set_defaults(job=_expired)

    query = commands.add_parser("query", help="run a named query on a dataset folder")
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query.add_argument("--data", required=True, help="the dataset folder")
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--files",
        help="keep the files that the query delivers, such as models, in this folder",
    )
    query.set_defaults(job=_query)

    commands.add_parser("list", help="list the named queries")
    return parser
