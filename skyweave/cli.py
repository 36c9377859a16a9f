"""Command-line interface for running the file-based jobs and querying a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from itertools import groupby
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyweave import registry
from skyweave.analytics.saved import create_permanent_function
from skyweave.model import DEFAULT_MISSING_TOKENS, STRICT_MISSING_TOKENS
from skyweave.plans.export import export_cleaned_files
from skyweave.plans.ingest import ingest_raw_files
from skyweave.plans.warehouse import build_warehouse, load_warehouse
from skyweave.session import build_session
from skyweave.sources.catalog import DEFAULT_DATABASE, TableConflictError, Warehouse
from skyweave.sources.csv import MalformedFileError
from skyweave.storage.files import resolve_current_path

log = logging.getLogger("skyweave")

# Python exits with 1 on an unhandled exception, which may be retryable. Exit codes 2 and 3 are not retryable.
SUCCESS, BAD_ARGUMENTS, BAD_DATA = 0, 2, 3
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        return _list_queries()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args)
    except MalformedFileError as error:
        log.error("%s", error)
        return BAD_DATA
    except (AnalysisException, TableConflictError) as error:
        log.error("%s", error)
        return BAD_ARGUMENTS


def _list_queries() -> int:
    lines = []
    for package, names in groupby(registry.QUERIES, registry.package_of):
        lines += [
            package,
            *(f"  {name:32}{registry.get_query_summary(name)}" for name in names),
        ]
    print("\n".join(lines))
    return SUCCESS


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> int:
    ingest_raw_files(spark, args.raw_dir, args.missing_tokens, args.multi_line).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return SUCCESS


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> int:
    export = export_cleaned_files(
        spark, args.raw_dir, args.csv_dir, args.missing_tokens, args.multi_line
    )
    export.files.drop("header").show(truncate=False)
    return BAD_DATA if any(export.missing_references.values()) else SUCCESS


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.database, args.warehouse_dir)
    return _report_load_result(load_warehouse(args.csv_dir, warehouse), warehouse)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.database, args.warehouse_dir)
    report = build_warehouse(
        args.raw_dir, args.csv_dir, warehouse, args.missing_tokens, args.multi_line
    )
    return _report_load_result(report, warehouse)


def _report_load_result(report: DataFrame, warehouse: Warehouse) -> int:
    report.show(truncate=False)
    if not report.filter("broken_rows > 0").isEmpty():
        return BAD_DATA
    create_permanent_function(warehouse.spark, warehouse.database)
    return SUCCESS


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    options = {
        name: getattr(args, name) for name in registry.get_query_options(args.query)
    }
    result = registry.QUERIES[args.query](
        spark, resolve_current_path(spark, args.data_dir), **options
    )
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show, truncate=False)
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    raw_parser, csv_parser, warehouse_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    raw_parser.add_argument(
        "raw_dir",
        help="folder with countries.dat, planes.dat, airports.dat, airlines.dat, routes.dat",
    )
    raw_parser.add_argument(
        "--strict-nulls",
        dest="missing_tokens",
        action="store_const",
        const=STRICT_MISSING_TOKENS,
        default=DEFAULT_MISSING_TOKENS,
        help=r"take only \N and the empty field for missing, and not words such as NA",
    )
    raw_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quotes; each file takes one task",
    )
    csv_parser.add_argument("csv_dir", help="folder of the cleaned CSV files")
    warehouse_parser.add_argument(
        "warehouse_dir",
        help="folder in which the versions of the six tables are stored",
    )
    warehouse_parser.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="catalog database (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="skyweave", description="Clean, check and analyse airline route networks."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for name, handler, parents, summary in (
        (
            "profile",
            _run_profile,
            [raw_parser],
            "read the raw files and profile every field",
        ),
        (
            "clean",
            _run_clean,
            [raw_parser, csv_parser],
            "clean the raw files into six tables and four review tables, as CSV",
        ),
        (
            "load",
            _run_load,
            [csv_parser, warehouse_parser],
            "load cleaned CSV files into typed tables and check them",
        ),
        (
            "build",
            _run_build,
            [raw_parser, csv_parser, warehouse_parser],
            "clean, check, and publish only if every check passes",
        ),
    ):
        commands.add_parser(
            name, parents=parents, help=summary, description=summary
        ).set_defaults(run=handler)
    commands.add_parser("list", help="list the queries")
    query_parser = commands.add_parser(
        "query", help="run a query on a data folder or a warehouse folder"
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="NAME", help="one of `skyweave list`"
    )
    for name, query_fn in registry.QUERIES.items():
        _add_query_arguments(
            query_subparsers.add_parser(name, description=inspect.getdoc(query_fn)),
            name,
        )
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query_name: str) -> None:
    parser.set_defaults(run=_run_query)
    parser.add_argument(
        "data_dir",
        help="folder of Parquet tables, or a warehouse folder for its current version",
    )
    for name, option in registry.get_query_options(query_name).items():
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            default=option.default,
            help="default: %(default)s",
            **_get_argparse_kwargs(option),
        )
    parser.add_argument(
        "--show",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        metavar="ROWS",
        help="rows to print",
    )
    parser.add_argument(
        "--save-to", metavar="NEW_DIR", help="write the whole result as Parquet instead"
    )


def _get_argparse_kwargs(option: inspect.Parameter) -> dict[str, Any]:
    kwargs_by_type = {
        Sequence[str]: {"nargs": "+"},
        int | None: {"type": _parse_limit},
        str | None: {"type": str},
    }
    return kwargs_by_type.get(option.annotation, {"type": option.annotation})


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else int(text)
