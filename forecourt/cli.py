"""Command-line interface: run the snapshot job, watch an upload directory, repair snapshot history, or run queries."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import forecourt.queries
from forecourt.config import JobConfig
from forecourt.plans import maintenance, snapshot_job
from forecourt.plans.adhoc import register_existing_tables, run_statement
from forecourt.session import build_session
from forecourt.sinks.results import export_result
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.csv_files import LANDING_SCHEMA
from forecourt.sources.tables import read_table
from forecourt.streaming.snapshot_refresh import refresh_on_arrival

Query = Callable[..., DataFrame]

_OPTION_TYPES = {float: float, int | None: int}


def discover_queries() -> dict[str, Query]:
    """Return the public functions in :mod:`forecourt.queries` that require only ``(spark, data_dir)``, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        forecourt.queries.__path__, prefix="forecourt.queries."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            required_params = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in a Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    arguments.command(build_session(arguments.master), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to a handler that takes ``(spark, arguments)``."""
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **options,
        )
        subparser.set_defaults(command=handler)
        return subparser

    key_value_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    deployment_parser = _build_deployment_parser()
    uploads_parser = argparse.ArgumentParser(add_help=False)
    uploads_parser.add_argument(
        "--uploads", required=True, help="the folder into which feeds upload CSV files"
    )
    uploads_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the snapshot's date; by default today",
    )
    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the Parquet tables"
    )

    run_parser = add_command("run", _run, deployment_parser, uploads_parser)
    run_parser.add_argument(
        "--discover-schema",
        action="store_true",
        help="find columns and types from the files",
    )
    run_parser.add_argument(
        "--payload",
        help="the upload notification, as JSON; one for a file other than CSV is skipped",
    )

    in_place_parser = add_command(
        "run-in-place", _run_in_place, deployment_parser, uploads_parser
    )
    in_place_parser.add_argument(
        "--schema",
        help="all the files' columns, like 'make string, ...'; by default inferred",
    )
    in_place_parser.add_argument(
        "--csv-option",
        **key_value_kwargs,
        help="an option of Spark's CSV source, such as sep",
    )

    watch_parser = add_command("watch", _watch, deployment_parser, uploads_parser)
    watch_parser.add_argument(
        "--job-folder",
        required=True,
        help="where the stream keeps its checkpoint and totals",
    )
    watch_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep looking for files; by default look once",
    )

    add_command("notified", _notified, deployment_parser, tables_parser)
    add_command("backfill", _backfill, deployment_parser, tables_parser)
    add_command("repair", _repair, deployment_parser)

    sql_parser = add_command("sql", _sql, deployment_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--name", default="latest", help="the folder that keeps the result"
    )
    sql_parser.add_argument(
        "--parameter", **key_value_kwargs, help="fills the marker :NAME"
    )

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name:<28}{function.__doc__}" for name, function in sorted(queries.items())
    )
    query_parser = add_command(
        "query",
        _query,
        tables_parser,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument(
        "--set", **key_value_kwargs, help="an argument of the query, such as run_date"
    )
    query_parser.add_argument(
        "--results-path",
        help="keep the whole result here as CSV, instead of showing its first rows",
    )
    return parser


def _build_deployment_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("deployment")
    group.add_argument(
        "--root",
        help="keep everything without a path of its own in subfolders of this one",
    )
    for setting in fields(JobConfig):
        group.add_argument(
            "--" + setting.name.replace("_", "-"),
            type=_OPTION_TYPES.get(setting.type, str),
        )
    return parser


def _build_config(arguments: argparse.Namespace) -> JobConfig:
    overrides = {
        f.name: value
        for f in fields(JobConfig)
        if (value := getattr(arguments, f.name)) is not None
    }
    return (
        JobConfig.under(arguments.root, **overrides)
        if arguments.root
        else JobConfig(**{"summary_path": "", **overrides})
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh the landing table, write the daily snapshot and alert on significant price changes."""
    schema = None if arguments.discover_schema else LANDING_SCHEMA
    run_date = arguments.run_date or date.today()
    config = _build_config(arguments)
    response = snapshot_job.handle_notification(
        spark, arguments.payload, arguments.uploads, config, run_date, schema
    )
    if response.run:
        response.run.alerts().show(truncate=False)
        if config.results_path:
            export_result(
                response.run.alerts(), config.results_path, f"alerts_{run_date:%Y%m%d}"
            )
    print(
        json.dumps(
            {"status": response.status, "bucket": response.bucket, "key": response.key}
        )
    )


def _run_in_place(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Like run, but read files in any CSV dialect without writing a typed copy. All must share the same header."""
    schema = StructType.fromDDL(arguments.schema) if arguments.schema else None
    run_date = arguments.run_date or date.today()
    options = dict(arguments.csv_option)
    run = snapshot_job.run_in_place(
        spark, arguments.uploads, _build_config(arguments), run_date, schema, **options
    )
    run.alerts().show(truncate=False)


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally refresh the snapshot from files that arrived since the last poll."""
    config = _build_config(arguments)
    while True:
        refresh_on_arrival(
            spark,
            arguments.uploads,
            config,
            arguments.job_folder,
            lambda: arguments.run_date or date.today(),
        )
        if arguments.every is None:
            return
        time.sleep(arguments.every)


def _notified(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Process a backlog of upload notifications and write the resulting snapshots and alerts."""
    upload_events, listings = (
        read_table(spark, arguments.data_dir, name)
        for name in ("upload_events", "listings")
    )
    snapshot_job.process_notification_backlog(
        upload_events, listings, _build_config(arguments)
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill snapshots for dates that had uploads but no run."""
    summary = SummaryTable(spark, _build_config(arguments))
    for day in maintenance.backfill(
        summary, read_table(spark, arguments.data_dir, "listings")
    ):
        print(f"added {day}")


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Deduplicate the summary table to one row per group and date, and export a repair report."""
    config = _build_config(arguments)
    results_path = config.require("results_path")
    report_name = f"repair_{datetime.now():%Y%m%d_%H%M%S}"
    print(
        export_result(
            maintenance.repair_duplicates(SummaryTable(spark, config)),
            results_path,
            report_name,
        )
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the landing and summary tables, and save the result."""
    config = _build_config(arguments)
    register_existing_tables(spark, config)
    run_statement(
        spark, config, arguments.statement, arguments.name, dict(arguments.parameter)
    ).show(truncate=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = discover_queries()[arguments.name]
    result = query(
        spark,
        arguments.data_dir,
        **{
            name: _parse_query_param(query, name, raw_value)
            for name, raw_value in arguments.set
        },
    )
    if arguments.results_path:
        print(export_result(result, arguments.results_path, arguments.name))
    else:
        result.show(truncate=False)


def _parse_query_param(query: Query, name: str, raw_value: str) -> object:
    parameter = inspect.signature(query).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise ValueError(f"{query.__name__} has no optional argument {name!r}")
    return (
        date.fromisoformat(raw_value)
        if parameter.annotation is date
        else parameter.annotation(raw_value)
    )
