"""Load listening-history exports and run reports on them."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.jobs import discover_jobs
from spinledger.loading import journal
from spinledger.loading.update import read_initial_tables_from_csv, update
from spinledger.session import build_session
from spinledger.sources import inbox
from spinledger.sources.csv_tables import csv_options
from spinledger.sources.tables import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    result = options.action(spark, options)
    if options.parquet:
        result.write.parquet(options.parquet)
    elif options.csv:
        result.write.options(**csv_options(result.columns)).csv(options.csv)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", metavar="NEW_DIR", help="write the result as Parquet"
        )
        output_group.add_argument(
            "--csv", metavar="NEW_DIR", help="write the result as CSV"
        )
        return subparser

    update_parser = add_command(
        "update",
        _update_warehouse,
        "load delivered files and rebuild the master tables",
    )
    source_group = update_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--inbox", help="folder of <listener_id>/<delivery_id>/ exports"
    )
    source_group.add_argument("--export", help="folder of a single unpacked export")
    update_parser.add_argument(
        "--listener", type=int, default=1, help="whose single export it is"
    )
    update_parser.add_argument(
        "--delivery", type=int, help="the single export's number, higher if newer"
    )
    update_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    update_parser.add_argument(
        "--offset-minutes", type=int, default=DEFAULT_OFFSET_MINUTES
    )
    update_parser.add_argument(
        "--settings", help="Parquet table of listener_id and utc_timezone"
    )
    update_parser.add_argument(
        "--uri-prefix", help="text before track_uri; by default, as in the files"
    )
    update_parser.add_argument(
        "--start-from", help="folder of the listener's earlier raw tables as CSV"
    )
    update_parser.add_argument(
        "--history-from", help="folder of their earlier table_history_*.json files"
    )

    run_parser = add_command("run", _run_job, "run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    run_parser.add_argument(
        "--warehouse", help="where a job that stores its result keeps it"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a job's parameter, NAME=VALUE",
    )

    show_parser = add_command("show", _show_table, "read a stored Parquet table")
    show_parser.add_argument(
        "table", help="its path in the warehouse, such as master/skip_rate"
    )
    show_parser.add_argument("--warehouse", required=True)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _update_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.inbox:
        files = inbox.read_inbox(spark, options.inbox)
    elif options.delivery is None:
        raise SystemExit("--export needs --delivery: exports reuse their file names.")
    else:
        files = inbox.read_export(
            spark, options.export, options.listener, options.delivery
        )
    warehouse = Warehouse(spark, options.warehouse)
    initial_tables = None
    if options.start_from:
        initial_tables = read_initial_tables_from_csv(
            spark, options.start_from, options.listener
        )
    if options.history_from:
        history_files = journal.read_history_files(
            spark, options.history_from, options.listener
        )
        journal.adopt_history(history_files, warehouse)
    settings = spark.read.parquet(options.settings) if options.settings else None
    return update(
        files,
        warehouse,
        options.offset_minutes,
        options.uri_prefix,
        initial_tables,
        settings,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_params = dict(options.set)
    if options.warehouse:
        job_params["warehouse_dir"] = options.warehouse
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(job_params.keys() - accepted):
        raise SystemExit(
            f"{options.job} takes {accepted or 'no parameters'}, not {unknown}."
        )
    return job(spark, options.data, **job_params)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, options.warehouse).table(options.table).read()
