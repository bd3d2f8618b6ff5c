"""Command-line interface for the reporting stages, streaming jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigia.catalog import get_named_queries, get_query_summary
from vigia.maintenance.archive import TransactionArchive
from vigia.plans import extract, load
from vigia.plans.enrichment import read_dimensions
from vigia.plans.manifest import Outcome, failures
from vigia.plans.reporting import StageError, run_reporting
from vigia.plans.transform import run_transform
from vigia.schemas import SPANISH_COLUMN_NAMES
from vigia.session import build_session
from vigia.sources.csv_datasets import MissingInputError, write_dataset
from vigia.sources.database import Database, UnreachableDatabaseError
from vigia.sources.scratch import scratch_scope
from vigia.sources.tables import read_table, stream_table
from vigia.streaming import escalation, feeds, indicators
from vigia.streaming.job import await_queries

log = logging.getLogger(__name__)

SUCCESS, FAILURE, SOME_TABLES_FAILED = 0, 1, 3

Command = Callable[[SparkSession, argparse.Namespace], int]

_STREAMING_JOBS = (
    "alerts accounts deduplicate files months channels unnotified watchlist".split()
)

_OPTIONS = {
    "--conf": {
        "nargs": 2,
        "metavar": ("KEY", "VALUE"),
        "action": "append",
        "default": [],
        "help": "a Spark setting, which overrides a recommended one",
    },
    "--source": {"required": True, "help": "JDBC URL of the bank's database"},
    "--target": {"required": True, "help": "JDBC URL of the database to publish to"},
    "--schema": {"help": "database schema, such as public"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "connections per table (default 8)",
    },
    "--workers": {
        "type": int,
        "default": extract.TABLES_AT_ONCE,
        "help": "tables staged at once",
    },
    "--tables": {"nargs": "+", "help": "tables to stage instead of the usual ones"},
    "--rate-file": {"required": True, "help": "the central bank's rate download"},
    "--staging": {"required": True, "help": "folder of the staged tables"},
    "--results": {"required": True, "help": "folder of the result datasets"},
    "--time-of-day": {
        "action": "store_true",
        "help": "stage whole timestamps, not just dates",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that a stopped run completed",
    },
    "--spanish-spelling": {
        "action": "store_true",
        "help": "publish anio and anio_mes with an ñ",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the day on which ages are taken"},
    "--data": {
        "required": True,
        "help": "folder of the source tables as <name>.parquet",
    },
    "--store": {"help": "folder in which the job keeps its tables between runs"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "take rows posted before this moment",
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder per arriving table",
    },
    "--every": {
        "help": "keep running, with a batch every such interval, like '1 minute'"
    },
    "--output": {
        "help": "write here, as CSV if it ends in .csv and otherwise as Parquet"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30} {get_query_summary(query)}"
                for name, query in get_named_queries().items()
            )
        )
        return SUCCESS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vigia").setLevel(logging.INFO)
    spark = build_session(dict(options.conf))
    try:
        with scratch_scope(spark):
            return options.run(spark, options)
    except (
        AnalysisException,
        MissingInputError,
        UnreachableDatabaseError,
        StageError,
    ) as error:
        log.critical("%s", error)
        return FAILURE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vigia", epilog="Database credentials come from DB_USER and DB_PASSWORD."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, usage_error=subparser.error)
        for flag in (*flags, "--conf"):
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    db_flags = ("--schema", "--connections")
    staging_flags = ("--source", *db_flags, "--staging", "--tables")
    extract_flags = (
        *staging_flags,
        "--rate-file",
        "--time-of-day",
        "--resume",
        "--workers",
    )
    add_command("extract", _run_extract, *extract_flags)
    add_command("snapshot", _run_snapshot, *staging_flags)
    add_command(
        "transform",
        _run_transform,
        "--staging",
        "--results",
        "--as-of",
        "--spanish-spelling",
    )
    add_command(
        "load", _run_load, "--results", "--target", *db_flags, "--spanish-spelling"
    )
    add_command(
        "run",
        _run,
        *extract_flags,
        "--results",
        "--as-of",
        "--target",
        "--spanish-spelling",
    )
    query_parser = add_command(
        "query", _run_query, "--data", "--output", "--store", "--as-of"
    )
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    archive_parser = add_command("archive", _run_archive, "--data", "--cutoff")
    stream_parser = add_command(
        "stream", _run_stream, "--landing", "--every", "--as-of"
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--data", help="the source tables, for the alerts and accounts jobs"
    )
    for subparser in (archive_parser, stream_parser):
        subparser.add_argument("--store", required=True, **_OPTIONS["--store"])
    return parser


def _create_database(
    spark: SparkSession, url: str, options: argparse.Namespace
) -> Database:
    env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(spark, url, options.schema, credentials, options.connections)


def _get_exit_code(outcomes: Sequence[Outcome]) -> int:
    return SOME_TABLES_FAILED if failures(outcomes) else SUCCESS


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage the bank's tables and the exchange rate file as CSV."""
    outcomes = extract.run_extract(
        _create_database(spark, options.source, options),
        options.rate_file,
        options.staging,
        options.tables or extract.BANK_TABLES,
        time_of_day=options.time_of_day,
        resume=options.resume,
        workers=options.workers,
    )
    return _get_exit_code(outcomes)


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage a consistent point-in-time snapshot of tables from a live database."""
    source = _create_database(spark, options.source, options)
    tables = options.tables or extract.CORE_TABLES
    return _get_exit_code(extract.run_snapshot(source, options.staging, tables))


def _run_transform(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the alert table and its four summaries from the staged tables."""
    directories = options.staging, options.results
    run_transform(
        spark, *directories, options.as_of, spanish_spelling=options.spanish_spelling
    )
    return SUCCESS


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the result datasets as database tables."""
    target = _create_database(spark, options.target, options)
    column_mapping = SPANISH_COLUMN_NAMES if options.spanish_spelling else None
    return _get_exit_code(load.run_load(options.results, target, rename=column_mapping))


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the full extract, transform and load pipeline."""
    report = run_reporting(
        _create_database(spark, options.source, options),
        options.rate_file,
        options.staging,
        options.results,
        _create_database(spark, options.target, options),
        as_of=options.as_of,
        tables=options.tables or extract.BANK_TABLES,
        time_of_day=options.time_of_day,
        resume=options.resume,
        workers=options.workers,
        rename=SPANISH_COLUMN_NAMES if options.spanish_spelling else None,
    )
    return _get_exit_code(report.extract)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query, and write its result or show its first rows."""
    query = get_named_queries()[options.name]
    query_kwargs = {
        name: value for name in ("store", "as_of") if (value := getattr(options, name))
    }
    accepted_params = inspect.signature(query).parameters.keys()
    if "secret" in accepted_params:
        query_kwargs["secret"] = os.environ.get("TOKEN_SECRET") or options.usage_error(
            "set TOKEN_SECRET"
        )
    for name in query_kwargs.keys() - accepted_params:
        options.usage_error(f"{options.name} takes no --{name.replace('_', '-')}")
    result_df = query(spark, options.data, **query_kwargs)
    if options.output is None:
        result_df.show()
    elif options.output.endswith(".csv"):
        write_dataset(result_df, options.output)
    else:
        result_df.write.parquet(options.output)
    return SUCCESS


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> int:
    """Add newly posted transactions to the monthly archive."""
    transactions = read_table(spark, options.data, "transacciones")
    run_id = TransactionArchive(spark, options.store).extend(
        transactions, options.cutoff
    )
    log.info("archive: run %d is complete", run_id)
    return SUCCESS


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job on the files in a landing directory."""
    await_queries(_start_stream(spark, options))
    return SUCCESS


def _start_stream(
    spark: SparkSession, options: argparse.Namespace
) -> list[StreamingQuery]:
    def read_stream(table: str = "transacciones") -> DataFrame:
        return stream_table(spark, f"{options.landing}/{table}", table)

    if options.job in ("alerts", "accounts") and not options.data:
        options.usage_error(f"the {options.job} job needs --data")
    job_args = (spark, options.store, options.every)
    match options.job:
        case "alerts":
            dimensions = read_dimensions(spark, options.data)
            as_of = options.as_of or date.today()
            return feeds.AlertFeed(*job_args).start(read_stream(), dimensions, as_of)
        case "accounts":
            initial_accounts = read_table(spark, options.data, "cuentas")
            return feeds.AccountUpdater(*job_args).start(
                read_stream("cuentas_cambios"), initial_accounts
            )
        case "deduplicate":
            return feeds.TransactionDeduplicator(*job_args).start(read_stream())
        case "files":
            return feeds.StagedFileLoader(*job_args).start(
                f"{options.landing}/transacciones_csv"
            )
        case "months":
            return indicators.MonthlyIndicators(*job_args).start(read_stream())
        case "channels":
            return indicators.ChannelMonitor(*job_args).start(read_stream())
        case "unnotified":
            return escalation.UnnotifiedAlertEscalator(*job_args).start(
                read_stream(), read_stream("notificaciones")
            )
        case _:
            return escalation.RepeatFraudWatchlist(*job_args).start(read_stream())
