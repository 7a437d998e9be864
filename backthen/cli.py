"""Point-in-time queries over attribute histories. Any failure ends with a non-zero status."""

import argparse
import getpass
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from backthen.history import get_attribute_name
from backthen.jobs.extraction import extract
from backthen.jobs.snapshots import add_attribute, backfill, run_snapshot
from backthen.operators.calendar import Calendar
from backthen.plans.saved_query import run_query, save_query
from backthen.plans.settings import Settings
from backthen.register.directory import JOBS
from backthen.session import build_session
from backthen.sources.jdbc import Database
from backthen.sources.tables import MissingTableError, ParquetFolder, scan_tables
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import clear_scratch
from backthen.stores.snapshot_store import SnapshotStore

# PostgreSQL's own clients read the password from this environment variable too.
PASSWORD_ENV_VAR = "PGPASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("backthen").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(spark, args)
    except (ValueError, OSError, MissingTableError) as error:
        sys.exit(f"error: {error}")
    finally:
        clear_scratch(spark)


def _run_snapshot_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every entity's values on a date as Parquet, replacing earlier output."""
    settings = _load_settings(spark, args)
    run_snapshot(
        spark,
        settings,
        args.date,
        args.output,
        mirror=args.mirror,
        keep_id=args.keep_id,
    )


def _scan_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which configured tables exist, their role columns and their date ranges."""
    settings = _load_settings(spark, args)
    report_df = scan_tables(spark, settings.source, settings.tables, settings.roles)
    report_df.orderBy("list_pos").show(len(settings.tables), truncate=False)


def _save_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the snapshot query as Spark SQL, parameterized by date."""
    save_query(
        spark,
        _load_settings(spark, args),
        args.query,
        mirror=args.mirror,
        keep_id=args.keep_id,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a saved query for a date and write its rows as Parquet."""
    if args.settings:
        settings = _with_password(Settings.read(spark, args.settings))
        for table in replace(settings, on_missing="skip").find(spark):
            settings.source.attach(table)
    write_parquet(run_query(spark, args.query, args.date), args.output)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill snapshots for the calendar days missing from the store."""
    calendar = Calendar.read(spark.read.parquet(args.calendar))
    histories = _load_settings(spark, args).histories(
        spark, until=max(calendar.days, default=None)
    )
    backfill(
        histories, calendar, SnapshotStore(spark, args.store), max_days=args.max_days
    )


def _add_attribute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add any configured attributes missing from the store to all of its snapshots."""
    settings = _load_settings(spark, args)
    store = SnapshotStore(spark, args.store)
    for table in settings.find(spark):
        if get_attribute_name(table.bind(table.rows)) not in store.read().columns:
            days = store.finished_days()
            dropped_counts_df = add_attribute(
                store, settings.source.history(table, until=days[-1])
            )
            dropped_counts_df.orderBy("as_of").show(len(days))


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally extract database rows into the store, up to a cutoff date."""
    extract(
        spark, _load_settings(spark, args), date.fromisoformat(args.cutoff), args.store
    )


def _run_register_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the student register's jobs and write its result as Parquet."""
    job = JOBS[args.job]
    options = {"store": args.store} if args.store else {}
    if args.store and "store" not in inspect.signature(job).parameters:
        raise ValueError(f"the job {args.job} stores nothing")
    write_parquet(job(spark, args.folder, **options), args.output)


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    settings = replace(Settings.read(spark, args.settings), on_missing=args.on_missing)
    if args.folder:
        return replace(settings, source=ParquetFolder(args.folder))
    return _with_password(settings)


def _with_password(settings: Settings) -> Settings:
    if not isinstance(settings.source, Database):
        return settings
    password = os.environ.get(PASSWORD_ENV_VAR)
    if password is None and sys.stdin.isatty():
        password = getpass.getpass("Database password: ")
    return replace(settings, source=replace(settings.source, password=password))


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "settings", help="file with the table list and the role positions"
    )
    source_parser.add_argument(
        "--folder", help="read Parquet tables from here, whatever the settings say"
    )
    source_parser.add_argument(
        "--on-missing", choices=["error", "skip"], default="error"
    )

    snapshot_parser = argparse.ArgumentParser(add_help=False)
    snapshot_parser.add_argument(
        "--mirror", action="store_true", help="match versions by distance"
    )
    snapshot_parser.add_argument(
        "--no-id", dest="keep_id", action="store_false", help="attributes only"
    )

    parser = argparse.ArgumentParser(prog="backthen", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        parents: list[argparse.ArgumentParser],
        *positional_args: str,
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command(
        "snapshot",
        _run_snapshot_command,
        [source_parser, snapshot_parser],
        "date",
        "output",
    )
    add_command("scan", _scan_tables, [source_parser])
    add_command("save-query", _save_query, [source_parser, snapshot_parser], "query")
    run_query_parser = add_command(
        "run-query", _run_query, [], "query", "date", "output"
    )
    run_query_parser.add_argument(
        "--settings", help="needed if the query's tables are in a database"
    )
    backfill_parser = add_command(
        "backfill", _run_backfill, [source_parser], "calendar", "store"
    )
    backfill_parser.add_argument(
        "--max-days", type=int, help="stop after writing this many days"
    )
    add_command("add-attribute", _add_attribute, [source_parser], "store")
    add_command("extract", _run_extract, [source_parser], "cutoff", "store")
    register_parser = add_command("register", _run_register_job, [])
    register_parser.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="one of: %(choices)s"
    )
    register_parser.add_argument("folder")
    register_parser.add_argument("output")
    register_parser.add_argument(
        "--store", help="keep what the job stores here, and resume from it"
    )
    return parser
