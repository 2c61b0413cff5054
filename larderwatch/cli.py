"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.catalog import discover_queries
from larderwatch.functions.conversions import iso_date
from larderwatch.models import gdp_regression
from larderwatch.plans import (
    backfill,
    download,
    lifecycle,
    loads,
    outside_sync,
    publishing,
    reconciling,
    refresh,
    repair,
    staging,
)
from larderwatch.plans.merge import MergeRules
from larderwatch.reports import dashboard, facts, indicator_files, indicators
from larderwatch.schemas import ALERT_TABLES
from larderwatch.session import build_session
from larderwatch.sources.database import Database
from larderwatch.sources.landing import ParquetStreamSource
from larderwatch.sources.portal import PortalConfig
from larderwatch.sources.store import ConcurrentCommitError, TableNotFoundError, Store
from larderwatch.sources.tables import read_staging_tables, read_table, get_table_path
from larderwatch.streaming import live_totals, loading, monitors

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each streaming job name to (job factory, streaming input tables, static input tables).
_STREAMS = {
    "load-documents": (loading.load_documents, ["alert_documents"], []),
    "queue-downloads": (loading.queue_downloads, ["listing_pages"], ["notifications"]),
    "country-totals": (live_totals.country_totals, ["alert_documents"], []),
    "alerts-by-gdp": (
        live_totals.alerts_by_gdp,
        ["staged_notifications"],
        ["notifications", "country_gdp"],
    ),
    "risk-escalations": (monitors.risk_escalations, ["alert_documents"], []),
    "fetch-health": (monitors.fetch_health, ["alert_documents"], []),
    "fetch-delays": (monitors.fetch_delays, ["listing_pages", "alert_documents"], []),
}

_ARGUMENTS = {
    "store": dict(help="location of the store that the job works on"),
    "data": dict(help="a store, or a folder with NAME.parquet per table"),
    "old": dict(help="the store or data folder in use"),
    "new": dict(help="the store or data folder that is to take its place"),
    "landing": dict(help="folder in which the input lands"),
    "min_date": dict(type=iso_date, help="YYYY-MM-DD"),
    "max_date": dict(type=iso_date, help="YYYY-MM-DD"),
    "newest_year": dict(type=int),
    "year_count": dict(type=int, help="how many years to go back"),
    "listing_url": dict(help="address of a listing page, with {start_row} in it"),
    "document_url": dict(help="address of an alert's XML, with {reference} in it"),
    "gdp_folder": dict(help="folder of GDP files"),
    "tobacco_folder": dict(help="folder of youth tobacco files"),
    "table": dict(help="name of a table in the store"),
    "stream": dict(choices=list(_STREAMS)),
    "query": dict(
        choices=list(discover_queries()), metavar="query", help="one of: %(choices)s"
    ),
    "--action": dict(choices=lifecycle.CLEAR_ACTIONS, default="all"),
    "--tables": dict(nargs="+", choices=ALERT_TABLES, default=ALERT_TABLES),
    "--link": dict(
        action="store_true",
        help="read the files where they are instead of copying them",
    ),
    "--keep": dict(
        choices=("tail", "head"),
        default="tail",
        help="which side of an over-long text to keep",
    ),
    "--strict": dict(
        action="store_true", help="refuse conflicting versions and unreadable dates"
    ),
    "--batches": dict(nargs="+", type=int, help="only these batches of staging"),
    "--full": dict(action="store_true", help="build all facts anew"),
    "--today": dict(type=iso_date, help="YYYY-MM-DD; by default the current date"),
    "--new-only": dict(
        action="store_true", help="pass over references that are already published"
    ),
    "--whole-calendar": dict(
        action="store_true", help="also cover December and the last days of each month"
    ),
    "--start-row": dict(type=int, default=1, help="the list entry to start at"),
    "--connections": dict(type=int, default=8, help="requests under way at once"),
    "--lists": dict(
        nargs="+",
        default=PortalConfig.lists,
        help="the names that {list} in the listing address stands for",
    ),
    "--end-of-list": dict(
        default=PortalConfig.end_of_list,
        help="regular expression for what a page beyond the last says",
    ),
    "--multi-line": dict(
        action="store_true",
        help="fields may hold line breaks; files then can't be split",
    ),
    "--dimension": dict(choices=dashboard.DIMENSIONS, default="country"),
    "--years": dict(nargs=2, type=int, metavar=("AFTER", "THROUGH")),
    "--category": dict(default=dashboard.ALL),
    "--hazard": dict(default=dashboard.ALL),
    "--country": dict(help="the country of the yearly line"),
    "--loose-names": dict(
        action="store_true",
        help="match country names regardless of case and trailing spaces",
    ),
    "--static": dict(
        help="where the tables are that aren't streamed; by default the store"
    ),
    "--interval": dict(
        help="keep polling at this interval, such as '1 minute', instead of stopping when caught up"
    ),
    "--files-per-batch": dict(type=int),
    "--output": dict(
        help="where a query that writes tables, a model or an export keeps them"
    ),
    "--save": dict(
        help="write the result as Parquet into this new folder instead of showing it"
    ),
}

_PORTAL_ARGUMENTS = (
    "listing_url",
    "document_url",
    "--lists",
    "--end-of-list",
    "--connections",
)
_EXPECTED_ERRORS = (
    publishing.PublishRefused,
    download.IncompleteCrawlError,
    ConcurrentCommitError,
    TableNotFoundError,
    ValueError,
)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand. The handler's docstring is its help text, and any DataFrame it returns is displayed."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("create", "store")
def _create(spark: SparkSession, args: Namespace) -> None:
    """Create any missing staging and published tables."""
    lifecycle.create_tables(args.store)


@_command("import", "store", "data", "--tables", "--link")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import existing Parquet tables into a store."""
    lifecycle.import_tables(args.store, args.data, args.tables, args.link)


@_command("clear", "store", "--action")
def _clear(spark: SparkSession, args: Namespace) -> None:
    """Truncate or drop the staging and published tables."""
    lifecycle.clear_tables(args.store, args.action)
    if unused_dirs := args.store.unused_folders():
        print(
            "These folders of earlier runs are no longer used, and are yours to remove:",
            *unused_dirs,
            sep="\n",
        )


def _build_portal(args: Namespace) -> PortalConfig:
    return PortalConfig(
        args.listing_url,
        args.document_url,
        args.lists,
        args.end_of_list,
        connections=args.connections,
    )


@_command(
    "download", "landing", *_PORTAL_ARGUMENTS, "min_date", "max_date", "--start-row"
)
def _download(spark: SparkSession, args: Namespace) -> None:
    """Download listing pages and alert documents from a portal."""
    download.download(
        spark,
        _build_portal(args),
        args.landing,
        args.min_date,
        args.max_date,
        args.start_row,
    )


@_command("refresh", "store", "landing", *_PORTAL_ARGUMENTS, "--today", "--strict")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download, stage and publish the alerts listed on a portal since the latest published alert."""
    today = args.today or date.today()
    rules = MergeRules(strict=args.strict)
    outcomes = refresh.refresh(
        args.store, _build_portal(args), args.landing, today, rules
    ).fates()
    return outcomes.groupBy("outcome", "cause").count()


@_command("stage", "store", "landing", "--keep")
def _stage(spark: SparkSession, args: Namespace) -> None:
    """Stage all documents in the landing directory as one batch."""
    staging.stage_documents(
        args.store, read_table(spark, args.landing, "alert_documents"), args.keep
    )


@_command("publish", "store", "--batches", "--strict")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Merge staging into the published tables."""
    publishing.publish_staged(args.store, MergeRules(strict=args.strict), args.batches)


@_command("prune", "store")
def _prune(spark: SparkSession, args: Namespace) -> None:
    """Remove published batches from staging."""
    lifecycle.prune_staging(args.store)


@_command("load-latest", "store", "landing", "--today", "--strict", "--new-only")
def _load_latest(spark: SparkSession, args: Namespace) -> None:
    """Stage and publish the alerts listed since the latest published alert."""
    today = args.today or date.today()
    loads.load_latest(
        args.store, args.landing, today, MergeRules(strict=args.strict), args.new_only
    )


@_command(
    "load-between", "store", "landing", "min_date", "max_date", "--strict", "--new-only"
)
def _load_between(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage and publish the alerts listed between two dates."""
    rules = MergeRules(strict=args.strict)
    load_result = loads.load_between(
        args.store, args.landing, args.min_date, args.max_date, rules, args.new_only
    )
    return load_result.fates().groupBy("outcome").count()


@_command(
    "backfill", "store", "landing", "newest_year", "year_count", "--whole-calendar"
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a month-by-month backfill of past years into staging."""
    windows = backfill.backfill(
        args.store, args.landing, args.newest_year, args.year_count, args.whole_calendar
    )
    return windows.orderBy(F.desc("min_date"))


@_command("rebuild", "store", "landing")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging and published tables with the documents in a JSON Lines directory."""
    loads.rebuild(args.store, args.landing)


@_command("repair", "store")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Remove orphan rows, placeholder dates and duplicate child rows from the published tables."""
    repair.repair_store(args.store)


@_command("reconcile", "store", "old", "new")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare two stores alert by alert, and write the results and mismatched rows to a third."""
    return (
        reconciling.reconcile(args.old, args.new, args.store)
        .read(reconciling.RECONCILIATION_TABLE)
        .groupBy("verdict")
        .count()
    )


@_command("sync", "data", "--strict")
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Merge staging into the SQL database configured by LARDERWATCH_JDBC_URL, _USER and _PASSWORD."""
    database = Database.from_environment(spark)
    outside_sync.create_published(database)
    outside_sync.sync(
        database, read_staging_tables(spark, args.data), MergeRules(strict=args.strict)
    )


@_command("facts", "store", "--full")
def _update_facts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the fact table with the alerts published since the last refresh."""
    update_fn = facts.build_facts if args.full else facts.refresh_facts
    update_fn(args.store.snapshot())


def _build_selection(args: Namespace) -> dashboard.Selection:
    return dashboard.Selection(
        args.dimension, args.years, args.category, args.hazard, args.country
    )


@_command(
    "drilldown",
    "store",
    "--dimension",
    "--years",
    "--category",
    "--hazard",
    "--country",
    "--save",
)
def _drilldown(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every panel for one selection from the fact table, with ranks and box plot statistics."""
    return dashboard.drill_down(args.store, _build_selection(args))


@_command(
    "dashboard",
    "store",
    "data",
    "--dimension",
    "--years",
    "--category",
    "--hazard",
    "--country",
)
def _write_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the data of every dashboard panel for one selection."""
    dashboard.refresh_dashboard(args.data, args.store, _build_selection(args))


@_command("load-indicators", "store", "gdp_folder", "tobacco_folder", "--multi-line")
def _load_indicators(spark: SparkSession, args: Namespace) -> None:
    """Load GDP and youth tobacco indicators from CSV files."""
    indicator_files.load_indicator_files(
        args.store, args.gdp_folder, args.tobacco_folder, args.multi_line
    )


def _indicator_tables(
    spark: SparkSession, args: Namespace
) -> indicators.IndicatorTables:
    tables = indicators.read_indicator_tables(spark, args.data)
    return tables.with_loose_names() if args.loose_names else tables


@_command("indicators", "store", "data", "--years", "--loose-names")
def _write_indicator_marts(spark: SparkSession, args: Namespace) -> None:
    """Write the alert, GDP and youth smoking data marts and their chart data."""
    indicators.write_report(_indicator_tables(spark, args), args.store, args.years)


@_command("regression", "store", "data", "--loose-names")
def _run_regression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Regress GDP on alerts and youth smoking, then write and show the summary."""
    summary = gdp_regression.write_report(_indicator_tables(spark, args), args.store)
    summary.statistics.show(vertical=True, truncate=False)
    return summary.coefficients


@_command(
    "stream",
    "stream",
    "store",
    "landing",
    "--static",
    "--interval",
    "--files-per-batch",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job over landing files."""
    make_job, stream_names, static_names = _STREAMS[args.stream]
    streams = [
        ParquetStreamSource(
            get_table_path(args.landing, table), args.files_per_batch
        ).read(spark, table)
        for table in stream_names
    ]
    static_tables = [
        read_table(spark, args.static or args.store.location, table)
        for table in static_names
    ]
    make_job(*streams, *static_tables).start(
        args.store, args.interval
    ).awaitTermination()


@_command("query", "query", "data", "--output", "--save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    query = discover_queries()[args.query]
    if args.output is None:
        return query(spark, args.data)
    if "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.query} has nothing to keep but its result; use --save for that"
        )
    return query(spark, args.data, output=args.output)


@_command("show", "store", "table", "--save")
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or export a table from a store."""
    return args.store.snapshot().read(args.table)


@_command("history", "store")
def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a store's commits with their row counts, newest first."""
    return args.store.history().orderBy(F.desc("version"), "table_name")


@_command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables that appends have fragmented into many small directories."""
    args.store.compact()


@_command("unused", "store")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the data directories not referenced by a store's latest commit."""
    for path in args.store.unused_folders():
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="larderwatch",
        description="Load, report on and analyse food-safety alerts.",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    if "store" in args:
        args.store = Store(spark, args.store)
        start_version = args.store.snapshot().version
    result = args.run(spark, args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)
    if "store" in args and args.store.snapshot().version > start_version:
        row_counts = (
            args.store.history()
            .filter(F.col("version") > start_version)
            .dropna(subset="table_name")
        )
        if not row_counts.isEmpty():
            row_counts.drop("committed_at").orderBy("version", "table_name").show(
                args.rows, truncate=False
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show its result and any new commits, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("larderwatch").setLevel(logging.INFO)
    try:
        _run(build_session(), args)
    except _EXPECTED_ERRORS as error:
        print(f"larderwatch: {error}", file=sys.stderr)
        return 1
    return 0
