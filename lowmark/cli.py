"""Run the supply replenishment service and its reports."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lowmark import schemas
from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.operators.status import lookup_refill_flag
from lowmark.plans import ingest, maintenance, runs, service_tables
from lowmark.queries.index import discover_queries
from lowmark.sources.dispatch_csv import export_report_csv
from lowmark.sources.inbox import Inbox
from lowmark.sources.store import ConcurrentCommit, Store
from lowmark.sources.tables import Tables
from lowmark.streaming.service import ServiceOptions, stream_dispatch_service
from lowmark.streaming.workbooks import few_listing_tasks

_MAX_DISPLAY_ROWS = 50

_ARGUMENTS = {
    "--store": {
        "required": True,
        "help": "folder that holds the histories and the alert state",
    },
    "--levels": {"required": True, "help": "folder of level report workbooks"},
    "--deliveries": {"required": True, "help": "folder of delivery list workbooks"},
    "--exports": {"required": True, "help": "folder for the daily CSV lists"},
    "--tables": {"required": True, "help": "folder of exported Parquet tables"},
    "--settings": {
        "required": True,
        "help": "folder in which threshold settings arrive",
    },
    "--requests": {
        "required": True,
        "help": "folder in which service desk requests arrive",
    },
    "--threshold": {
        "type": int,
        "help": "a level below this is low (default: as before, or 30)",
    },
    "--date": {
        "type": date.fromisoformat,
        "dest": "run_date",
        "help": "run date, as 2024-03-29",
    },
    "--catalog": {
        "help": "Parquet table of tracked supplies (default: the built-in 15)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail at a refused file instead of listing it",
    },
    "--single-file": {
        "action": "store_true",
        "help": "export one plain file instead of a folder",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up)"
    },
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--refused": {"help": "write the full list of refused files here as Parquet"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "time of the first run (default: now)",
    },
    "--days": {
        "type": int,
        "default": 60,
        "help": "days of snapshots to keep (default: 60)",
    },
    "--keep": {
        "type": int,
        "default": 30,
        "help": "versions to keep readable (default: 30)",
    },
    "--yes": {
        "action": "store_true",
        "required": True,
        "help": "confirm emptying all tables",
    },
    "serial_number": {"help": "the device"},
    "goods_type": {"help": "the supply's label in the catalog"},
    "statement": {
        "help": "Spark SQL over the store's tables, records and need_deliver_report"
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the queries command",
    },
}
_INPUT_OPTIONS = ("--store", "--levels", "--deliveries")
_SERVICE_OPTIONS = (*_INPUT_OPTIONS, "--exports", "--catalog", "--single-file")
_RUN_OPTIONS = (*_SERVICE_OPTIONS, "--threshold", "--date", "--strict", "--refused")


def first_run(spark: SparkSession, args: Namespace) -> None:
    """Initialize the service and list low supplies of devices with no delivery history."""
    _execute_run(runs.first_run, spark, args)


def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Load new workbooks and list the supplies to send today."""
    _execute_run(runs.daily_run, spark, args)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming dispatch service on incoming workbooks, settings and requests."""
    settings = spark.readStream.schema(schemas.to_ddl(schemas.SETTING_SCHEMA)).parquet(
        args.settings
    )
    requests = spark.readStream.schema(schemas.to_ddl(schemas.REQUEST_SCHEMA)).parquet(
        args.requests
    )
    store = Store(spark, args.store)
    inbox = Inbox(args.levels, args.deliveries)
    options = ServiceOptions(_load_catalog(spark, args), args.single_file, args.start)
    with few_listing_tasks(spark):
        stream_dispatch_service(
            inbox, settings, requests, store, args.exports, options, args.every
        ).awaitTermination()


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate each pending file without loading it."""
    version = Store(spark, args.store).current()
    pending_files = ingest.waiting_files(version, Inbox(args.levels, args.deliveries))
    return ingest.validate_inbox(
        pending_files, service_tables.read_all_snapshots(version)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Re-export the pending supplies from the saved state."""
    version = Store(spark, args.store).current()
    run_date = _resolve_run_date(args)
    report = service_tables.register_views(version, run_date)[
        service_tables.REPORT_VIEW
    ]
    print(export_report_csv(report, args.exports, run_date, args.single_file))


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show whether a supply is flagged as low."""
    status = Store(spark, args.store).read(service_tables.DELIVER_STATUS)
    return lookup_refill_flag(status, _build_supply_df(spark, args))


def rearm(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset a supply's alert state so the next run lists it again if it is low."""
    supply = _build_supply_df(spark, args)
    updated_status = maintenance.reset_supply_status(Store(spark, args.store), supply)
    return updated_status.join(supply, schemas.SUPPLY_KEY, "left_semi")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the store with SQL."""
    service_tables.register_views(
        Store(spark, args.store).current(), _resolve_run_date(args)
    )
    return spark.sql(args.statement)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the store to empty tables."""
    maintenance.reset_tables(
        Store(spark, args.store), _resolve_run_date(args), confirm=args.yes
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import exported history and state tables into the store."""
    store = Store(spark, args.store)
    maintenance.adopt_tables(
        store, Tables(spark, args.tables), threshold=_resolve_threshold(store, args)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the history tables into fewer files, clustering levels by report date."""
    maintenance.compact(Store(spark, args.store))


def dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move duplicate snapshots out of the level history."""
    return maintenance.dedupe_level_history(Store(spark, args.store))


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive old snapshots that no run needs from the level history."""
    store = Store(spark, args.store)
    catalog = _load_catalog(spark, args)
    outcomes = maintenance.archive_level_history(
        store, _resolve_run_date(args), args.days, catalog
    )
    return outcomes.groupBy("outcome").count()


def stale(spark: SparkSession, args: Namespace) -> None:
    """List store folders that recent versions no longer reference. Nothing is deleted."""
    for folder in Store(spark, args.store).stale_folders(args.keep):
        print(folder)


def dump(spark: SparkSession, args: Namespace) -> None:
    """Export the store as a folder of tables for the query command."""
    version = Store(spark, args.store).current()
    maintenance.export_tables(
        version, Tables(spark, args.tables), _load_catalog(spark, args)
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job or report on a folder of exported tables."""
    query_fn = discover_queries()[args.name]
    options = {"threshold": args.threshold, "run_date": args.run_date}
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise ValueError(f"{args.name} has no {' and no '.join(sorted(unsupported))}")
    return query_fn(spark, args.tables, **kwargs)


_COMMANDS = {
    first_run: _RUN_OPTIONS,
    daily_run: _RUN_OPTIONS,
    serve: (*_SERVICE_OPTIONS, "--settings", "--requests", "--start", "--every"),
    validate: (*_INPUT_OPTIONS, "--output"),
    export: ("--store", "--exports", "--date", "--single-file"),
    lookup: ("--store", "serial_number", "goods_type"),
    rearm: ("--store", "serial_number", "goods_type"),
    sql: ("--store", "statement", "--date", "--output"),
    reset: ("--store", "--yes"),
    adopt: ("--store", "--tables", "--threshold"),
    compact: ("--store",),
    dedupe: ("--store", "--output"),
    archive: ("--store", "--date", "--days", "--catalog"),
    stale: ("--store", "--keep"),
    dump: ("--store", "--tables", "--catalog"),
    query: ("name", "--tables", "--threshold", "--date", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. Cluster configuration comes from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lowmark").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("lowmark").getOrCreate()
    try:
        result = args.command(spark, args)
    except (ValueError, FileNotFoundError, ConcurrentCommit) as error:
        parser.exit(1, f"lowmark: {error}\n")
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lowmark", description=__doc__)
    parser.set_defaults(command=None, output=None, run_date=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List what the query command can run.")
    return parser


def _execute_run(
    run_fn: Callable[..., runs.RunResult], spark: SparkSession, args: Namespace
) -> None:
    store = Store(spark, args.store)
    inbox = Inbox(args.levels, args.deliveries)
    options = runs.RunOptions(_load_catalog(spark, args), args.strict, args.single_file)
    result = run_fn(
        store,
        inbox,
        args.exports,
        _resolve_threshold(store, args),
        _resolve_run_date(args),
        options,
    )
    if args.refused:
        result.refused_files.write.parquet(args.refused)
    elif not result.refused_files.isEmpty():
        result.refused_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    print(
        f"{result.kind.value} run: {result.report.count()} to send, in {result.export_path}"
    )


def _resolve_threshold(store: Store, args: Namespace) -> int:
    """Return ``--threshold`` or the current threshold, so omitting the option never changes it."""
    if args.threshold is not None:
        return args.threshold
    return service_tables.get_effective_threshold(store.current())


def _resolve_run_date(args: Namespace) -> date:
    return args.run_date or date.today()


def _load_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    return (
        Catalog.from_table(spark.read.parquet(args.catalog))
        if args.catalog
        else DEFAULT_CATALOG
    )


def _build_supply_df(spark: SparkSession, args: Namespace) -> DataFrame:
    supply = (args.serial_number, args.goods_type)
    return spark.createDataFrame([supply], schemas.to_ddl(schemas.SUPPLY_SCHEMA))
