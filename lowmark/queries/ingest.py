"""Queries that ingest workbooks and sheet rows into the level and delivery history tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.analytics import quality
from lowmark.operators import sheets
from lowmark.operators.deliveries import parse_arrive_date
from lowmark.plans import ingest, maintenance
from lowmark.plans.service_tables import (
    LEVEL_HISTORY,
    REJECTED_SNAPSHOTS,
    read_delivery_history,
)
from lowmark.queries.common import RUN_DATE, create_seeded_store, unpack_inbox
from lowmark.schemas import (
    DELIVERIES_FOLDER,
    DELIVERY_LINE_SCHEMA,
    FILE_KEY,
    LEVELS_FOLDER,
    SNAPSHOT_SCHEMA,
)
from lowmark.sources import inbox
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import save_report, materialize

_DELIVERY_COLUMNS = ["delivery_id", "file_name", "row_idx", *DELIVERY_LINE_SCHEMA]


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows of the active sheet of every readable workbook in the inbox.

    Unreadable files and their errors are listed in the ``unreadable_files`` view.
    """
    files_df = unpack_inbox(Tables(spark, tables_dir)).files(spark)
    workbooks = inbox.scan_workbooks(materialize(files_df, "files"))
    save_report(workbooks.unreadable.select(*FILE_KEY, "error"), "unreadable_files")
    return workbooks.rows


def validate_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each inbox file would load, with the reason if it would be rejected."""
    tables = Tables(spark, tables_dir)
    files_df = unpack_inbox(tables).files(spark)
    return ingest.validate_inbox(files_df, tables.snapshots()).drop("error")


def import_levels(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Load the pending level workbooks and return the appended snapshots."""
    tables = Tables(spark, tables_dir)
    store = create_seeded_store(tables, "consumable_levels")
    with store.transaction() as transaction:
        ingest.import_inbox(
            transaction, unpack_inbox(tables, LEVELS_FOLDER), run_date, strict
        )
    appended_df = store.current().last_written(LEVEL_HISTORY)
    return appended_df.selectExpr(
        "file_name", "row_idx", "report_date", *SNAPSHOT_SCHEMA
    )


def import_deliveries(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Load the pending delivery workbooks and return the full history with goods types filled."""
    tables = Tables(spark, tables_dir)
    store = create_seeded_store(tables, "past_delivery_data")
    with store.transaction() as transaction:
        ingest.import_inbox(
            transaction, unpack_inbox(tables, DELIVERIES_FOLDER), run_date, strict
        )
    return read_delivery_history(store.current()).select(*_DELIVERY_COLUMNS)


def parse_level_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse decoded level sheets into typed snapshots, each with its file's report time."""
    return sheets.parse_level_sheets(Tables(spark, tables_dir).read("level_sheet_rows"))


def parse_delivery_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse decoded delivery sheets into typed delivery lines, each with its arrival date."""
    sheet_rows_df = Tables(spark, tables_dir).read("delivery_sheet_rows")
    return parse_arrive_date(sheets.parse_delivery_sheets(sheet_rows_df))


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the level sheets' data rows with null tokens removed and levels cast to numbers."""
    data_rows_df = sheets.filter_level_data_rows(
        Tables(spark, tables_dir).read("level_sheet_rows")
    )
    return sheets.normalize_cells(data_rows_df, sheets.LEVEL_SHEET_LAYOUT)


def append_levels(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Append decoded sheets to the history and reconcile row counts per report date partition."""
    store = create_seeded_store(Tables(spark, tables_dir), "consumable_levels")
    maintenance.compact(store, [LEVEL_HISTORY])
    version_before = store.current()
    with store.transaction() as transaction:
        ingest.append_levels(
            transaction, parse_level_sheets(spark, tables_dir), run_date, strict
        )
    version_after = store.current()
    dfs_by_metric = {
        "rows_before": version_before.read(LEVEL_HISTORY),
        "rows_added": version_after.last_written(LEVEL_HISTORY),
        "rows_refused": version_after.read(REJECTED_SNAPSHOTS),
        "rows_after": version_after.read(LEVEL_HISTORY),
    }
    tagged_dfs = [
        df.select("report_date", F.lit(name).alias("part"))
        for name, df in dfs_by_metric.items()
    ]
    count_exprs = [
        F.count_if(F.col("part") == name).alias(name) for name in dfs_by_metric
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("report_date").agg(*count_exprs)


def append_deliveries(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append decoded delivery sheets without deduplicating, and return the cleaned history."""
    store = create_seeded_store(Tables(spark, tables_dir), "past_delivery_data")
    with store.transaction() as transaction:
        ingest.append_deliveries(
            transaction, parse_delivery_sheets(spark, tables_dir), run_date
        )
    return read_delivery_history(store.current()).select(*_DELIVERY_COLUMNS)


def dedupe_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the level history by key and return the keys that had duplicates."""
    store = create_seeded_store(Tables(spark, tables_dir), "consumable_levels")
    return maintenance.dedupe_level_history(store)


def archive_level_history(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE, keep_days: int = 60
) -> DataFrame:
    """Archive old snapshots that no run needs and return the outcome for each snapshot."""
    tables = Tables(spark, tables_dir)
    store = create_seeded_store(tables, "consumable_levels")
    outcomes_df = maintenance.archive_level_history(
        store, run_date, keep_days, tables.catalog
    )
    return outcomes_df.select("snapshot_id", "serial_number", "report_date", "outcome")


def sheet_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the level sheet header cells that are not in their expected positions."""
    return quality.sheet_header_drift(
        Tables(spark, tables_dir).read("level_sheet_rows")
    )


def level_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile how type conversion affects the raw cells of each level column."""
    return quality.level_cell_profile(
        Tables(spark, tables_dir).read("level_sheet_rows")
    )


def report_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize late, duplicate, invalid and missing report lines per customer."""
    return quality.report_feed_quality(Tables(spark, tables_dir).snapshots())
