"""End-to-end pipeline runs and the related export, reset and backfill jobs."""

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.plans import backfill, maintenance, runs
from lowmark.plans.service_tables import REPORT_VIEW, register_views
from lowmark.queries.common import (
    HISTORY_TABLES,
    RUN_DATE,
    STATE_TABLES,
    THRESHOLD,
    get_export_dir,
    create_store,
    create_seeded_store,
    unpack_inbox,
)
from lowmark.schemas import SCHEDULED_RUN_SCHEMA, SUPPLY_KEY
from lowmark.sources import dispatch_csv
from lowmark.sources.tables import Tables


class _RunCancelled(Exception):
    """Raised to cancel a run deliberately."""


def first_run(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run from empty state and return the low supplies of devices with no delivery history."""
    tables = Tables(spark, tables_dir)
    store = create_seeded_store(tables, *HISTORY_TABLES)
    inbox = unpack_inbox(tables)
    options = runs.RunOptions(tables.catalog)
    return runs.first_run(
        store, inbox, get_export_dir(store), threshold, run_date, options
    ).report


def daily_run(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the inbox, advance the saved state by one day and return the dispatch list."""
    tables = Tables(spark, tables_dir)
    store = create_seeded_store(
        tables, *HISTORY_TABLES, *STATE_TABLES, threshold=THRESHOLD
    )
    inbox = unpack_inbox(tables)
    options = runs.RunOptions(tables.catalog)
    return runs.daily_run(
        store, inbox, get_export_dir(store), threshold, run_date, options
    ).report


def threshold_change_run(
    spark: SparkSession, tables_dir: str, threshold: int = 40, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the day's dispatch list after re-evaluating all supplies at a raised threshold."""
    return daily_run(spark, tables_dir, threshold, run_date)


def daily_run_restart(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    stop_at: runs.Step = runs.Step.FILES_LOADED,
) -> DataFrame:
    """Test recovery: cancel a daily run at ``stop_at``, rerun it twice and return the state."""

    def cancel_at_step(step: runs.Step) -> None:
        if step is stop_at:
            raise _RunCancelled

    tables = Tables(spark, tables_dir)
    store = create_seeded_store(
        tables, *HISTORY_TABLES, *STATE_TABLES, threshold=THRESHOLD
    )
    inbox = unpack_inbox(tables)
    for progress_callback in (cancel_at_step, runs.log_step, runs.log_step):
        options = runs.RunOptions(tables.catalog, progress=progress_callback)
        with suppress(_RunCancelled):
            runs.daily_run(
                store, inbox, get_export_dir(store), THRESHOLD, run_date, options
            )
    return maintenance.saved_state(store.current())


def export_report_csv(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    single_file: bool = False,
) -> DataFrame:
    """Export the pending supplies in the saved state to the daily CSV and read it back."""
    store = create_seeded_store(
        Tables(spark, tables_dir), "consumable_levels", *STATE_TABLES
    )
    report_df = register_views(store.current(), run_date)[REPORT_VIEW]
    path = dispatch_csv.export_report_csv(
        report_df, get_export_dir(store), run_date, single_file
    )
    return dispatch_csv.read_report_csv(spark, path)


def reset_tables(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reset a seeded store and return before and after row counts for each table and the report."""
    store = create_seeded_store(
        Tables(spark, tables_dir), *HISTORY_TABLES, *STATE_TABLES, threshold=THRESHOLD
    )
    views_before = register_views(store.current(), run_date)
    views_after = maintenance.reset_tables(store, run_date, confirm=True)
    threshold_df = views_after["config"].select(
        F.lit("config").alias("table_name"), "threshold"
    )
    counts_df = _count_rows(views_before, "rows_before").join(
        _count_rows(views_after, "rows_after"), "table_name"
    )
    return counts_df.join(threshold_df, "table_name", "left")


def _count_rows(dfs_by_name: dict[str, DataFrame], count_col: str) -> DataFrame:
    count_dfs = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(count_col))
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def replay_run_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the dispatch list of every scheduled run using point-in-time data."""
    tables = Tables(spark, tables_dir)
    store = create_store(spark)
    dispatch_df = backfill.replay_run_schedule(
        store,
        get_export_dir(store),
        tables.read("run_schedule"),
        tables.snapshots(),
        tables.deliveries(),
        tables.catalog,
    )
    return dispatch_df.select(
        *SCHEDULED_RUN_SCHEMA, *SUPPLY_KEY, "goods_name", "product_level"
    )
