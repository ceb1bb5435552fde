"""Tests for consecutive runs against the same store."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.operators.report import DISPATCH_ATTRIBUTES
from lowmark.operators.snapshots import latest_readings, latest_snapshots
from lowmark.plans import maintenance, runs
from lowmark.plans.service_tables import (
    DELIVER_STATUS,
    LEVEL_HISTORY,
    DUPLICATE_SNAPSHOTS,
    read_level_history,
    refresh_live_snapshots,
    set_threshold,
    read_snapshots_for_run,
    get_stored_threshold,
    get_effective_threshold,
)
from lowmark.sources.store import Append
from lowmark.sources.tables import Tables
from tests.support.frames import (
    assert_same_rows,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
    write_table,
)
from tests.support.workbooks import drop

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)


class RunStopped(Exception):
    pass


def options_stopping_at(last_step: runs.Step) -> runs.RunOptions:
    def on_progress(step: runs.Step) -> None:
        if step is last_step:
            raise RunStopped

    return runs.RunOptions(progress=on_progress)


def collect_report_rows(report) -> list[tuple]:
    return collect_sorted_tuples(report, "serial_number", "goods_name", "product_level")


def test_zero_threshold_persists_until_reset(store):
    with store.transaction() as transaction:
        set_threshold(transaction, 0)
    assert get_effective_threshold(store.current()) == 0
    maintenance.reset_tables(store, MONDAY, confirm=True)
    assert get_effective_threshold(store.current()) == 30


def test_live_snapshots_give_same_results_as_full_history(spark, tables_dir, store):
    tables = Tables(spark, tables_dir)
    catalog = tables.catalog
    first_day = date(2024, 3, 10)
    lineage_columns = {
        name: F.lit(None) for name in ("load_id", "arrived_at", "file_name", "row_idx")
    }
    history = tables.snapshots().withColumns(lineage_columns)
    is_old = F.col("load_date") < "2024-03-20"
    with store.transaction() as transaction:
        transaction.write(Append(LEVEL_HISTORY, history.filter(is_old)))
        refresh_live_snapshots(transaction, catalog, first_day)
        transaction.write(Append(LEVEL_HISTORY, history.filter(~is_old)))
    version = store.current()
    old_segment = version.segments(LEVEL_HISTORY)[0]

    for day in (first_day, date(2024, 3, 15), date(2024, 3, 29)):
        live_df, full_df = read_snapshots_for_run(
            version, catalog, day
        ), read_level_history(version)
        assert not any(old_segment in path for path in live_df.inputFiles())
        columns = [*DISPATCH_ATTRIBUTES, *catalog.columns]
        expected = collect_dicts(latest_snapshots(full_df, columns, day))
        assert_same_rows(latest_snapshots(live_df, columns, day), expected)
        expected = collect_dicts(latest_readings(full_df, catalog, day))
        assert_same_rows(
            latest_readings(live_df, catalog, day).drop("ingest_order"), expected
        )


def test_falls_back_to_full_history_when_live_snapshots_may_be_invalid(store):
    black_catalog = Catalog({"black_level": "黑"})

    def reads_full_history(catalog: Catalog, day: date) -> bool:
        return (
            "report_time"
            in read_snapshots_for_run(store.current(), catalog, day).columns
        )

    maintenance.reset_tables(store, MONDAY, confirm=True)
    with store.transaction() as transaction:
        refresh_live_snapshots(transaction, black_catalog, MONDAY)
    assert not reads_full_history(black_catalog, MONDAY)
    assert reads_full_history(black_catalog, MONDAY - timedelta(days=1))
    assert reads_full_history(DEFAULT_CATALOG, MONDAY)
    maintenance.compact(store)
    assert reads_full_history(black_catalog, MONDAY)


def test_deduplication_loses_no_rows(spark, tables_dir, store):
    tables = Tables(spark, tables_dir)
    maintenance.adopt_tables(store, tables)
    maintenance.dedupe_level_history(store)
    combined_df = store.read(LEVEL_HISTORY).union(store.read(DUPLICATE_SNAPSHOTS))
    columns = tables.read("consumable_levels").columns
    assert_same_rows(
        combined_df.select(*columns), read_table(tables_dir, "consumable_levels")
    )


def test_reset_requires_confirmation_and_is_idempotent(spark, tables_dir, store):
    maintenance.adopt_tables(store, Tables(spark, tables_dir), threshold=30)
    with pytest.raises(ValueError, match="confirm"):
        maintenance.reset_tables(store, MONDAY)
    assert get_stored_threshold(store.current()) == 30
    for _ in range(2):
        maintenance.reset_tables(store, MONDAY, confirm=True)
        assert collect_sorted_tuples(spark.sql("SELECT * FROM config")) == [(0,)]
        assert spark.sql("SELECT * FROM need_deliver_report").isEmpty()
        assert spark.sql("SELECT black_level FROM consumable_levels").isEmpty()
