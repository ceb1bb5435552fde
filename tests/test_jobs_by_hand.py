"""Check jobs that cannot be expressed in SQL against the Python reference implementation."""

from datetime import date
from lowmark.plans.backfill import replay_run_schedule
from lowmark.plans.service_tables import DELIVER_STATUS
from lowmark.queries import alerts, ingest, runs
from lowmark.sources.xlsx import iter_active_sheet_rows
from tests.support.by_hand import Service
from tests.support.frames import assert_same_rows, read_table

TODAY = date(2024, 3, 29)


def load_reference_service(
    tables_dir: str, with_state: bool = False
) -> tuple[Service, list[dict]]:
    service = Service.from_tables(tables_dir, with_state)
    return service, service.load(read_table(tables_dir, "inbox_files"))


def read_scheduled_runs(tables_dir: str) -> list[dict]:
    schedule = read_table(tables_dir, "run_schedule")
    return sorted(schedule, key=lambda run: (run["run_date"], run["run_id"]))


def test_scan_workbooks(spark, tables_dir):
    expected = [
        file | {"row_idx": index, "cells": cells}
        for file in load_reference_service(tables_dir)[1]
        if file["verdict"] not in ("skipped", "unreadable")
        for index, cells in iter_active_sheet_rows(file["content"])
    ]
    assert_same_rows(ingest.scan_workbooks(spark, tables_dir), expected)
    unreadable = [
        file
        for file in load_reference_service(tables_dir)[1]
        if file["verdict"] == "unreadable"
    ]
    assert_same_rows(spark.table("unreadable_files").drop("error"), unreadable)


def test_validate_inbox(spark, tables_dir):
    assert_same_rows(
        ingest.validate_inbox(spark, tables_dir), load_reference_service(tables_dir)[1]
    )


def test_import_levels(spark, tables_dir):
    appended = [
        row
        for row in load_reference_service(tables_dir)[0].snapshots
        if "file_name" in row
    ]
    assert_same_rows(ingest.import_levels(spark, tables_dir), appended)


def test_import_deliveries(spark, tables_dir):
    assert_same_rows(
        ingest.import_deliveries(spark, tables_dir),
        load_reference_service(tables_dir)[0].deliveries,
    )


def test_first_run(spark, tables_dir):
    service, _ = load_reference_service(tables_dir)
    assert_same_rows(
        runs.first_run(spark, tables_dir), service.run(TODAY, 30, first=True)
    )


def test_daily_run(spark, tables_dir):
    service, _ = load_reference_service(tables_dir, with_state=True)
    assert_same_rows(runs.daily_run(spark, tables_dir), service.run(TODAY, 30))


def test_threshold_change_run(spark, tables_dir):
    service, _ = load_reference_service(tables_dir, with_state=True)
    assert_same_rows(
        runs.threshold_change_run(spark, tables_dir), service.run(TODAY, 40)
    )


def test_restarted_run_saves_same_state_as_uninterrupted_run(spark, tables_dir):
    service, _ = load_reference_service(tables_dir, with_state=True)
    service.run(TODAY, 30)
    assert_same_rows(runs.daily_run_restart(spark, tables_dir), service.saved_state())


def test_replayed_alerts_match_sequential_runs(spark, tables_dir):
    service = Service.from_tables(tables_dir)
    expected = []
    for index, day in enumerate(
        sorted({run["run_date"] for run in read_scheduled_runs(tables_dir)})
    ):
        service.run(day, 30, first=index == 0)
        expected += [row | {"run_date": day} for row in service.status.values()]
    assert_same_rows(alerts.replay_alerts(spark, tables_dir).drop("level"), expected)
