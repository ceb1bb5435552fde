"""End-to-end batch runs, from ingesting inbox workbooks to exporting the daily dispatch list.

Each run is a single transaction. If it fails before the commit, the store and exports are unchanged
and the run can be retried. If it fails between the commit and the export, the next run exports the
pending list first, even on a different day.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame

from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.operators import transitions
from lowmark.operators.deliveries import with_delivery_counts
from lowmark.operators.report import dispatch_report
from lowmark.operators.status import supplies_with_levels, upsert_product_level
from lowmark.plans.ingest import import_inbox, refused
from lowmark.plans.publishing import publish_if_pending, publish_list, set_list_date
from lowmark.plans.service_tables import (
    DELIVER_STATUS,
    DISPATCH_LIST,
    PRODUCT_LEVEL,
    read_delivery_history,
    refresh_live_snapshots,
    set_threshold,
)
from lowmark.schemas import FILE_KEY
from lowmark.sources.inbox import Inbox
from lowmark.sources.store import Replace, Store, Transaction, Version

logger = logging.getLogger(__name__)


class RunKind(Enum):
    """The type of run, which determines the rules used to evaluate supplies."""

    FIRST = "first"
    DAILY = "daily"
    THRESHOLD_CHANGE = "threshold_change"


class Step(Enum):
    """Progress steps of a run, in execution order."""

    FILES_LOADED = "files loaded"
    STATE_ADVANCED = "state advanced"
    COMMITTED = "committed"
    LIST_EXPORTED = "list exported"


def log_step(step: Step) -> None:
    """Log a run's progress."""
    logger.info("Run: %s", step.value)


@dataclass(frozen=True)
class RunOptions:
    """Settings shared across runs.

    ``strict`` fails the run on a rejected file instead of reporting it, ``single_file`` exports one
    plain CSV file, and ``progress`` is called after each step and may raise to cancel the run.
    """

    catalog: Catalog = DEFAULT_CATALOG
    strict: bool = False
    single_file: bool = False
    progress: Callable[[Step], None] = log_step


@dataclass(frozen=True)
class RunResult:
    """The outputs of a completed run."""

    kind: RunKind
    report: DataFrame
    export_path: str
    refused_files: DataFrame


def first_run(
    store: Store,
    inbox: Inbox,
    export_dir: str,
    threshold: int,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """Perform the initial run: list low supplies, excluding devices with any past delivery."""
    return _execute_run(
        store, inbox, export_dir, threshold, run_date, options, is_first=True
    )


def daily_run(
    store: Store,
    inbox: Inbox,
    export_dir: str,
    threshold: int,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """List the supplies that have become low since the last run.

    Rerunning on the same day produces the same list. If the threshold differs from the stored
    one, today's alerts are retracted and every supply is re-evaluated; such a run does not update
    the stored levels.
    """
    return _execute_run(
        store, inbox, export_dir, threshold, run_date, options, is_first=False
    )


def get_supplies_to_evaluate(
    version: Version, snapshots: DataFrame, catalog: Catalog, run_date: date
) -> DataFrame:
    """Return tracked and newly reported supplies with their current and stored levels."""
    state_tables = version.read(DELIVER_STATUS), version.read(PRODUCT_LEVEL)
    return supplies_with_levels(
        *state_tables, snapshots, read_delivery_history(version), catalog, run_date
    )


def _load_inbox(
    transaction: Transaction, inbox: Inbox, run_date: date, options: RunOptions
) -> DataFrame:
    """Ingest the inbox. Snapshots are compacted later, in a single pass with the new rows."""
    return import_inbox(transaction, inbox, run_date, options.strict)


def _save_state(
    transaction: Transaction,
    kind: RunKind,
    status: DataFrame,
    snapshots: DataFrame,
    catalog: Catalog,
    run_date: date,
) -> DataFrame:
    """Persist the status and levels for the next run, then write and return the dispatch list."""
    changes = [Replace(DELIVER_STATUS, status)]
    if kind is not RunKind.THRESHOLD_CHANGE:
        updated_levels = upsert_product_level(
            transaction.read(PRODUCT_LEVEL), snapshots, catalog, run_date
        )
        changes.append(Replace(PRODUCT_LEVEL, updated_levels))
    transaction.write(*changes)
    set_list_date(transaction, run_date)
    status = transaction.read(DELIVER_STATUS)
    stored_levels = transaction.read(PRODUCT_LEVEL)
    return transaction.replace(
        DISPATCH_LIST, dispatch_report(status, stored_levels, snapshots, run_date)
    )


def _execute_run(
    store: Store,
    inbox: Inbox,
    export_dir: str,
    threshold: int,
    run_date: date,
    options: RunOptions,
    is_first: bool,
) -> RunResult:
    publish_if_pending(store, export_dir, options.single_file)
    with store.transaction() as transaction:
        load_results = _load_inbox(transaction, inbox, run_date, options)
        options.progress(Step.FILES_LOADED)

        snapshots = refresh_live_snapshots(transaction, options.catalog, run_date)
        status = get_supplies_to_evaluate(
            transaction, snapshots, options.catalog, run_date
        )
        threshold_changed = set_threshold(transaction, threshold)
        if is_first:
            kind = RunKind.FIRST
            status = (
                transitions.retract_pending(status, run_date)
                if threshold_changed
                else status
            )
            status = with_delivery_counts(status, read_delivery_history(transaction))
            status = transitions.first_run_transition(status, threshold, run_date)
        elif threshold_changed:
            kind = RunKind.THRESHOLD_CHANGE
            status = transitions.rethreshold_transition(status, threshold, run_date)
        else:
            kind = RunKind.DAILY
            status = transitions.daily_transition(status, threshold, run_date)
        report = _save_state(
            transaction, kind, status, snapshots, options.catalog, run_date
        )
        options.progress(Step.STATE_ADVANCED)
    options.progress(Step.COMMITTED)

    export_path = publish_list(transaction, export_dir, options.single_file)
    options.progress(Step.LIST_EXPORTED)
    rejected_files = refused(load_results).select(*FILE_KEY, "verdict", "error")
    return RunResult(kind, report, export_path, rejected_files)
