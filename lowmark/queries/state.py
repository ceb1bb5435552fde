"""Queries that apply individual run steps to the saved alert state or report on that state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.analytics import alerts, quality
from lowmark.functions.levels import is_pending
from lowmark.operators import deliveries, report, status, transitions
from lowmark.plans import maintenance, service_tables
from lowmark.plans.service_tables import DELIVER_STATUS, PRODUCT_LEVEL
from lowmark.queries.common import (
    CANDIDATE_THRESHOLDS,
    RUN_DATE,
    STATE_TABLES,
    THRESHOLD,
    create_seeded_store,
)
from lowmark.schemas import STATUS_SCHEMA
from lowmark.sources.tables import Tables


def _update_status(
    tables: Tables, status_df: DataFrame, **audit_columns: str
) -> DataFrame:
    """Overwrite the status table, extending its schema with any audit columns (name=SQL type)."""
    with create_seeded_store(tables, *STATE_TABLES).transaction() as transaction:
        return transaction.replace(
            DELIVER_STATUS.with_columns(**audit_columns), status_df
        )


def _load_status_with_level(tables: Tables, run_date: date) -> DataFrame:
    status_df = tables.read("deliver_status")
    return status.attach_current_level(
        status_df, tables.snapshots(), tables.catalog, run_date
    )


def _load_status_with_both_levels(tables: Tables, run_date: date) -> DataFrame:
    return status.attach_stored_level(
        _load_status_with_level(tables, run_date), tables.read("product_level")
    )


def register_supplies(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register every reported supply in the status table with its previously delivered product."""
    tables = Tables(spark, tables_dir)
    deliveries_df = deliveries.fill_goods_type(tables.deliveries())
    registered_df = status.register_supplies(
        tables.read("deliver_status"),
        tables.snapshots(),
        deliveries_df,
        tables.catalog,
        run_date,
    )
    return _update_status(tables, registered_df, is_new="boolean")


def upsert_product_level(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert each supply's latest reading into the stored levels."""
    tables = Tables(spark, tables_dir)
    with create_seeded_store(tables, "product_level").transaction() as transaction:
        stored_levels_df = transaction.read(PRODUCT_LEVEL)
        merged_df = status.upsert_product_level(
            stored_levels_df, tables.snapshots(), tables.catalog, run_date
        )
        return transaction.replace(PRODUCT_LEVEL, merged_df)


def daily_transition(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the daily state transition to every supply's refill flag and count."""
    tables = Tables(spark, tables_dir)
    supplies_df = _load_status_with_both_levels(tables, run_date)
    updated_df = transitions.daily_transition(supplies_df, threshold, run_date)
    return _update_status(tables, updated_df)


def first_run_transition(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the first-run transition, which suppresses alerts for devices with a past delivery."""
    tables = Tables(spark, tables_dir)
    supplies_df = deliveries.with_delivery_counts(
        _load_status_with_level(tables, run_date), tables.deliveries()
    )
    updated_df = transitions.first_run_transition(supplies_df, threshold, run_date)
    return _update_status(tables, updated_df, suppressed="boolean")


def rethreshold_transition(
    spark: SparkSession, tables_dir: str, threshold: int = 20, run_date: date = RUN_DATE
) -> DataFrame:
    """Lower the threshold, retract today's alerts and re-evaluate every supply.

    The new threshold and status are saved in the same transaction.
    """
    tables = Tables(spark, tables_dir)
    with create_seeded_store(
        tables, *STATE_TABLES, threshold=THRESHOLD
    ).transaction() as transaction:
        if not service_tables.set_threshold(transaction, threshold):
            return transaction.read(DELIVER_STATUS).withColumn(
                "retracted", F.lit(False)
            )
        supplies_df = _load_status_with_both_levels(tables, run_date)
        updated_df = transitions.rethreshold_transition(
            supplies_df, threshold, run_date
        )
        return transaction.replace(
            DELIVER_STATUS.with_columns(retracted="boolean"), updated_df
        )


def set_threshold(
    spark: SparkSession, tables_dir: str, threshold: int = 40, run_date: date = RUN_DATE
) -> DataFrame:
    """Save a threshold, retract today's alerts if it changed, and count alerts per goods type."""
    store = create_seeded_store(
        Tables(spark, tables_dir), "deliver_status", threshold=THRESHOLD
    )
    with store.transaction() as transaction:
        changed = service_tables.set_threshold(transaction, threshold)
        status_df = transaction.read(DELIVER_STATUS).withColumn(
            "retracted", F.lit(False)
        )
        if changed:
            table = DELIVER_STATUS.with_columns(retracted="boolean")
            status_df = transaction.replace(
                table, transitions.retract_pending(status_df, run_date)
            )
    return status_df.groupBy("goods_type").agg(
        F.lit(threshold).alias("threshold"),
        F.lit(changed).alias("changed"),
        F.count_if("retracted").alias("retracted"),
        F.count_if(is_pending()).alias("still_pending"),
    )


def threshold_change_preview(
    spark: SparkSession,
    tables_dir: str,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Preview what each candidate threshold would add to or remove from today's dispatch list."""
    tables = Tables(spark, tables_dir)
    snapshots_df = tables.snapshots()
    deliveries_df = deliveries.fill_goods_type(tables.deliveries())
    supplies_df = status.supplies_with_levels(
        *map(tables.read, STATE_TABLES),
        snapshots_df,
        deliveries_df,
        tables.catalog,
        run_date
    )
    reporting_supplies_df = status.attach_device(
        supplies_df, snapshots_df, [], run_date
    )
    return alerts.threshold_change_preview(
        reporting_supplies_df, THRESHOLD, thresholds, run_date
    )


def reset_on_refill(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the saved state with the count zeroed where the level exceeds the stored level."""
    supplies_df = _load_status_with_both_levels(Tables(spark, tables_dir), run_date)
    return transitions.reset_on_refill(supplies_df, run_date).select(*STATUS_SCHEMA)


def retract_pending(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the saved state with the run date's alerts retracted."""
    return transitions.retract_pending(
        Tables(spark, tables_dir).read("deliver_status"), run_date
    )


def replace_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the alert state of the supplies in the service desk's re-arm requests."""
    tables = Tables(spark, tables_dir)
    supplies_df = status.requested_supplies(
        tables.read("status_requests"), status.REARM_REQUEST
    )
    return maintenance.reset_supply_status(
        create_seeded_store(tables, "deliver_status"), supplies_df
    )


def lookup_refill_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the refill flag of each supply in the service desk's lookup requests."""
    tables = Tables(spark, tables_dir)
    supplies_df = status.requested_supplies(
        tables.read("status_requests"), status.LOOKUP_REQUEST
    )
    return status.lookup_refill_flag(tables.read("deliver_status"), supplies_df)


def tracked_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the supplies of each tracked device."""
    return status.tracked_devices(Tables(spark, tables_dir).read("deliver_status"))


def pending_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the status rows of low supplies that were not on an earlier dispatch list."""
    return report.pending_dispatch(Tables(spark, tables_dir).read("deliver_status"))


def attach_current_level(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each status row to its level in the device's latest snapshot."""
    return _load_status_with_level(Tables(spark, tables_dir), run_date)


def attach_stored_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each status row to its last stored level."""
    return status.attach_stored_level(
        *map(Tables(spark, tables_dir).read, STATE_TABLES)
    )


def attach_device(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the status rows of reporting devices with the device model, customer and location."""
    tables = Tables(spark, tables_dir)
    status_df = tables.read("deliver_status")
    return status.attach_device(
        status_df, tables.snapshots(), report.DISPATCH_ATTRIBUTES, run_date
    )


def dispatch_report(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the dispatch list from the saved state without running the pipeline or exporting."""
    tables = Tables(spark, tables_dir)
    return report.dispatch_report(
        *map(tables.read, STATE_TABLES), tables.snapshots(), run_date
    )


def current_supply_status(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return every tracked supply with its current level, stored level and device attributes."""
    tables = Tables(spark, tables_dir)
    return report.current_supply_status(
        *map(tables.read, STATE_TABLES),
        tables.snapshots(),
        tables.catalog,
        threshold,
        run_date
    )


def state_consistency_audit(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the supplies whose alert state, stored level and level history are inconsistent."""
    tables = Tables(spark, tables_dir)
    status_df, stored_levels_df, history_df = map(
        tables.read, (*STATE_TABLES, "consumable_levels")
    )
    return quality.state_consistency_audit(
        status_df, stored_levels_df, history_df, tables.catalog, threshold, run_date
    )
