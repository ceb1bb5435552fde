"""Ad hoc maintenance jobs for initializing, repairing and resetting a store."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.operators.admission import (
    describe_repeats,
    key_counts,
    keyed,
    repeated_keys,
    split_repeats,
)
from lowmark.operators.deliveries import with_delivery_counts
from lowmark.operators.skew import (
    repartition_by_histogram,
    lookup,
    split_by_bloom_filter,
)
from lowmark.operators.snapshots import compact_snapshots, recency_key, filter_as_of
from lowmark.operators.status import attach_stored_level, replace_status
from lowmark.plans.service_tables import (
    ARCHIVED_SNAPSHOTS,
    DELIVER_STATUS,
    DISPATCH_EVENTS,
    FILE_LEDGER,
    KNOWN_TYPES,
    LEVEL_HISTORY,
    OPEN_DELIVERIES,
    PRODUCT_LEVEL,
    REJECTED_SNAPSHOTS,
    DUPLICATE_SNAPSHOTS,
    TYPED_DELIVERIES,
    read_delivery_history,
    read_level_history,
    register_views,
    set_threshold,
    write_config,
)
from lowmark.schemas import SNAPSHOT_KEY
from lowmark.sources.store import Append, Replace, Store, Table, Version
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import materialize, scratch_folder

# Exported table name -> target store table. Deliveries are treated as open until they are repaired.
_ADOPTABLE_TABLES = {
    "consumable_levels": LEVEL_HISTORY,
    "past_delivery_data": OPEN_DELIVERIES,
    "deliver_status": DELIVER_STATUS,
    "product_level": PRODUCT_LEVEL,
}

# Tables that a run may append a segment to.
_APPEND_TABLES = (
    LEVEL_HISTORY,
    TYPED_DELIVERIES,
    KNOWN_TYPES,
    FILE_LEDGER,
    REJECTED_SNAPSHOTS,
    DISPATCH_EVENTS,
)


def adopt_tables(
    store: Store,
    tables: Tables,
    table_names: Iterable[str] = tuple(_ADOPTABLE_TABLES),
    threshold: int | None = None,
) -> None:
    """Initialize a store from exported history and state tables computed at the given threshold.

    The files are referenced in place and never modified, so the cost is independent of their size.
    """
    with store.transaction() as transaction:
        for name in table_names:
            table = _ADOPTABLE_TABLES[name]
            if transaction.segments(table) and not transaction.read(table).isEmpty():
                raise ValueError(f"{store.root} holds rows of {name} already")
            transaction.attach(table, tables.path(name))
        if threshold is not None:
            set_threshold(transaction, threshold)


def export_tables(
    version: Version, target: Tables, catalog: Catalog = DEFAULT_CATALOG
) -> None:
    """Export the history, state and catalog tables to a new directory for reporting.

    History rows are assigned new IDs in ingestion order.
    """

    def assign_row_ids(history: DataFrame, id_column: str) -> DataFrame:
        return history.orderBy("ingest_order").withColumn(
            id_column, F.monotonically_increasing_id()
        )

    target.write(
        "consumable_levels", assign_row_ids(read_level_history(version), "snapshot_id")
    )
    target.write(
        "past_delivery_data",
        assign_row_ids(read_delivery_history(version), "delivery_id"),
    )
    target.write("deliver_status", version.read(DELIVER_STATUS))
    target.write("product_level", version.read(PRODUCT_LEVEL))
    target.write("supply_catalog", catalog.to_table(version.spark))


def reset_tables(
    store: Store, run_date: date, *, confirm: bool = False
) -> dict[str, DataFrame]:
    """Truncate all tables, reset the threshold to 0 and return the recreated views.

    The file ledger is also cleared, so the next run reloads every file in its input folders.
    Earlier versions remain on disk until their directories are deleted manually.
    """
    if not confirm:
        raise ValueError(
            f"Resetting empties every table of {store.root}; it must be confirmed"
        )
    with store.transaction() as transaction:
        transaction.clear()
        for table in _ADOPTABLE_TABLES.values():
            transaction.replace(table, table.empty(store.spark))
        write_config(transaction)
    return register_views(store.current(), run_date)


def compact(store: Store, tables: Iterable[Table] = _APPEND_TABLES) -> None:
    """Compact each table, including adopted files, into a single segment with few files."""
    with store.transaction() as transaction:
        for table in tables:
            df = transaction.read(table)
            output_df = df if table.partition_by else df.hint("rebalance")
            transaction.write(Replace(table, output_df))


def dedupe_level_history(store: Store) -> DataFrame:
    """Deduplicate the level history and return a summary of the duplicated keys.

    The first snapshot per key is kept and the rest move to the duplicates table. Only snapshots
    whose key may be duplicated are joined. The retained candidates are written to a separate
    segment, so the summary reads that segment instead of the full history.
    """
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as transaction:
        history = read_level_history(transaction)
        counts = materialize(key_counts(history), "counts", scratch_dir)
        candidates, non_candidates = split_by_bloom_filter(
            history, keyed(counts).select(*SNAPSHOT_KEY)
        )
        candidates = materialize(candidates, "doubtful", scratch_dir)
        duplicate_keys = materialize(repeated_keys(candidates), "keys", scratch_dir)
        deduplicated, duplicates = split_repeats(candidates, duplicate_keys)
        deduplicated = transaction.replace(LEVEL_HISTORY, deduplicated)

        non_duplicate_counts = counts.filter(F.col("serial_number").isNull())
        date_histogram = non_duplicate_counts.groupBy("report_date").agg(
            F.sum("count").alias("count")
        )
        repartitioned = repartition_by_histogram(
            non_candidates, date_histogram, "report_date", "ingest_order", *SNAPSHOT_KEY
        )
        transaction.write(
            Append(LEVEL_HISTORY, repartitioned, ranged=True),
            Append(DUPLICATE_SNAPSHOTS, duplicates),
        )
    return describe_repeats(deduplicated, transaction.last_written(DUPLICATE_SNAPSHOTS))


def archive_level_history(
    store: Store,
    run_date: date,
    retention_days: int,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Archive old snapshots and return the union of both tables with each row's ``outcome``.

    A snapshot is retained if it is ``recent`` (by report date, falling back to load date), is its
    device's ``latest_snapshot``, or holds a supply's ``last_reading``. Runs on or after this date
    therefore produce the same results. Both tables are updated in one commit, and archived keys
    still count in duplicate checks.
    """
    cutoff = F.lit(run_date - timedelta(days=retention_days))
    is_recent = F.coalesce("report_date", "load_date", cutoff) >= cutoff
    is_latest = recency_key() == F.max(recency_key()).over(
        Window.partitionBy("serial_number")
    )
    retention_reason = (
        F.when(is_latest, "latest_snapshot").otherwise("last_reading").alias("outcome")
    )
    retained_table = LEVEL_HISTORY.with_columns(outcome="string")
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as transaction:
        history = read_level_history(transaction)
        live_snapshots = compact_snapshots(
            filter_as_of(history, run_date), catalog, run_date, ["load_date"]
        )
        retained_keys = (
            live_snapshots.select("*", retention_reason)
            .filter(~is_recent)
            .select("ingest_order", "outcome")
        )
        retained_keys = materialize(retained_keys, "needed", scratch_dir)
        old_snapshots = history.filter(~is_recent).join(
            retained_keys, "ingest_order", "left"
        )
        recent_snapshots = history.filter(is_recent).withColumn(
            "outcome", F.lit("recent")
        )
        transaction.write(
            Replace(
                retained_table,
                recent_snapshots.unionByName(old_snapshots.dropna(subset="outcome")),
            ),
            Append(ARCHIVED_SNAPSHOTS, old_snapshots.filter(F.col("outcome").isNull())),
        )
    archived_snapshots = transaction.read(ARCHIVED_SNAPSHOTS).withColumn(
        "outcome", F.lit("archived")
    )
    return transaction.read(retained_table).unionByName(archived_snapshots)


def reset_supply_status(store: Store, supplies: DataFrame) -> DataFrame:
    """Reset the status of the given distinct supplies; return all rows with the ``action`` taken."""
    with store.transaction() as transaction:
        updated_status = replace_status(transaction.read(DELIVER_STATUS), supplies)
        return transaction.replace(
            DELIVER_STATUS.with_columns(action="string"), updated_status
        )


def saved_state(version: Version) -> DataFrame:
    """Return each tracked supply with its stored level and its device's row count in each history.

    Use this after a recovery to check for lost, duplicated or double-counted data.
    """
    status = attach_stored_level(
        version.read(DELIVER_STATUS), version.read(PRODUCT_LEVEL)
    )
    snapshot_counts = version.read(LEVEL_HISTORY).groupBy("serial_number").count()
    status_with_counts = lookup(status, snapshot_counts, ["serial_number"])
    status_with_counts = with_delivery_counts(
        status_with_counts, read_delivery_history(version)
    )
    return status_with_counts.select(
        *status.columns,
        F.coalesce("count", F.lit(0)).alias("snapshots"),
        F.col("n").alias("delivery_lines"),
    )
