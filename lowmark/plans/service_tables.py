"""Table definitions for the service's store, with helpers to read and update them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark import schemas
from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.functions.levels import DEFAULT_THRESHOLD
from lowmark.operators.constants import single_row_df
from lowmark.operators.report import DISPATCH_ATTRIBUTES, dispatch_report
from lowmark.operators.skew import lookup
from lowmark.operators.snapshots import compact_snapshots, parse_report_date
from lowmark.sources.store import Patch, Replace, Table, Transaction, Version

# Lineage columns for history rows. Rows adopted from an existing table have their own ID instead,
# and sort before all rows ingested from files. Only the streaming service records a file's
# arrival time.
_INGEST_METADATA_SCHEMA = {
    "load_date": "date",
    "load_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "file_name": "string",
    "row_idx": "bigint",
}
_SNAPSHOT_SCHEMA = {
    "snapshot_id": "bigint",
    **_INGEST_METADATA_SCHEMA,
    **schemas.SNAPSHOT_SCHEMA,
    "report_date": "date",
}
_DELIVERY_SCHEMA = {
    "delivery_id": "bigint",
    **_INGEST_METADATA_SCHEMA,
    **schemas.DELIVERY_LINE_SCHEMA,
}

LEVEL_HISTORY = Table(
    "consumable_levels", _SNAPSHOT_SCHEMA, ("report_date",), parse_report_date
)
ARCHIVED_SNAPSHOTS = Table("archived_snapshots", _SNAPSHOT_SCHEMA, ("report_date",))
REJECTED_SNAPSHOTS = Table(
    "refused_snapshots", {**_SNAPSHOT_SCHEMA, "verdict": "string"}
)
DUPLICATE_SNAPSHOTS = Table("repeated_snapshots", _SNAPSHOT_SCHEMA)

# The delivery history is split into two tables. Lines with a goods type are immutable, as is a
# product's known type, so a repair only reads and rewrites the open deliveries.
TYPED_DELIVERIES = Table("typed_deliveries", _DELIVERY_SCHEMA)
OPEN_DELIVERIES = Table("open_deliveries", _DELIVERY_SCHEMA)
KNOWN_TYPES = Table(
    "known_types",
    {"goods_name": "string", "known_type": "string", "known_since": "timestamp_ntz"},
)

DELIVER_STATUS = Table(
    "deliver_status", schemas.STATUS_SCHEMA, key=tuple(schemas.SUPPLY_SCHEMA)
)
PRODUCT_LEVEL = Table(
    "product_level", schemas.STORED_LEVEL_SCHEMA, key=tuple(schemas.SUPPLY_SCHEMA)
)
CONFIG = Table("config", {"threshold": "int"})
DISPATCH_LIST = Table("dispatch_list", schemas.DISPATCH_SCHEMA)
DISPATCH_EVENTS = Table("dispatch_events", schemas.DISPATCH_EVENT_SCHEMA)

# FILE_LEDGER logs every file load result; REJECTED_FILES holds those of currently rejected files.
FILE_LEDGER = Table(
    "file_ledger",
    {
        "load_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "verdict": "string",
        "data_rows": "bigint",
        "error": "string",
        "size_bytes": "bigint",
        "modified_ns": "bigint",
        "digest": "string",
    },
)
REJECTED_FILES = Table("refused_files", FILE_LEDGER.layout)

INITIAL_THRESHOLD = 0
REPORT_VIEW = "need_deliver_report"

_LIVE_SNAPSHOTS_NAME = "live_snapshots"
_THRESHOLD_KEY = "threshold"


def _ingest_order(id_column: str) -> Column:
    return F.struct("load_id", id_column, "arrived_at", "file_name", "row_idx")


def read_level_history(
    version: Version, segments: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored snapshots with their ``ingest_order``."""
    snapshots = version.read(LEVEL_HISTORY, segments)
    return snapshots.withColumn("ingest_order", _ingest_order("snapshot_id"))


def read_all_snapshots(version: Version) -> DataFrame:
    """Read the union of the level history and its archive, covering every existing snapshot key."""
    return version.read(LEVEL_HISTORY).unionByName(version.read(ARCHIVED_SNAPSHOTS))


def with_delivery_ingest_order(deliveries: DataFrame) -> DataFrame:
    """Add ``ingest_order`` to delivery lines that match the stored schema."""
    return deliveries.withColumn("ingest_order", _ingest_order("delivery_id"))


def read_delivery_history(version: Version) -> DataFrame:
    """Read all stored delivery lines with their ``ingest_order``."""
    return with_delivery_ingest_order(
        version.read(TYPED_DELIVERIES).union(version.read(OPEN_DELIVERIES))
    )


def read_typed_deliveries(version: Version) -> DataFrame:
    """Read the delivery lines that have a goods type, with the time it was assigned.

    A null ``typed_at`` is treated as earlier than any recorded time.
    """
    deliveries = with_delivery_ingest_order(
        version.read(TYPED_DELIVERIES.with_columns(repaired="boolean"))
    )
    is_repaired = F.col("repaired").eqNullSafe(True)
    repaired_deliveries = lookup(
        deliveries.filter(is_repaired), version.read(KNOWN_TYPES), ["goods_name"]
    )
    typed_deliveries = deliveries.filter(~is_repaired).unionByName(
        repaired_deliveries, allowMissingColumns=True
    )
    return typed_deliveries.withColumn(
        "typed_at", F.greatest("arrived_at", "known_since")
    )


def get_stored_threshold(version: Version) -> int:
    """Return the threshold at which the alert state was last computed."""
    if _THRESHOLD_KEY in version.properties:
        return version.properties[_THRESHOLD_KEY]
    row = version.read(CONFIG).first()
    return INITIAL_THRESHOLD if row is None else row.threshold


def get_effective_threshold(version: Version) -> int:
    """Return the threshold to use when none is given: the last one set (even 0), or the default."""
    return version.properties.get(
        _THRESHOLD_KEY, get_stored_threshold(version) or DEFAULT_THRESHOLD
    )


def set_threshold(transaction: Transaction, threshold: int) -> bool:
    """Store the threshold and return whether it changed."""
    changed = threshold != get_stored_threshold(transaction)
    if changed or not transaction.segments(CONFIG):
        write_config(transaction, threshold)
    transaction.properties[_THRESHOLD_KEY] = threshold
    return changed


def write_config(transaction: Transaction, threshold: int = INITIAL_THRESHOLD) -> None:
    """Write the single-row config table without marking the threshold as explicitly set."""
    config_df = single_row_df(transaction.spark).select(
        F.lit(threshold).alias("threshold")
    )
    transaction.write(Replace(CONFIG, config_df))


def _build_live_snapshots_table(catalog: Catalog) -> Table:
    schema = {
        "serial_number": "string",
        "report_date": "date",
        "ingest_order": "struct<load_id:bigint,snapshot_id:bigint,arrived_at:timestamp_ntz,"
        "file_name:string,row_idx:bigint>",
        **dict.fromkeys(DISPATCH_ATTRIBUTES, "string"),
        **dict.fromkeys(catalog.columns, "int"),
    }
    return Table(_LIVE_SNAPSHOTS_NAME, schema, key=("serial_number",))


def read_snapshots_for_run(
    version: Version, catalog: Catalog, run_date: date
) -> DataFrame:
    """Read the snapshots a run needs to produce the same result as on the full history.

    Normally these are the live snapshots saved by the last run plus the rows loaded since, so the
    cost scales with fleet size rather than history length. The full history is read only if it was
    rewritten, the catalog has new columns, or the run date precedes that of the last run.
    """
    unmerged_segments = get_unmerged_segments(version, catalog, run_date)
    if unmerged_segments is None:
        return read_level_history(version)
    live_table = _build_live_snapshots_table(catalog)
    return version.read(live_table).union(
        live_table.conform(read_level_history(version, unmerged_segments))
    )


def get_unmerged_segments(
    version: Version, catalog: Catalog, run_date: date
) -> list[str] | None:
    """Return history segments not yet in the live snapshots, or None if a full rebuild is needed."""
    checkpoint = version.properties.get(_LIVE_SNAPSHOTS_NAME)
    segments = [None, *version.segments(LEVEL_HISTORY)]
    if (
        checkpoint
        and checkpoint["through"] in segments
        and set(catalog.columns) <= set(checkpoint["columns"])
        and date.fromisoformat(checkpoint["as_of"]) <= run_date
    ):
        return segments[segments.index(checkpoint["through"]) + 1 :]
    return None


def refresh_live_snapshots(
    transaction: Transaction, catalog: Catalog, run_date: date
) -> DataFrame:
    """Merge newly loaded rows and patches into the live snapshots table and return its rows."""
    live_table = _build_live_snapshots_table(catalog)
    is_current = get_unmerged_segments(transaction, catalog, run_date) == []
    if not is_current or transaction.patches(live_table):
        snapshots = read_snapshots_for_run(transaction, catalog, run_date)
        transaction.write(
            prepare_live_snapshots_change(
                transaction, snapshots, catalog, run_date, Replace
            )
        )
    return transaction.read(live_table)


def prepare_live_snapshots_change(
    transaction: Transaction,
    candidates: DataFrame,
    catalog: Catalog,
    run_date: date,
    change_type: type[Replace | Patch],
) -> Replace | Patch:
    """Advance the live snapshots checkpoint and return the matching change for the caller to write.

    For a patch, the candidates must include every device that has newly loaded rows.
    """
    transaction.properties[_LIVE_SNAPSHOTS_NAME] = {
        "through": next(reversed(transaction.segments(LEVEL_HISTORY)), None),
        "columns": catalog.columns,
        "as_of": run_date.isoformat(),
    }
    live_snapshots = compact_snapshots(
        candidates, catalog, run_date, DISPATCH_ATTRIBUTES
    )
    return change_type(_build_live_snapshots_table(catalog), live_snapshots)


def register_views(
    version: Version, run_date: date, catalog: Catalog = DEFAULT_CATALOG
) -> dict[str, DataFrame]:
    """Register the five core tables and the dispatch report as temp views; return them by name.

    The ingestion and dispatch audit tables are also registered, but are not returned.
    """
    for audit_table in (
        FILE_LEDGER,
        REJECTED_FILES,
        REJECTED_SNAPSHOTS,
        DISPATCH_LIST,
        DISPATCH_EVENTS,
    ):
        version.read(audit_table).createOrReplaceTempView(audit_table.name)
    status = version.read(DELIVER_STATUS)
    stored_levels = version.read(PRODUCT_LEVEL)
    snapshots = read_snapshots_for_run(version, catalog, run_date)
    views = {
        "consumable_levels": version.read(LEVEL_HISTORY),
        "past_delivery_data": read_delivery_history(version).drop("ingest_order"),
        "deliver_status": status,
        "product_level": stored_levels,
        "config": version.read(CONFIG),
        REPORT_VIEW: dispatch_report(status, stored_levels, snapshots, run_date),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
