"""Streaming jobs for level snapshots.

The input has the schema of the ``consumable_levels`` table, or just the columns that a job uses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowmark.catalog import Catalog
from lowmark.functions.dates import week_start
from lowmark.functions.levels import is_low, raises_alert
from lowmark.operators.admission import (
    keys_in_history,
    likely_repeats,
    repeated_keys,
    split_repeats,
)
from lowmark.operators.daily_levels import cumulative_window
from lowmark.operators.skew import (
    repartition_by_histogram,
    split_by_bloom_filter,
    upsert,
)
from lowmark.operators.snapshots import (
    drop_undated,
    explode_supplies,
    latest_readings,
    drop_missing_serials,
    parse_report_date,
    extract_readings,
    sanitize_levels,
)
from lowmark.plans.service_tables import (
    LEVEL_HISTORY,
    DUPLICATE_SNAPSHOTS,
    read_all_snapshots,
)
from lowmark.schemas import SNAPSHOT_KEY, SUPPLY_SCHEMA, SUPPLY_KEY
from lowmark.sources.store import Append, Patch, Store, Table, Transaction
from lowmark.sources.workspace import materialize, scratch_folder
from lowmark.streaming.sink import start_job

_SOURCE_SNAPSHOT_SCHEMA = {"report_date": "date", "snapshot_id": "bigint"}

ALERTS = Table("alerts", {**SUPPLY_SCHEMA, **_SOURCE_SNAPSHOT_SCHEMA, "level": "int"})
LATEST_LEVELS = Table(
    "latest_levels",
    {**SUPPLY_SCHEMA, "product_level": "int", **_SOURCE_SNAPSHOT_SCHEMA},
    key=tuple(SUPPLY_KEY),
)
WEEKLY_LOW_COUNTS = Table(
    "weekly_low_counts",
    {
        "week_start": "date",
        "region": "string",
        "goods_type": "string",
        "readings": "bigint",
        "low_readings": "bigint",
        "empty_readings": "bigint",
    },
    key=("week_start", "region", "goods_type"),
)
REPORTING_SESSIONS = Table(
    "reporting_sessions",
    {
        "serial_number": "string",
        "first_date": "date",
        "last_date": "date",
        "snapshots": "bigint",
    },
    key=("serial_number",),
)


def stream_alerts(
    snapshots: DataFrame,
    store: Store,
    catalog: Catalog,
    threshold: int,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``ALERTS`` whenever an incoming snapshot moves a supply to pending.

    A snapshot is accepted only if its report date is later than all previous ones from its device,
    matching the daily run's rule of one evaluation per day. The last accepted snapshot holds the
    state for all of a device's supplies. This state never expires.
    """
    state_schema = {
        "serial_number": "string",
        **_SOURCE_SNAPSHOT_SCHEMA,
        **dict.fromkeys(catalog.columns, "int"),
    }
    state_table = Table("alert_state", state_schema, key=("serial_number",))

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # State rows have a null load date, so they sort before all incoming snapshots.
        state_df = transaction.read_matching(
            state_table, batch_df.select("serial_number")
        )
        combined_df = state_df.unionByName(batch_df, allowMissingColumns=True)
        transitions_df = explode_supplies(
            _filter_in_order_snapshots(combined_df, catalog),
            catalog,
            "level",
            "previous_level",
        )
        is_alert = raises_alert(
            is_low("level", threshold), is_low("previous_level", threshold)
        )
        transaction.write(
            Append(ALERTS, transitions_df.filter(is_alert)),
            Patch(state_table, _get_latest_snapshots(combined_df)),
        )

    valid_df = drop_undated(drop_missing_serials(parse_report_date(snapshots))).select(
        "load_date", *state_table.layout
    )
    return start_job(ALERTS.name, valid_df, store, apply_batch, every)


def _filter_in_order_snapshots(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Return new snapshots that advance their device's report date.

    Each row includes ``level`` and ``previous_level`` arrays.
    """
    deduplicated_df = snapshots.groupBy(
        "serial_number", "load_date", "report_date"
    ).agg(
        F.min("snapshot_id").alias("snapshot_id"),
        *[F.expr(f"min_by({name}, snapshot_id) AS {name}") for name in catalog.columns],
    )
    device_window = Window.partitionBy("serial_number").orderBy(
        "load_date", "report_date"
    )
    max_previous_date = F.max("report_date").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    levels = catalog.array("{cell}")
    return (
        deduplicated_df.withColumn("reached", max_previous_date)
        .filter("reached IS NULL OR report_date > reached")
        .withColumns(
            {"level": levels, "previous_level": F.lag(levels).over(device_window)}
        )
        .filter(F.col("load_date").isNotNull())
    )


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each device's first-ingested snapshot for its latest report date (top-1 window)."""
    device_window = Window.partitionBy("serial_number").orderBy(
        F.desc("report_date"), "load_date", "snapshot_id"
    )
    return snapshots.withColumn("place", F.row_number().over(device_window)).filter(
        "place = 1"
    )


def stream_product_level(
    snapshots: DataFrame, store: Store, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Upsert each supply's latest reading into ``LATEST_LEVELS``. Older reports never replace it."""

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = latest_readings(batch_df, catalog).withColumnRenamed(
            "ingest_order", "snapshot_id"
        )
        incoming_df = LATEST_LEVELS.conform(sanitize_levels(incoming_df))
        existing_df = transaction.read_matching(
            LATEST_LEVELS, batch_df.select("serial_number")
        )
        by_supply = existing_df.union(incoming_df).groupBy(*SUPPLY_KEY)
        latest_df = by_supply.agg(
            F.max(F.struct(*_SOURCE_SNAPSHOT_SCHEMA, "product_level")).alias("row")
        )
        transaction.write(Patch(LATEST_LEVELS, latest_df.select(*SUPPLY_KEY, "row.*")))

    projected_df = parse_report_date(snapshots).select(
        "serial_number",
        "report_date",
        F.col("snapshot_id").alias("ingest_order"),
        *catalog.columns,
    )
    return start_job(LATEST_LEVELS.name, projected_df, store, apply_batch, every)


def stream_snapshot_dedup(
    snapshots: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first snapshot per key to ``LEVEL_HISTORY``, the rest to ``DUPLICATE_SNAPSHOTS``.

    The history itself serves as the deduplication state. A key determines its report date, so a
    batch reads only the partitions for the dates it contains. Only snapshots that a Bloom filter
    flags as possible duplicates are joined; the rest are appended directly.
    """

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumns(
            {
                "ingest_order": F.struct("load_date", "snapshot_id"),
                "load_id": F.lit(transaction.number),
                **dict.fromkeys(("arrived_at", "file_name", "row_idx"), F.lit(None)),
            }
        )
        with scratch_folder(store.spark) as scratch:
            # Spark cannot prune the columns of a micro-batch, so materialize its keys once.
            keys_df = materialize(
                incoming_df.select("ingest_order", *SNAPSHOT_KEY), "keys", scratch
            )
            time_counts_df = parse_report_date(keys_df.groupBy("report_time").count())
            time_counts_df = materialize(time_counts_df, "times", scratch)
            history_keys_df = keys_in_history(
                keys_df, read_all_snapshots(transaction), time_counts_df, scratch
            )
            existing_keys_df = history_keys_df.withColumn("first_copy", F.lit(None))
            duplicate_keys_df = upsert(
                repeated_keys(likely_repeats(keys_df)), existing_keys_df, SNAPSHOT_KEY
            )
            duplicate_keys_df = materialize(duplicate_keys_df, "contested", scratch)
            candidates_df, unique_df = split_by_bloom_filter(
                incoming_df, duplicate_keys_df.select(*SNAPSHOT_KEY)
            )
            deduplicated_df, duplicates_df = split_repeats(
                materialize(candidates_df, "doubtful", scratch), duplicate_keys_df
            )
            accepted_df = parse_report_date(unique_df.unionByName(deduplicated_df))
            date_counts_df = time_counts_df.groupBy("report_date").agg(
                F.sum("count").alias("count")
            )
            partitioned_df = repartition_by_histogram(
                accepted_df, date_counts_df, "report_date", "snapshot_id", *SNAPSHOT_KEY
            )
            transaction.write(
                Append(LEVEL_HISTORY, partitioned_df, ranged=True),
                Append(DUPLICATE_SNAPSHOTS, parse_report_date(duplicates_df)),
            )

    return start_job("snapshot_dedup", snapshots, store, apply_batch, every)


def stream_weekly_low_counts(
    snapshots: DataFrame,
    store: Store,
    catalog: Catalog,
    threshold: int,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``WEEKLY_LOW_COUNTS`` by report date, including arbitrarily late reports.

    This is a standard streaming aggregation. It partially aggregates before the shuffle and keeps
    one small state row per week, region and goods type, so it needs no watermark.
    """
    counts_df = (
        extract_readings(drop_undated(parse_report_date(snapshots)), catalog)
        .withColumn("week_start", week_start("report_date"))
        .groupBy(*WEEKLY_LOW_COUNTS.key)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_low("level", threshold)).alias("low_readings"),
            F.count_if(F.col("level") == 0).alias("empty_readings"),
        )
    )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # In update mode, each batch contains the new totals for the keys that changed.
        transaction.write(Patch(WEEKLY_LOW_COUNTS, batch_df))

    return start_job(
        WEEKLY_LOW_COUNTS.name, counts_df, store, apply_batch, every, "update"
    )


def stream_reporting_sessions(
    snapshots: DataFrame, store: Store, max_gap_days: int = 3, every: str | None = None
) -> StreamingQuery:
    """Sessionize each device's report dates and upsert the result into ``REPORTING_SESSIONS``.

    Each batch is aggregated into one-day sessions and merged with the stored ones, so a late report
    can extend a session or merge two.
    """

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        daily_sessions_df = (
            batch_df.groupBy("serial_number", "report_date")
            .count()
            .selectExpr("serial_number", "report_date", "report_date", "count")
        )
        existing_df = transaction.read_matching(
            REPORTING_SESSIONS, batch_df.select("serial_number")
        )
        sessions_df = _merge_sessions(
            existing_df.union(daily_sessions_df), max_gap_days
        )
        transaction.write(Patch(REPORTING_SESSIONS, sessions_df))

    valid_df = drop_undated(drop_missing_serials(parse_report_date(snapshots))).select(
        "serial_number", "report_date"
    )
    return start_job(REPORTING_SESSIONS.name, valid_df, store, apply_batch, every)


def _merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    device_window = Window.partitionBy("serial_number").orderBy("first_date")
    max_previous_date = F.max("last_date").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.datediff("first_date", max_previous_date) <= max_gap_days
    return (
        sessions.withColumn(
            "opens", F.when(is_same_session, None).otherwise(F.col("first_date"))
        )
        .withColumn("opened", F.max("opens").over(cumulative_window(device_window)))
        .groupBy("serial_number", F.col("opened").alias("first_date"))
        .agg(
            F.max("last_date").alias("last_date"), F.sum("snapshots").alias("snapshots")
        )
    )
