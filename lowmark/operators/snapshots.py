"""Convert wide device snapshots into per-supply readings.

A snapshot DataFrame has the report columns, a ``report_date`` and an ``ingest_order`` of any
sortable type. The *latest* snapshot is the one with the greatest report date (nulls rank lowest),
with ties broken by the greatest ingest order.

History is reduced while still in wide format (one row per snapshot), and map-side before any
shuffle. It is unpivoted to one row per supply only afterwards, so the long format is never
shuffled in full.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.dates import parse_month_first_date
from lowmark.functions.levels import is_low, sanitize_level
from lowmark.operators.sizing import repartition_by_keys, estimate_task_count
from lowmark.operators.skew import split_by_bloom_filter
from lowmark.schemas import LEVEL_COLUMNS, SUPPLY_KEY


def recency_key() -> Column:
    """Return a sort key that orders snapshots from oldest to latest."""
    return F.struct("report_date", "ingest_order")


def reading_bitmask(catalog: Catalog) -> Column:
    """Return a bitmask with one bit per catalog entry, set where the snapshot has a reading."""
    bit_exprs = (
        f"IF({name} IS NULL, 0L, {1 << index}L)"
        for index, name in enumerate(catalog.columns)
    )
    return F.expr(" | ".join(bit_exprs))


def parse_report_date(snapshots: DataFrame) -> DataFrame:
    """Add ``report_date``, parsed from ``report_time``. It is null for undated snapshots."""
    # The explode ensures the string is parsed once per row. Spark would inline a plain expression
    # into every downstream filter on the date.
    return snapshots.withColumn(
        "report_date", F.explode(F.array(parse_month_first_date("report_time")))
    )


def filter_as_of(snapshots: DataFrame, run_date: date | None) -> DataFrame:
    """Drop snapshots dated after the run date, if one is given. Undated snapshots are kept."""
    if run_date is None:
        return snapshots
    return snapshots.filter(
        F.coalesce("report_date", F.lit(run_date)) <= F.lit(run_date)
    )


def drop_missing_serials(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null serial number."""
    return snapshots.filter(F.col("serial_number").isNotNull())


def drop_undated(snapshots: DataFrame) -> DataFrame:
    """Drop undated snapshots."""
    return snapshots.filter(F.col("report_date").isNotNull())


def previous_day_snapshot(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the snapshots dated the day before the run date."""
    yesterday = run_date - timedelta(days=1)
    # Redundant, but allows Parquet predicate pushdown on tables not partitioned by report date.
    same_month = F.col("report_time").startswith(f"{yesterday.month:02d}")
    return snapshots.filter(same_month & (F.col("report_date") == F.lit(yesterday)))


def latest_snapshots(
    snapshots: DataFrame, columns: Sequence[str], run_date: date | None = None
) -> DataFrame:
    """Return the given columns of each device's latest snapshot as of the run date."""
    recent = prune_outdated_snapshots(
        drop_missing_serials(filter_as_of(snapshots, run_date)), ["serial_number"]
    )
    return _latest_per_key(recent, ["serial_number"], columns)


def prune_outdated_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter a large history, dropping most snapshots older than their key's latest date.

    Finding those dates needs only one small row per key, so the data left to sort scales with
    fleet size rather than history length. All snapshots on a key's latest date are kept.
    """
    if estimate_task_count(snapshots) is None:
        return snapshots
    latest_dates = snapshots.groupBy(*keys).agg(
        F.max("report_date").alias("report_date")
    )
    return split_by_bloom_filter(snapshots, latest_dates)[0]


def _latest_per_key(
    snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key using a top-1 window. Spark applies the limit map-side, like a
    partial aggregate, so each task shuffles at most one row per key.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("report_date"), F.desc("ingest_order")
    )
    ranked = snapshots.withColumn("_age", F.row_number().over(recency_window))
    return ranked.filter("_age = 1").selectExpr(*keys, *columns)


def latest_by_device(
    snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest snapshot per device and keys, in bounded-size partitions by device.

    Use this for keys that retain much of the history, such as the day. The scan tasks do no
    sorting. Rows are first deduplicated per source partition, so a hot key's rows are never all
    shuffled to a single task.
    """
    num_tasks, keys = estimate_task_count(snapshots), ["serial_number", *keys]
    value_columns = [
        name for name in ("report_date", "ingest_order", *columns) if name not in keys
    ]
    value_columns = list(dict.fromkeys(value_columns))
    salted_keys = [*keys, "_source"]
    salted = snapshots.select(*keys, *value_columns).withColumn(
        "_source", F.spark_partition_id()
    )
    deduped = _latest_per_key(
        repartition_by_keys(salted, num_tasks, *salted_keys), salted_keys, value_columns
    ).drop("_source")
    return _latest_per_key(
        repartition_by_keys(deduped, num_tasks, "serial_number"), keys, columns
    )


def compact_snapshots(
    snapshots: DataFrame, catalog: Catalog, as_of: date, attributes: Sequence[str]
) -> DataFrame:
    """Keep only the few snapshots per device that can affect a run on or after ``as_of``.

    These are the latest snapshot and any older one that holds a supply's last reading. Such a run
    gives the same result on the compacted data, plus anything loaded since, as on the full history.
    Snapshots dated after ``as_of`` are not yet effective, so they are compacted per report date.
    """
    tagged = drop_missing_serials(snapshots).withColumns(
        {
            "_counts_from": F.greatest("report_date", F.lit(as_of)),
            "_readings": reading_bitmask(catalog),
        }
    )
    partition_keys = ["serial_number", "_counts_from"]
    columns = ["report_date", "ingest_order", *attributes, *catalog.columns]
    dedup_keys = [*partition_keys, "_readings"]
    candidates = _latest_per_key(
        prune_outdated_snapshots(tagged, dedup_keys), dedup_keys, columns
    )
    newer_rows_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(recency_key().desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("_covered", F.bit_or("_readings").over(newer_rows_window))
        .filter("_covered IS NULL OR (_readings & ~_covered) != 0")
        .select("serial_number", *columns)
    )


def explode_supplies(
    devices: DataFrame, catalog: Catalog, *array_columns: str
) -> DataFrame:
    """Explode each input row into one row per catalog entry, adding ``goods_type``.

    Each of ``array_columns`` is an array in catalog order and is replaced with the entry's element.
    Unlike ``unpivot``, this preserves partitioning, so later per-supply steps need no shuffle.
    """
    entries = F.posexplode(F.lit(catalog.goods_types)).alias("_slot", "goods_type")
    elements = {name: F.get(name, F.col("_slot")) for name in array_columns}
    return devices.select("*", entries).withColumns(elements).drop("_slot")


def unpivot_levels(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Unpivot the level columns into one ``goods_type`` and ``level`` row per tracked cell."""
    with_level_array = snapshots.withColumn("level", F.array(*catalog.columns)).drop(
        *LEVEL_COLUMNS
    )
    return explode_supplies(with_level_array, catalog, "level")


def filter_non_null_levels(levels: DataFrame) -> DataFrame:
    """Keep rows with a non-null level. Zero and negative levels count as readings."""
    return levels.filter(F.col("level").isNotNull())


def extract_readings(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per tracked cell that holds a reading."""
    return filter_non_null_levels(unpivot_levels(snapshots, catalog))


def sanitize_levels(levels: DataFrame) -> DataFrame:
    """Add ``product_level``: the level, or null where it is negative."""
    return levels.withColumn("product_level", sanitize_level("level"))


def flag_low(levels: DataFrame, threshold: int) -> DataFrame:
    """Add ``is_low``, evaluated on the raw level."""
    return levels.withColumn("is_low", is_low("level", threshold))


def all_supply_levels(
    snapshots: DataFrame, catalog: Catalog, run_date: date
) -> DataFrame:
    """Return all sanitized readings up to the run date, stamped with it. Duplicates are kept."""
    sanitized = sanitize_levels(
        extract_readings(filter_as_of(snapshots, run_date), catalog)
    )
    return sanitized.withColumn("last_update_date", F.lit(run_date))


def reported_supplies(
    snapshots: DataFrame, catalog: Catalog, run_date: date | None = None
) -> DataFrame:
    """Return the supplies that have a reading in any snapshot up to the run date."""
    by_device = drop_missing_serials(filter_as_of(snapshots, run_date)).groupBy(
        "serial_number"
    )
    max_levels = by_device.agg(*[F.max(name).alias(name) for name in catalog.columns])
    return extract_readings(max_levels, catalog).select(*SUPPLY_KEY)


def latest_readings(
    snapshots: DataFrame, catalog: Catalog, run_date: date | None = None
) -> DataFrame:
    """Return each supply's latest ``level``, with its ``report_date`` and ``ingest_order``.

    A null cell never overrides an earlier reading. Among a device's snapshots with the same
    non-null cells, only the latest affects the result, leaving a few rows per device to unpivot.
    """
    visible = drop_missing_serials(filter_as_of(snapshots, run_date))
    order_columns = ["report_date", "ingest_order"]
    dedup_keys = ["serial_number", "_readings"]
    recent = prune_outdated_snapshots(
        visible.withColumn("_readings", reading_bitmask(catalog)), dedup_keys
    )
    candidates = _latest_per_key(recent, dedup_keys, [*order_columns, *catalog.columns])
    return _latest_per_key(
        extract_readings(candidates, catalog), SUPPLY_KEY, ["level", *order_columns]
    )
