"""Register tracked supplies, look them up and join them to their levels."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import sanitize_level
from lowmark.operators.deliveries import lookup_goods_name
from lowmark.operators.snapshots import (
    prune_outdated_snapshots,
    explode_supplies,
    latest_readings,
    latest_snapshots,
    drop_missing_serials,
    reading_bitmask,
    recency_key,
    reported_supplies,
    filter_as_of,
)
from lowmark.schemas import STATUS_SCHEMA, SUPPLY_KEY

LOOKUP_REQUEST = "lookup"
REARM_REQUEST = "rearm"


def _initial_state() -> dict[str, Column]:
    """Return the default state of a supply that no run has evaluated yet."""
    return {
        "last_update_date": F.lit(None).cast("date"),
        "need_refill": F.lit(0),
        "need_refill_count": F.lit(0),
    }


def register_supplies(
    status: DataFrame,
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    run_date: date,
) -> DataFrame:
    """Add each reported supply that is not tracked yet, marked ``is_new``.

    A new supply is assigned the first product delivered for it, so missing goods types in
    ``deliveries`` should already be imputed. Tracked supplies are left unchanged; their product is
    never backfilled.
    """
    reported = reported_supplies(snapshots, catalog, run_date)
    untracked = reported.join(status, SUPPLY_KEY, "left_anti")
    new_supplies = lookup_goods_name(untracked, deliveries).withColumns(
        _initial_state()
    )
    return status.select(*STATUS_SCHEMA, F.lit(False).alias("is_new")).unionByName(
        new_supplies.withColumn("is_new", F.lit(True))
    )


def supplies_with_levels(
    status: DataFrame,
    stored_levels: DataFrame,
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    run_date: date,
) -> DataFrame:
    """Combine ``register_supplies``, ``attach_current_level`` and ``attach_stored_level``.

    All inputs are unioned and aggregated by supply in one step, so each table is shuffled once.
    """
    visible = drop_missing_serials(filter_as_of(snapshots, run_date))
    tagged = visible.withColumn("_readings", reading_bitmask(catalog))
    by_device = prune_outdated_snapshots(
        tagged, ["serial_number", "_readings"]
    ).groupBy("serial_number")
    device_levels = by_device.agg(
        F.max_by(catalog.array("{cell}"), recency_key()).alias("level"),
        catalog.array("count({cell}) > 0").alias("reported"),
    )
    product = F.col("goods_name").alias("product")
    sources = [
        status.select(*STATUS_SCHEMA, F.lit(True).alias("tracked")),
        stored_levels.select(*SUPPLY_KEY, "product_level"),
        explode_supplies(device_levels, catalog, "level", "reported").filter(
            "reported"
        ),
        deliveries.select(
            F.expr("serial AS serial_number"), "goods_type", "ingest_order", product
        ),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    defaults = {**_initial_state(), "goods_name": F.min_by("product", "ingest_order")}
    state_aggs = [
        F.when(F.max("tracked"), F.max(name)).otherwise(value).alias(name)
        for name, value in defaults.items()
    ]
    level_aggs = [F.max(name).alias(name) for name in ("level", "product_level")]
    is_included = F.max(F.coalesce("tracked", "reported")).alias("counts")
    return (
        unioned.groupBy(*SUPPLY_KEY)
        .agg(*state_aggs, *level_aggs, is_included)
        .filter("counts")
        .drop("counts")
    )


def upsert_product_level(
    stored_levels: DataFrame, snapshots: DataFrame, catalog: Catalog, run_date: date
) -> DataFrame:
    """Upsert each supply's latest reading, sanitized. Supplies with no reading are unchanged."""
    merged = stored_levels.join(
        latest_readings(snapshots, catalog, run_date), SUPPLY_KEY, "full"
    )
    updates = {
        "last_update_date": F.lit(run_date),
        "product_level": sanitize_level("level"),
    }
    return merged.select(
        *SUPPLY_KEY, *_override_columns_when(F.col("level").isNotNull(), updates)
    )


def requested_supplies(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the distinct, fully non-null supply keys in service desk requests of one type."""
    matching_requests = requests.filter(F.col("request_type") == request_type)
    return matching_requests.select(*SUPPLY_KEY).dropna().distinct()


def lookup_refill_flag(status: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return the refill flag of each given supply. Untracked supplies are omitted."""
    return status.join(supplies, SUPPLY_KEY, "left_semi").select(
        *SUPPLY_KEY, "need_refill"
    )


def replace_status(status: DataFrame, supplies: DataFrame) -> DataFrame:
    """Re-arm the given distinct supplies by resetting their status, recording each ``action``.

    The next run lists a re-armed supply again if it is low. Unknown supplies are inserted.
    """
    merged = status.withColumn("tracked", F.lit(True)).join(
        supplies.select(*SUPPLY_KEY, F.lit(True).alias("requested")), SUPPLY_KEY, "full"
    )
    is_requested = F.col("requested").isNotNull()
    reset_state = {**_initial_state(), "goods_name": F.lit(None)}
    action = (
        F.when(~is_requested, "kept")
        .when(F.col("tracked"), "replaced")
        .otherwise("inserted")
    )
    rearmed = merged.select(
        *SUPPLY_KEY,
        *_override_columns_when(is_requested, reset_state),
        action.alias("action")
    )
    return rearmed.select(*STATUS_SCHEMA, "action")


def _override_columns_when(
    condition: Column, overrides: dict[str, Column]
) -> list[Column]:
    return [
        F.when(condition, value).otherwise(F.col(name)).alias(name)
        for name, value in overrides.items()
    ]


def tracked_devices(status: DataFrame) -> DataFrame:
    """Return each tracked device with its number of ``supplies``."""
    return status.groupBy("serial_number").agg(F.count("*").alias("supplies"))


def attach_device(
    status: DataFrame,
    snapshots: DataFrame,
    columns: Sequence[str],
    run_date: date | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add columns from the device's latest snapshot. By default, unmatched rows are dropped.

    The join has no skew handling, so use it only with few rows per device, such as its supplies.
    """
    return status.join(
        latest_snapshots(snapshots, columns, run_date), "serial_number", how
    )


def attach_current_level(
    status: DataFrame,
    snapshots: DataFrame,
    catalog: Catalog,
    run_date: date,
    attributes: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add ``level``: the supply's value in its device's latest snapshot, even if that is null."""
    joined = attach_device(
        status, snapshots, [*attributes, *catalog.columns], run_date, how
    )
    catalog_index = (
        F.array_position(F.lit(catalog.goods_types), F.col("goods_type")).cast("int")
        - 1
    )
    return joined.withColumn(
        "level", F.get(F.array(*catalog.columns), catalog_index)
    ).drop(*catalog.columns)


def attach_stored_level(status: DataFrame, stored_levels: DataFrame) -> DataFrame:
    """Add ``product_level``: the level last stored for the same supply, if any."""
    return status.join(
        stored_levels.select(*SUPPLY_KEY, "product_level"), SUPPLY_KEY, "left"
    )
