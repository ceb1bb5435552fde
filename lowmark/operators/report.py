"""Reports on the alert state: the dispatch list and the current status of each supply."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import has_increased, is_pending
from lowmark.operators.snapshots import flag_low
from lowmark.operators.status import (
    attach_current_level,
    attach_device,
    attach_stored_level,
)
from lowmark.schemas import DEVICE_ATTRIBUTES, DISPATCH_SCHEMA, SUPPLY_KEY

# Device attributes included in the dispatch list, other than the serial number.
DISPATCH_ATTRIBUTES = [
    name
    for name in DEVICE_ATTRIBUTES
    if name in DISPATCH_SCHEMA and name != "serial_number"
]


def pending_dispatch(status: DataFrame) -> DataFrame:
    """Return the supplies that are low and were not listed by an earlier run."""
    return status.filter(is_pending())


def dispatch_report(
    status: DataFrame, stored_levels: DataFrame, snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Build the dispatch list: each pending supply with its stored level and device location."""
    enriched = attach_device(
        pending_dispatch(status), snapshots, DISPATCH_ATTRIBUTES, run_date
    )
    return attach_stored_level(enriched, stored_levels).select(*DISPATCH_SCHEMA)


def current_supply_status(
    status: DataFrame,
    stored_levels: DataFrame,
    snapshots: DataFrame,
    catalog: Catalog,
    threshold: int,
    run_date: date,
) -> DataFrame:
    """Return every tracked supply of a reporting device, as the next run would read it."""
    attributes = ["snapshot_id", "customer_name", "site", "product_model_name"]
    current = attach_current_level(
        status, snapshots, catalog, run_date, attributes, "inner"
    )
    return flag_low(attach_stored_level(current, stored_levels), threshold).select(
        *SUPPLY_KEY,
        *attributes,
        "level",
        F.col("product_level").alias("stored_level"),
        "is_low",
        has_increased("level", F.col("product_level")).alias("rose"),
        is_pending().alias("pending"),
    )
