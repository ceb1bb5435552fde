"""Fleet-wide queries on devices, customers and supply level distributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lowmark.analytics import fleet, identity
from lowmark.queries.common import RUN_DATE, THRESHOLD
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import new_workspace_path, write_table


def fleet_low_rollup(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Roll up low supplies by country, region and customer, with subtotals and a grand total."""
    tables = Tables(spark, tables_dir)
    return fleet.fleet_low_rollup(
        tables.snapshots(), tables.catalog, threshold, run_date
    )


def customer_urgent_supplies(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each customer's ten most depleted low supplies."""
    tables = Tables(spark, tables_dir)
    return fleet.customer_urgent_supplies(
        tables.snapshots(), tables.catalog, threshold, run_date
    )


def untracked_supply_lows(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the low supplies that are not in the catalog, grouped by model."""
    tables = Tables(spark, tables_dir)
    return fleet.untracked_supply_lows(
        tables.snapshots(), tables.catalog, threshold, run_date
    )


def device_location_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the change history of each device's customer, location and asset tag."""
    history = fleet.device_location_history(Tables(spark, tables_dir).snapshots())
    return write_table(history, output or new_workspace_path(spark, "device-history"))


def silent_devices(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the tracked devices with unreliable level readings, and the reason for each."""
    tables = Tables(spark, tables_dir)
    return fleet.silent_devices(
        tables.read("deliver_status"), tables.snapshots(), run_date
    )


def device_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link devices that replaced one another, based on shared asset tags."""
    return identity.device_lineage(Tables(spark, tables_dir).snapshots())


def customer_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group related customer and company names based on shared devices."""
    tables = Tables(spark, tables_dir)
    return identity.customer_name_groups(
        tables.read("consumable_levels"), tables.deliveries()
    )


def approx_active_devices(
    spark: SparkSession, tables_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write sketches of the active devices per week and region, then merge them into totals."""
    sketches = fleet.weekly_device_sketches(Tables(spark, tables_dir).snapshots())
    return fleet.active_devices(
        write_table(sketches, sketch_dir or new_workspace_path(spark, "sketches"))
    )


def approx_level_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate level quantiles by model and goods type, to help choose thresholds."""
    tables = Tables(spark, tables_dir)
    return fleet.level_quantiles(tables.read("consumable_levels"), tables.catalog)
