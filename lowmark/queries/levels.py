"""Queries for supply level readings and the consumption trends derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lowmark.analytics import consumption
from lowmark.operators import snapshots
from lowmark.operators.daily_levels import level_steps
from lowmark.queries.common import RUN_DATE, THRESHOLD
from lowmark.schemas import SUPPLY_KEY
from lowmark.sources.tables import Tables


def _load_level_steps(
    spark: SparkSession, tables_dir: str, *attributes: str
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return level_steps(tables.snapshots(), tables.catalog, attributes)


def parse_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each snapshot's report time and its parsed date, or null if it cannot be parsed."""
    parsed_df = snapshots.parse_report_date(
        Tables(spark, tables_dir).read("consumable_levels")
    )
    return parsed_df.select(
        "snapshot_id", "serial_number", "report_time", "report_date"
    )


def previous_day_snapshot(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the snapshots dated the day before the run date."""
    history_df = Tables(spark, tables_dir).snapshots().drop("ingest_order")
    return snapshots.previous_day_snapshot(history_df, run_date)


def unpivot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot raw levels to one row per snapshot and tracked supply, keeping nulls."""
    tables = Tables(spark, tables_dir)
    levels_df = snapshots.unpivot_levels(
        tables.read("consumable_levels"), tables.catalog
    )
    return levels_df.select("snapshot_id", *SUPPLY_KEY, "level")


def filter_applicable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unpivoted rows that have a non-null level."""
    return snapshots.filter_non_null_levels(unpivot_levels(spark, tables_dir))


def sanitize_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw reading with the sanitized value that would be stored for it."""
    return snapshots.sanitize_levels(filter_applicable(spark, tables_dir))


def flag_low(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Flag whether each reading is below the threshold."""
    return snapshots.flag_low(filter_applicable(spark, tables_dir), threshold)


def all_supply_levels(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the sanitized readings of tracked supplies up to the run date, in long format."""
    tables = Tables(spark, tables_dir)
    levels_df = snapshots.all_supply_levels(
        tables.snapshots(), tables.catalog, run_date
    )
    return levels_df.select(
        "snapshot_id", "last_update_date", *SUPPLY_KEY, "product_level"
    )


def low_episodes(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each period that a supply spent below the threshold and whether it ran empty."""
    return consumption.low_episodes(_load_level_steps(spark, tables_dir), threshold)


def refill_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each increase in a supply's level as a cartridge replacement or jitter."""
    return consumption.refill_events(_load_level_steps(spark, tables_dir))


def customer_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate consumption and waste by customer, month and goods type."""
    return consumption.customer_consumption(
        _load_level_steps(spark, tables_dir, "customer_name")
    )


def days_to_empty(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate when each supply will run out from its trend since the last replacement."""
    tables = Tables(spark, tables_dir)
    as_of_df = snapshots.filter_as_of(tables.snapshots(), run_date)
    return consumption.days_to_empty(level_steps(as_of_df, tables.catalog))


def consumption_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the supplies consumed much faster than on other devices of the same model."""
    rates_df = consumption.consumption_rates(
        _load_level_steps(spark, tables_dir, "product_model_name")
    )
    return consumption.consumption_outliers(rates_df)
