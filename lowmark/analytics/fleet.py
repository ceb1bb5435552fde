"""Fleet overview reports: device locations, inactive devices and low supplies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.dates import parse_month_first_date, week_start
from lowmark.functions.levels import is_low
from lowmark.operators.constants import single_row_df
from lowmark.operators.daily_levels import daily_snapshots
from lowmark.operators.skew import cumulative_counts, lookup, quantile
from lowmark.operators.snapshots import (
    drop_undated,
    latest_snapshots,
    drop_missing_serials,
    extract_readings,
    unpivot_levels,
)
from lowmark.operators.status import attach_device, tracked_devices
from lowmark.schemas import LEVEL_COLUMNS, SUPPLY_KEY

LOCATION_COLUMNS = ("customer_name", "site", "building", "floor", "asset_number")

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def fleet_low_rollup(
    snapshots: DataFrame, catalog: Catalog, threshold: int, run_date: date
) -> DataFrame:
    """Count low supplies per customer, with region and country subtotals and a total at depth 0."""
    hierarchy = ["country", "region", "customer_name"]
    levels = F.array_compact(F.array(*catalog.columns))
    devices = latest_snapshots(
        snapshots, [*hierarchy, *catalog.columns], run_date
    ).select(
        *hierarchy,
        "serial_number",
        F.size(levels).alias("readings"),
        F.size(F.filter(levels, lambda level: level < threshold)).alias("low"),
    )
    # A rollup over empty input has no grand total, so add a zero-valued row to guarantee one.
    zero_row = single_row_df(snapshots.sparkSession).selectExpr(
        "0 AS readings", "0 AS low"
    )
    totals = (
        devices.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*hierarchy)
        .agg(
            (len(hierarchy) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("serial_number").alias("devices"),
            F.sum("readings").alias("readings"),
            F.sum("low").alias("low_supplies"),
            F.count_if(F.col("low") > 0).alias("low_devices"),
        )
    )
    return totals.filter("devices > 0 OR depth = 0").select(
        "depth",
        *hierarchy,
        "devices",
        "readings",
        "low_supplies",
        "low_devices",
        F.try_divide("low_supplies", "readings").alias("low_share"),
    )


def customer_urgent_supplies(
    snapshots: DataFrame,
    catalog: Catalog,
    threshold: int,
    run_date: date,
    top_k: int = 10,
) -> DataFrame:
    """Return each customer's ``top_k`` lowest low supplies and total number of ``candidates``.

    The count is aggregated separately so that the window remains a plain top-k. Spark then applies
    the limit in each task before the shuffle, avoiding a full sort of the largest customer's rows.
    """
    latest = latest_snapshots(
        snapshots, ["customer_name", "site", *catalog.columns], run_date
    )
    low_supplies = unpivot_levels(latest, catalog).filter(
        F.col("level").between(0, threshold - 1)
    )
    urgency_window = Window.partitionBy("customer_name").orderBy("level", *SUPPLY_KEY)
    ranked = low_supplies.select(
        "customer_name",
        F.row_number().over(urgency_window).alias("position"),
        *SUPPLY_KEY,
        "site",
        "level",
    )
    counts = low_supplies.groupBy("customer_name").agg(F.count("*").alias("candidates"))
    most_urgent = ranked.filter(F.col("position") <= top_k)
    return lookup(most_urgent, counts, ["customer_name"], match_nulls=True)


def untracked_supply_lows(
    snapshots: DataFrame, catalog: Catalog, threshold: int, run_date: date
) -> DataFrame:
    """Count low devices per model for each level column that is not in the catalog."""
    untracked_cols = catalog.untracked_columns
    identity_catalog = Catalog({name: name for name in untracked_cols or LEVEL_COLUMNS})
    latest = latest_snapshots(
        snapshots, ["product_model_name", *identity_catalog.columns], run_date
    )
    return (
        extract_readings(latest, identity_catalog)
        .filter(F.lit(bool(untracked_cols)))
        .groupBy("product_model_name", F.col("goods_type").alias("level_column"))
        .agg(
            F.count("*").alias("devices"),
            F.count_if(is_low("level", threshold)).alias("low_devices"),
            F.count_if(F.col("level") == 0).alias("empty_devices"),
        )
    )


def device_location_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's customer, location and asset tag."""
    device_window = Window.partitionBy("serial_number").orderBy("report_date")
    full_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location = F.struct(*LOCATION_COLUMNS)
    location_changes = (
        daily_snapshots(snapshots, LOCATION_COLUMNS)
        .withColumns(
            {
                "moved": ~location.eqNullSafe(F.lag(location).over(device_window)),
                "seen_before": F.lag("report_date").over(device_window),
                "seen_last": F.max("report_date").over(full_window),
            }
        )
        .filter("moved")
    )
    return location_changes.select(
        "serial_number",
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(device_window).alias("valid_to"),
        F.coalesce(F.lead("seen_before").over(device_window), "seen_last").alias(
            "last_seen"
        ),
        *LOCATION_COLUMNS,
    )


def silent_devices(
    status: DataFrame, snapshots: DataFrame, run_date: date, grace_days: int = 7
) -> DataFrame:
    """Tracked devices that never reported, stopped reporting, or only repeat old values."""
    columns = ["customer_name", "report_date", "usage_count_date"]
    devices = attach_device(
        tracked_devices(status), drop_undated(snapshots), columns, run_date, "left"
    )
    last_contact = parse_month_first_date("usage_count_date")
    reason = (
        F.when(F.col("report_date").isNull(), "never_reported")
        .when(F.datediff(F.lit(run_date), "report_date") > grace_days, "not_reporting")
        .when(F.datediff(F.lit(run_date), last_contact) > grace_days, "offline")
    )
    return devices.filter(reason.isNotNull()).select(
        "serial_number",
        reason.alias("reason"),
        "customer_name",
        F.col("report_date").alias("last_report_date"),
        last_contact.alias("last_contact_date"),
    )


def weekly_device_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the snapshot count and a HyperLogLog sketch of devices per week and region."""
    return (
        drop_undated(drop_missing_serials(snapshots))
        .groupBy(week_start("report_date").alias("week_start"), "region")
        .agg(
            F.count("*").alias("snapshots"),
            # Hash first, because HLL sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("serial_number"), _SKETCH_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per week and region, per week, per region and overall."""
    scopes = F.lit(["week_region", "week", "region", "all"])
    zero_row = single_row_df(sketches.sparkSession).selectExpr("0L AS snapshots")
    return (
        sketches.unionByName(zero_row, allowMissingColumns=True)
        .cube("week_start", "region")
        .agg(
            F.get(scopes, F.grouping_id().cast("int")).alias("scope"),
            F.sum("snapshots").alias("snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("devices"),
        )
        .filter("snapshots > 0 OR scope = 'all'")
        .select("scope", "week_start", "region", "snapshots", "devices")
    )


def level_quantiles(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of levels in 0-100, per model and goods type.

    With only 101 possible values, a histogram is mergeable like a sketch, takes less space and
    gives exact quantiles.
    """
    keys = ["product_model_name", "goods_type"]
    valid_levels = unpivot_levels(snapshots, catalog).filter(
        F.col("level").between(0, 100)
    )
    return (
        cumulative_counts(valid_levels.groupBy(*keys, "level").count(), keys, "level")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("readings"),
            *[
                quantile(F.col("level"), percent).alias(f"p{percent}")
                for percent in (10, 50, 90)
            ],
        )
    )
