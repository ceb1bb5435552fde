"""Compare deliveries with supply levels to find missing, late, early and duplicate shipments.

``shipments`` is the output of ``lowmark.operators.deliveries.repaired_shipments`` and ``steps``
is the output of ``lowmark.operators.daily_levels.level_steps``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import is_low, is_replacement
from lowmark.operators.daily_levels import (
    levels_as_of,
    cumulative_window,
    supply_timeline_window,
)
from lowmark.operators.report import pending_dispatch
from lowmark.operators.skew import (
    lookup_as_of,
    lookup,
    most_frequent,
    with_previous_row,
)
from lowmark.operators.snapshots import latest_snapshots, unpivot_levels
from lowmark.schemas import SUPPLY_KEY
from lowmark.sources.workspace import materialize

# Number of days for which an order is considered to cover a low supply.
COVER_DAYS = 60


def low_without_delivery(
    snapshots: DataFrame,
    shipments: DataFrame,
    catalog: Catalog,
    threshold: int,
    run_date: date,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Return supplies that are currently low and have no recent order. Requires no saved state."""
    latest = latest_snapshots(
        snapshots, ["customer_name", "site", *catalog.columns], run_date
    )
    last_orders = (
        shipments.filter(F.col("order_day") <= F.lit(run_date))
        .groupBy(*SUPPLY_KEY)
        .agg(F.max("order_day").alias("last_order_day"))
    )
    days_since_order = F.datediff(F.lit(run_date), "last_order_day")
    return (
        unpivot_levels(latest, catalog)
        .filter(is_low("level", threshold))
        .join(last_orders, SUPPLY_KEY, "left")
        .filter(days_since_order.isNull() | (days_since_order > cover_days))
        .select(*SUPPLY_KEY, "level", "customer_name", "site", "last_order_day")
    )


def site_pick_list(
    status: DataFrame, snapshots: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Build one shipment per site with pending supplies, addressed to its latest known contact.

    ``items`` is the packing list. It holds one short label per currently pending supply, so it
    grows with the size of a site but not with its history.
    """
    site_key = ["customer_name", "site"]
    device_sites = latest_snapshots(snapshots, site_key, run_date)
    label = F.concat_ws(":", *SUPPLY_KEY)
    pick_lists = (
        pending_dispatch(status)
        .groupBy("serial_number")
        .agg(F.collect_list(label).alias("labels"))
        .join(device_sites, "serial_number")
        .groupBy(*site_key)
        .agg(
            F.sum(F.size("labels")).alias("supplies"),
            F.count("*").alias("devices"),
            F.sort_array(F.flatten(F.collect_list("labels"))).alias("items"),
        )
    )
    contact_fields = ["address", "goods_receiver_name", "goods_receiver_phone"]
    contacts = (
        deliveries.filter(F.col("address").isNotNull())
        .groupBy(F.col("serial").alias("serial_number"))
        .agg(F.max(F.struct("ingest_order", *contact_fields)).alias("contact"))
        .join(device_sites, "serial_number")
        .groupBy(*site_key)
        .agg(F.max("contact").alias("contact"))
    )
    joined = lookup(pick_lists, contacts, site_key, match_nulls=True)
    return joined.select(
        *pick_lists.columns, *[f"contact.{name}" for name in contact_fields]
    )


def alert_fulfilment(
    steps: DataFrame, shipments: DataFrame, threshold: int, within_days: int = 14
) -> DataFrame:
    """Match each low-level event to the first order within ``within_days``, with its lead times."""
    became_low = is_low("level", threshold) & ~is_low("previous_level", threshold)
    alerts = steps.filter(became_low).select(
        *SUPPLY_KEY, F.col("report_date").alias("low_date")
    )
    orders = (
        shipments.filter("serial_number IS NOT NULL AND order_day IS NOT NULL")
        .groupBy(*SUPPLY_KEY, "order_day")
        .agg(
            F.min_by("delivery_id", "ingest_order").alias("delivery_id"),
            F.min_by("arrival_day", "ingest_order").alias("arrival_day"),
        )
    )
    days_to_order = F.datediff("order_day", "low_date")
    order_cols = {
        "delivery_id": F.col("delivery_id"),
        "days_to_order": days_to_order,
        "days_to_arrival": F.datediff("arrival_day", "low_date"),
    }
    return lookup_as_of(
        alerts, orders, SUPPLY_KEY, "low_date", "order_day", forward=True
    ).select(
        *alerts.columns,
        *[
            F.when(days_to_order <= within_days, order_cols[name]).alias(name)
            for name in order_cols
        ],
    )


def duplicate_shipments(
    steps: DataFrame, shipments: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Return order lines placed before the supply's previous shipment was installed."""
    orders = shipments.select("delivery_id", *SUPPLY_KEY, "order_day").dropna()
    orders = materialize(orders, "orders")
    replacements = steps.filter(is_replacement()).select(*SUPPLY_KEY, "report_date")
    last_replacements = lookup_as_of(
        orders, replacements, SUPPLY_KEY, "order_day", "report_date"
    )
    days_apart = F.datediff("order_day", "previous.order_day")
    with_previous = with_previous_row(orders, SUPPLY_KEY, "order_day", "delivery_id")
    return (
        lookup(
            with_previous.filter(days_apart <= cover_days),
            last_replacements,
            [*SUPPLY_KEY, "order_day"],
        )
        .filter("report_date IS NULL OR report_date <= previous.order_day")
        .select(
            "delivery_id",
            F.col("serial_number").alias("serial"),
            "goods_type",
            F.col("previous.delivery_id").alias("previous_delivery_id"),
            days_apart.alias("days_apart"),
        )
    )


def level_at_order(
    snapshots: DataFrame, shipments: DataFrame, catalog: Catalog, threshold: int
) -> DataFrame:
    """Join each order line to its daily level as of the order date and flag premature orders."""
    orders = shipments.select("delivery_id", *SUPPLY_KEY, "order_day")
    lookup_keys = orders.withColumnRenamed("order_day", "day")
    levels = levels_as_of(snapshots, lookup_keys, catalog)
    # Force a sort-merge join: Spark underestimates the size of unpivoted rows and could otherwise
    # broadcast them.
    order_levels = levels.withColumnRenamed("day", "order_day").hint("merge")
    return lookup(orders, order_levels, [*SUPPLY_KEY, "order_day"]).select(
        "delivery_id",
        F.col("serial_number").alias("serial"),
        "goods_type",
        "order_day",
        "level",
        "level_date",
        (F.col("level") >= threshold).alias("premature"),
    )


def spare_stock_on_site(
    steps: DataFrame, shipments: DataFrame, run_date: date
) -> DataFrame:
    """Estimate the unused spares for each device as units delivered minus units installed.

    A replacement at zero stock is ``uncovered``: the cartridge came from another source. The
    uncovered count equals the largest deficit in the running balance, so no iteration is needed.
    """
    arrivals = (
        shipments.filter(F.col("quantity") > 0)
        .select(*SUPPLY_KEY, F.col("arrival_day").alias("report_date"), "quantity")
        .dropna()
        .withColumn("fitted", F.lit(0))
    )
    replacements = steps.filter(is_replacement()).select(
        *SUPPLY_KEY, "report_date", F.lit(0).alias("quantity"), F.lit(1).alias("fitted")
    )
    balance = F.sum(F.col("quantity") - F.col("fitted")).over(
        cumulative_window(supply_timeline_window())
    )
    return (
        arrivals.unionByName(replacements)
        .filter(F.col("report_date") <= F.lit(run_date))
        .groupBy(*SUPPLY_KEY, "report_date")
        .agg(F.sum("quantity").alias("quantity"), F.sum("fitted").alias("fitted"))
        .withColumn("balance", balance)
        .groupBy(*SUPPLY_KEY)
        .agg(
            F.sum("quantity").alias("delivered_units"),
            F.sum("fitted").alias("replacements"),
            F.greatest(-F.min("balance"), F.lit(0)).alias("uncovered"),
        )
        .withColumn("spare_units", F.expr("delivered_units - replacements + uncovered"))
    )


def suggest_goods_name(
    status: DataFrame, shipments: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Suggest a product for each supply with a null ``goods_name``.

    Uses the first product shipped to the device, falling back to the most frequent for its model.
    """
    models = latest_snapshots(snapshots, ["product_model_name"])
    model_key = ["product_model_name", "goods_type"]
    products = (
        shipments.filter(F.col("goods_name").isNotNull())
        .groupBy(*SUPPLY_KEY, "goods_name")
        .agg(F.count("*").alias("count"), F.min("ingest_order").alias("first_line"))
    )
    by_device = products.groupBy(*SUPPLY_KEY).agg(
        F.min_by("goods_name", "first_line").alias("device")
    )
    by_model = (
        lookup(products, models, ["serial_number"], "inner")
        .groupBy(*model_key, "goods_name")
        .agg(F.sum("count").alias("count"))
        .groupBy(*model_key)
        .agg(most_frequent(F.col("goods_name")).alias("model"))
    )
    unnamed = status.filter(F.col("goods_name").isNull()).join(
        models, "serial_number", "left"
    )
    basis = F.when(F.col("device").isNotNull(), "device").when(
        F.col("model").isNotNull(), "model"
    )
    return lookup(
        unnamed.join(by_device, SUPPLY_KEY, "left"), by_model, model_key
    ).select(
        *SUPPLY_KEY,
        F.coalesce("device", "model").alias("suggested_name"),
        basis.alias("basis"),
    )
