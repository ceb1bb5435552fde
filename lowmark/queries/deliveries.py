"""Queries on the delivery history, alone or joined with supply levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lowmark.analytics import consumption, demand, identity, shipments
from lowmark.operators import deliveries
from lowmark.operators.daily_levels import level_steps
from lowmark.operators.status import tracked_devices
from lowmark.plans.ingest import repair_deliveries
from lowmark.queries.common import RUN_DATE, THRESHOLD, create_seeded_store
from lowmark.schemas import SUPPLY_KEY
from lowmark.sources.tables import Tables


def _load_shipments(tables: Tables) -> DataFrame:
    return deliveries.repaired_shipments(tables.deliveries())


def _load_level_steps(tables: Tables) -> DataFrame:
    return level_steps(tables.snapshots(), tables.catalog)


def parse_arrive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each delivery line's raw arrival text and the date parsed from it, if any."""
    parsed_deliveries = deliveries.parse_arrive_date(
        Tables(spark, tables_dir).deliveries()
    )
    return parsed_deliveries.select(
        "delivery_id", "serial", "arrive_date", "deliver_date"
    )


def fill_goods_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing goods types in the stored history from other lines for the same product."""
    with create_seeded_store(
        Tables(spark, tables_dir), "past_delivery_data"
    ).transaction() as transaction:
        delivery_lines = repair_deliveries(transaction)
    return delivery_lines.select(
        "delivery_id", "serial", "goods_name", "goods_type", "repaired"
    )


def goods_type_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the product-to-goods-type mapping used for repairs, including conflicts and gaps."""
    tables = Tables(spark, tables_dir)
    return deliveries.goods_type_map(tables.deliveries(), tables.catalog)


def lookup_goods_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each tracked supply with the first product delivered for it."""
    tables = Tables(spark, tables_dir)
    supplies = tables.read("deliver_status").select(*SUPPLY_KEY)
    return deliveries.lookup_goods_name(
        supplies, deliveries.fill_goods_type(tables.deliveries())
    )


def exclude_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the status rows of devices with no delivery history."""
    tables = Tables(spark, tables_dir)
    return deliveries.exclude_delivered(
        tables.read("deliver_status"), tables.deliveries()
    )


def delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the delivery lines for each tracked device."""
    tables = Tables(spark, tables_dir)
    devices = tracked_devices(tables.read("deliver_status"))
    return deliveries.with_delivery_counts(devices, tables.deliveries())


def last_delivery(
    spark: SparkSession, tables_dir: str, serial: str | None = None
) -> DataFrame:
    """Return the latest delivery for each device, or only for ``serial`` if given."""
    return deliveries.last_delivery(Tables(spark, tables_dir).deliveries(), serial)


def low_without_delivery(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the supplies that are currently low and have no orders in the last 60 days."""
    tables = Tables(spark, tables_dir)
    return shipments.low_without_delivery(
        tables.snapshots(), _load_shipments(tables), tables.catalog, threshold, run_date
    )


def site_pick_list(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group pending supplies into one shipment per customer site, with the last known contact."""
    tables = Tables(spark, tables_dir)
    status = tables.read("deliver_status")
    return shipments.site_pick_list(
        status, tables.snapshots(), tables.deliveries(), run_date
    )


def alert_fulfilment(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Compute the days from each low-level event to the replacement's order and arrival."""
    tables = Tables(spark, tables_dir)
    return shipments.alert_fulfilment(
        _load_level_steps(tables), _load_shipments(tables), threshold
    )


def duplicate_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delivery lines shipped before the previous shipment was installed."""
    tables = Tables(spark, tables_dir)
    return shipments.duplicate_shipments(
        _load_level_steps(tables), _load_shipments(tables)
    )


def level_at_order(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Add the supply level as of the order date to each line, to detect premature shipments."""
    tables = Tables(spark, tables_dir)
    shipment_lines = _load_shipments(tables)
    return shipments.level_at_order(
        tables.snapshots(), shipment_lines, tables.catalog, threshold
    )


def spare_stock_on_site(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the unused spares for each device as arrivals net of observed replacements."""
    tables = Tables(spark, tables_dir)
    return shipments.spare_stock_on_site(
        _load_level_steps(tables), _load_shipments(tables), run_date
    )


def suggest_goods_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a product for each tracked supply that has no goods name."""
    tables = Tables(spark, tables_dir)
    status = tables.read("deliver_status")
    return shipments.suggest_goods_name(
        status, _load_shipments(tables), tables.snapshots()
    )


def match_unknown_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each mistyped delivery serial number to the most likely device."""
    tables = Tables(spark, tables_dir)
    return identity.match_unknown_serials(
        tables.deliveries(), tables.read("consumable_levels")
    )


def delivery_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute delivery lead times in days by region and goods type."""
    tables = Tables(spark, tables_dir)
    return demand.delivery_lead_times(_load_shipments(tables), tables.snapshots())


def reorder_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the level at which to reorder each model's supplies before they run out."""
    tables = Tables(spark, tables_dir)
    steps = level_steps(tables.snapshots(), tables.catalog, ["product_model_name"])
    return demand.reorder_points(
        consumption.consumption_rates(steps), _load_shipments(tables)
    )


def monthly_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate units ordered by product and month, with rank and change."""
    return demand.monthly_product_demand(Tables(spark, tables_dir).deliveries())


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products that account for at least 1% of delivery lines."""
    return demand.top_products(Tables(spark, tables_dir).deliveries())
