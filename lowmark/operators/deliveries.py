"""Clean the delivery history and query deliveries per device.

A deliveries DataFrame has the 14 delivery columns and an ``ingest_order`` of any sortable type.
When several lines match, the first one ingested takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.dates import parse_iso_date
from lowmark.operators.skew import lookup, most_frequent
from lowmark.schemas import SUPPLY_KEY


def lead_days() -> Column:
    """Return the days from ``order_day`` to ``arrival_day``; null if negative or either is null."""
    days = F.datediff("arrival_day", "order_day")
    return F.when(days >= 0, days)


def parse_arrive_date(deliveries: DataFrame) -> DataFrame:
    """Add ``deliver_date``, parsed from ``arrive_date``; null if it is missing or invalid."""
    return deliveries.withColumn("deliver_date", parse_iso_date("arrive_date"))


def filter_typed_products(deliveries: DataFrame) -> DataFrame:
    """Keep lines with both a product name and a type, which are used to fill missing types."""
    return deliveries.filter("goods_name IS NOT NULL AND goods_type IS NOT NULL")


def known_goods_types(deliveries: DataFrame) -> DataFrame:
    """Return each product's first non-null type (``known_type``) and its ingest order (``typed_by``)."""
    return (
        filter_typed_products(deliveries)
        .groupBy("goods_name")
        .agg(
            F.min_by("goods_type", "ingest_order").alias("known_type"),
            F.min("ingest_order").alias("typed_by"),
        )
    )


def fill_goods_type(
    deliveries: DataFrame, known_types: DataFrame | None = None
) -> DataFrame:
    """Fill null goods types with the product's known type and flag filled lines as ``repaired``.

    ``known_types`` is derived from ``deliveries`` by default. Existing types are never overwritten,
    so lines that have one (the majority) bypass the join and are not shuffled.
    """
    resolved_types = (
        known_goods_types(deliveries) if known_types is None else known_types
    )
    type_lookup = resolved_types.select(
        "goods_name", F.col("known_type").alias("goods_type")
    )
    has_type = F.col("goods_type").isNotNull()
    typed_df = deliveries.filter(has_type).withColumn("repaired", F.lit(False))
    filled_df = lookup(
        deliveries.filter(~has_type).drop("goods_type"), type_lookup, ["goods_name"]
    )
    return typed_df.unionByName(filled_df.withColumn("repaired", has_type))


def to_shipments(deliveries: DataFrame) -> DataFrame:
    """Add ``serial_number``, ``order_day`` and ``arrival_day`` for joining with supplies."""
    return deliveries.withColumns(
        {
            "serial_number": F.col("serial"),
            "order_day": parse_iso_date("order_date"),
            "arrival_day": parse_iso_date("arrive_date"),
        }
    )


def repaired_shipments(deliveries: DataFrame) -> DataFrame:
    """Fill missing goods types and convert the delivery lines to shipments."""
    return to_shipments(fill_goods_type(deliveries))


def goods_type_map(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each product's fill value for ``goods_type``, with type consistency statistics."""
    type_counts = (
        deliveries.filter(F.col("goods_name").isNotNull())
        .groupBy("goods_name", F.col("goods_type").alias("written"))
        .agg(F.count("*").alias("count"), F.min("ingest_order").alias("first_line"))
    )
    has_type = F.col("written").isNotNull()
    products = type_counts.groupBy("goods_name").agg(
        F.min_by("written", F.when(has_type, F.col("first_line"))).alias("goods_type"),
        most_frequent(F.col("written")).alias("majority_type"),
        F.sum("count").alias("lines"),
        F.sum(F.when(has_type, 0).otherwise(F.col("count"))).alias("untyped_lines"),
        F.count("written").alias("distinct_types"),
    )
    in_catalog = F.coalesce(F.col("goods_type").isin(catalog.goods_types), F.lit(False))
    return products.withColumn("in_catalog", in_catalog)


def lookup_goods_name(supplies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``goods_name`` from each supply's first delivery line, or null if it has none."""
    first_products = deliveries.groupBy(
        F.col("serial").alias("serial_number"), "goods_type"
    ).agg(F.min_by("goods_name", "ingest_order").alias("goods_name"))
    return supplies.join(first_products, SUPPLY_KEY, "left")


def with_delivery_counts(devices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``n``, the device's line count across all types and dates, and ``never_delivered``."""
    line_counts = deliveries.groupBy(F.col("serial").alias("serial_number")).agg(
        F.count("*").alias("n")
    )
    return devices.join(line_counts, "serial_number", "left").withColumns(
        {"n": F.coalesce("n", F.lit(0)), "never_delivered": F.col("n").isNull()}
    )


def exclude_delivered(supplies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep the supplies of devices that never had a delivery of any kind."""
    delivered_serials = deliveries.select(
        F.col("serial").alias("serial_number")
    ).distinct()
    return supplies.join(delivered_serials, "serial_number", "left_anti")


def last_delivery(deliveries: DataFrame, serial: str | None = None) -> DataFrame:
    """Return the latest line to arrive per device, or only for ``serial``. Null dates sort last."""
    serial_filter = (
        F.col("serial").isNotNull() if serial is None else F.col("serial") == serial
    )
    deliver_date = F.col("deliver_date")
    line = F.struct(
        deliver_date.alias("last_deliver_date"),
        "delivery_id",
        "goods_name",
        "goods_type",
    )
    sort_key = F.struct(
        deliver_date.isNull(), -F.unix_date(deliver_date), "ingest_order"
    )
    return (
        parse_arrive_date(deliveries.filter(serial_filter))
        .groupBy("serial")
        .agg(F.min_by(line, sort_key).alias("line"))
        .select("serial", "line.*")
    )
