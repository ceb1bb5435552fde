"""Product demand and delivery lead time reports for purchasing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowmark.analytics.consumption import PEER_GROUP_COLUMNS
from lowmark.operators.deliveries import to_shipments, lead_days
from lowmark.operators.skew import cumulative_counts, lookup, quantile
from lowmark.operators.snapshots import latest_snapshots


def delivery_lead_times(shipments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile lead time per region and goods type."""
    keys = ["region", "goods_type"]
    with_region = lookup(
        shipments, latest_snapshots(snapshots, ["region"]), ["serial_number"]
    )
    histogram = with_region.groupBy(*keys, lead_days().alias("days")).count()
    return (
        cumulative_counts(histogram, keys, "days")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("lines"),
            F.max("total").alias("usable_lines"),
            F.try_divide(F.sum(F.col("days") * F.col("count")), F.max("total")).alias(
                "mean_days"
            ),
            quantile(F.col("days"), 50).alias("median_days"),
            quantile(F.col("days"), 90).alias("p90_days"),
        )
    )


def reorder_points(
    rates: DataFrame, shipments: DataFrame, percentile: int = 90
) -> DataFrame:
    """Compute the reorder level needed to avoid running empty, per model and goods type.

    The reorder level is the consumption rate (from ``consumption_rates``) multiplied by the goods
    type's lead time, both taken at ``percentile`` to cover heavy usage during a slow delivery. It
    is null for goods types with no valid lead time.
    """
    rate_quantiles = (
        cumulative_counts(
            rates.groupBy(*PEER_GROUP_COLUMNS, "rate").count(),
            PEER_GROUP_COLUMNS,
            "rate",
        )
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            F.sum("count").alias("supplies"),
            quantile(F.col("rate"), percentile).alias("rate"),
        )
    )
    lead_histogram = shipments.groupBy("goods_type", lead_days().alias("days")).count()
    lead_quantiles = (
        cumulative_counts(lead_histogram, ["goods_type"], "days")
        .groupBy("goods_type")
        .agg(quantile(F.col("days"), percentile).alias("lead_days"))
    )
    reorder_level = F.ceil(F.col("rate") * F.col("lead_days"))
    return lookup(rate_quantiles, lead_quantiles, ["goods_type"]).withColumn(
        "reorder_level", reorder_level
    )


def monthly_product_demand(deliveries: DataFrame) -> DataFrame:
    """Sum units ordered per product and month, with their rank and month-over-month change.

    Ranks are computed from a histogram of unit totals, which avoids sorting a month's long tail of
    manually entered product names in a single task.
    """
    orders = to_shipments(deliveries).filter(
        "goods_name IS NOT NULL AND order_day IS NOT NULL"
    )
    monthly = orders.groupBy(
        F.trunc("order_day", "month").alias("order_month"), "goods_name"
    ).agg(
        F.count("*").alias("lines"),
        F.count_distinct("serial").alias("devices"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
    )
    histogram = monthly.groupBy("order_month", "units").count()
    ranks = cumulative_counts(histogram, ["order_month"], "units").selectExpr(
        "order_month", "units", "CAST(total - at_most + 1 AS int) AS units_rank"
    )
    previous_month_window = (
        Window.partitionBy("goods_name")
        .orderBy(F.year("order_month") * 12 + F.month("order_month"))
        .rangeBetween(-1, -1)
    )
    previous_units = F.coalesce(F.sum("units").over(previous_month_window), F.lit(0))
    ranked = lookup(monthly, ranks, ["order_month", "units"])
    return ranked.withColumn("units_change", F.col("units") - previous_units)


def top_products(deliveries: DataFrame, one_in: int = 100) -> DataFrame:
    """Return exact counts for products on at least ``1 / one_in`` of the lines that name a product.

    The first pass builds a mergeable frequent-items sketch with ``2 * one_in`` counters per task,
    which has no false negatives at that frequency. The second pass counts the candidates exactly
    and puts all other names in one group. The long tail is never shuffled, and the sketch size
    bounds all downstream work.
    """
    product_names = deliveries.select("goods_name").filter(
        F.col("goods_name").isNotNull()
    )
    candidates = product_names.freqItems(["goods_name"], 1 / (2 * one_in)).first()[0]
    candidate = F.when(F.col("goods_name").isin(candidates), F.col("goods_name"))
    counts = product_names.groupBy(candidate.alias("goods_name")).agg(
        F.count("*").alias("lines")
    )
    summary = counts.agg(
        F.collect_list(F.struct("goods_name", "lines")).alias("counts"),
        F.sum("lines").alias("total_lines"),
    )
    return summary.select(F.inline("counts"), "total_lines").filter(
        F.col("goods_name").isNotNull()
        & (F.col("lines") * one_in >= F.col("total_lines"))
    )
