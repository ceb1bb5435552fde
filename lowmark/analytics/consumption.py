"""Supply consumption and replacement metrics derived from daily levels.

``steps`` is the output of ``lowmark.operators.daily_levels.level_steps``. It is already partitioned
by device, so the per-supply windows and aggregations below need no additional shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowmark.functions.levels import is_low, is_replacement, points_used
from lowmark.operators.daily_levels import cumulative_window, supply_timeline_window
from lowmark.operators.skew import cumulative_counts, lookup, quantile
from lowmark.schemas import SUPPLY_KEY
from lowmark.sources.workspace import materialize

# Supplies in the same peer group are expected to have similar consumption rates.
PEER_GROUP_COLUMNS = ["product_model_name", "goods_type"]

_MIN_READINGS_FOR_SLOPE = 3


def low_episodes(steps: DataFrame, threshold: int) -> DataFrame:
    """Return each run of consecutive low readings, with the dates it ran empty and recovered."""
    low = is_low("level", threshold)
    was_low = is_low("previous_level", threshold)
    day = F.col("report_date")
    start_date = F.max(F.when(low & ~was_low, day)).over(
        cumulative_window(supply_timeline_window())
    )
    return (
        steps.filter(low | was_low)
        .withColumn("start_date", start_date)
        .groupBy(*SUPPLY_KEY, "start_date")
        .agg(
            F.max(F.when(low, day)).alias("end_date"),
            F.count_if(low).alias("readings"),
            F.min("level").alias("min_level"),
            F.min(F.when(low & (F.col("level") == 0), day)).alias("empty_date"),
            F.max(F.when(~low, day)).alias("recovered_date"),
        )
    )


def refill_events(steps: DataFrame) -> DataFrame:
    """Return each level increase and, for replacements, the previous cartridge's days in use."""
    replacement_date = F.when(is_replacement(), F.col("report_date"))
    prior_rows = supply_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    return steps.filter(F.col("level") > F.col("previous_level")).select(
        *SUPPLY_KEY,
        "report_date",
        "level",
        "previous_date",
        "previous_level",
        is_replacement().alias("is_replacement"),
        F.datediff(replacement_date, F.max(replacement_date).over(prior_rows)).alias(
            "days_in_use"
        ),
    )


def customer_consumption(steps: DataFrame) -> DataFrame:
    """Sum the percentage points used and discarded per customer, month and goods type.

    ``steps`` must include the ``customer_name`` column.
    """
    metric_cols = ("points_used", "replacements", "points_discarded")
    discarded = F.when(is_replacement(), F.col("previous_level")).otherwise(0)
    return (
        steps.filter(F.col("previous_level").isNotNull())
        .withColumn("report_month", F.trunc("report_date", "month"))
        .groupBy(*SUPPLY_KEY, "customer_name", "report_month")
        .agg(
            F.sum(points_used()).alias("points_used"),
            F.count_if(is_replacement()).alias("replacements"),
            F.sum(discarded).alias("points_discarded"),
        )
        .groupBy("customer_name", "report_month", "goods_type")
        .agg(
            F.count("*").alias("devices"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
    )


def days_to_empty(steps: DataFrame) -> DataFrame:
    """Forecast when each supply runs out, using a least-squares fit since its last replacement.

    The sums remain exact integers until the final division, so a flat series has a slope of exactly
    0 rather than a rounding error that would forecast millions of days.
    """
    replacement_date = F.when(is_replacement(), F.col("report_date"))
    current_cycle = steps.withColumn(
        "fitted_on", F.max(replacement_date).over(Window.partitionBy(*SUPPLY_KEY))
    ).filter("fitted_on IS NULL OR report_date >= fitted_on")

    x = F.unix_date("report_date").cast("bigint")
    y = F.col("level")
    n = F.count("*")
    sx, sy, sxx, sxy = (
        F.sum(term).cast("decimal(19,0)") for term in (x, y, x * x, x * y)
    )
    slope = (n * sxy - sx * sy).cast("double") / (n * sxx - sx * sx).cast("double")
    trends = current_cycle.groupBy(*SUPPLY_KEY).agg(
        F.max("report_date").alias("last_date"),
        F.max_by("level", "report_date").alias("level"),
        n.alias("readings"),
        F.when(n >= _MIN_READINGS_FOR_SLOPE, slope).alias("slope"),
    )
    return trends.withColumn(
        "days_left", F.when(F.col("slope") < 0, y / -F.col("slope"))
    )


def consumption_rates(steps: DataFrame, min_readings: int = 7) -> DataFrame:
    """Compute each supply's consumption ``rate`` as ``points`` used divided by ``days`` observed.

    ``steps`` must include ``product_model_name``; each supply takes the model of its latest
    reading. Supplies with fewer than ``min_readings`` readings or no model are excluded.
    """
    return (
        steps.groupBy(*SUPPLY_KEY, "product_model_name")
        .agg(
            F.count("*").alias("readings"),
            F.sum(points_used()).alias("points"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        .groupBy(*SUPPLY_KEY)
        .agg(
            F.max_by("product_model_name", "last_date").alias("product_model_name"),
            F.sum("readings").alias("readings"),
            F.sum("points").alias("points"),
            F.datediff(F.max("last_date"), F.min("first_date")).alias("days"),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & F.col("product_model_name").isNotNull()
        )
        .withColumn("rate", F.try_divide("points", "days"))
    )


def consumption_outliers(
    rates: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Return supplies whose rate exceeds ``factor`` times the median for their model and type.

    The median is computed from a histogram of ``consumption_rates``, which avoids sorting every
    supply of a very common model. Rates are compared as exact fractions.
    """
    rates = materialize(rates, "consumption-rates")
    histogram = rates.groupBy(*PEER_GROUP_COLUMNS, "rate").agg(
        F.count("*").alias("count"),
        F.min("points").alias("points"),
        F.min("days").alias("days"),
    )
    medians = (
        cumulative_counts(histogram, PEER_GROUP_COLUMNS, "rate")
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            quantile(F.struct("rate", "points", "days"), 50).alias("median"),
            F.sum("count").alias("peers"),
        )
        .filter((F.col("peers") >= min_peers) & (F.col("median.points") > 0))
    )
    is_outlier = F.expr("points * median.days") > factor * F.expr(
        "median.points * days"
    )
    return (
        lookup(rates, medians, PEER_GROUP_COLUMNS, "inner")
        .filter(is_outlier)
        .select(
            *SUPPLY_KEY,
            "product_model_name",
            "rate",
            F.col("median.rate").alias("peer_median"),
            "peers",
        )
    )
