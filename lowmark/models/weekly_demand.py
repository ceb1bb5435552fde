"""Forecast weekly delivery lines per goods type, for warehouse inventory planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.dates import week_start
from lowmark.operators.constants import single_row_df
from lowmark.operators.snapshots import explode_supplies

_BASELINE_WEEKS = 16
_WARM_UP_WEEKS = 4

# Candidate weights of a week relative to the following week. 1 gives the unweighted mean.
_DISCOUNT_FACTORS = [1.0, 0.95, 0.9, 0.8, 0.6]


def forecast_weekly_demand(
    shipments: DataFrame, catalog: Catalog, first_week: date, horizon: int = 4
) -> DataFrame:
    """Return ``actual_lines``, ``forecast_lines`` and ``mean_lines`` per type and forecast week.

    The forecast covers ``horizon`` weeks and is an exponentially weighted mean of all weeks before
    ``first_week``, a Monday. Each candidate discount factor is backtested from every earlier week,
    and each type uses the largest one whose error is within one standard error of the best. The
    forecast therefore tracks a lasting shift in demand but not a holiday dip. ``mean_lines`` is the
    baseline: the mean of the last 16 weeks.

    Weeks before those 16 are included only if they have an order of any type. Otherwise a single
    mistyped year would add decades of zero demand.
    """
    week = (F.datediff(week_start("order_day"), F.lit(first_week)) / 7).cast("int")
    order_counts = shipments.groupBy("goods_type", week.alias("week")).count()
    week_offsets = F.sequence(F.lit(-_BASELINE_WEEKS), F.lit(horizon - 1))
    recent_weeks = single_row_df(shipments.sparkSession).select(
        F.explode(week_offsets).alias("week")
    )
    earlier_weeks = (
        order_counts.select("week").filter(F.col("week") < -_BASELINE_WEEKS).distinct()
    )
    demand = (
        explode_supplies(recent_weeks.union(earlier_weeks), catalog)
        .join(order_counts, ["goods_type", "week"], "left")
        .select(
            "goods_type", "week", F.coalesce("count", F.lit(0)).alias("actual_lines")
        )
    )
    return (
        demand.filter(F.col("week") >= 0)
        .join(
            _fit_smoothed_levels(demand.filter(F.col("week") < 0), horizon),
            "goods_type",
        )
        .select(
            "goods_type",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            "actual_lines",
            "forecast_lines",
            "mean_lines",
        )
    )


def _fit_smoothed_levels(history: DataFrame, horizon: int) -> DataFrame:
    """Select a discount factor per goods type and return its final smoothed level."""
    series_window = Window.partitionBy("goods_type", "discount").orderBy("week")
    weight = F.pow("discount", -F.col("week"))
    level = F.try_divide(
        *(F.sum(weight * n).over(series_window) for n in (F.col("actual_lines"), 1))
    )
    future_mean = F.avg("actual_lines").over(series_window.rowsBetween(1, horizon))
    is_warmed_up = F.row_number().over(series_window) > _WARM_UP_WEEKS
    backtests = (
        history.withColumn("discount", F.explode(F.lit(_DISCOUNT_FACTORS)))
        .withColumns(
            {"level": level, "miss": F.when(is_warmed_up, F.abs(level - future_mean))}
        )
        .groupBy("goods_type", "discount")
        .agg(
            F.max_by("level", "week").alias("level"),
            F.avg(
                F.when(F.col("week") >= -_BASELINE_WEEKS, F.col("actual_lines"))
            ).alias("mean"),
            F.avg("miss").alias("error"),
            # Standard error. Backtests less than a horizon apart overlap and are not independent.
            (F.stddev("miss") / F.sqrt(F.count("miss") / horizon)).alias("doubt"),
        )
    )
    error_limit = F.min_by(F.col("error") + F.col("doubt"), "error")
    return (
        backtests.withColumn(
            "limit", error_limit.over(Window.partitionBy("goods_type"))
        )
        .groupBy("goods_type")
        .agg(
            F.expr("max_by(level, IF(error <= `limit`, discount, NULL))").alias(
                "forecast_lines"
            ),
            F.max("mean").alias("mean_lines"),
        )
    )


def evaluate(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the 16-week mean baseline."""

    def total_abs_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_lines")))

    totals = forecast.agg(
        F.sum("actual_lines").alias("lines"),
        total_abs_error("forecast_lines").alias("error"),
        total_abs_error("mean_lines").alias("baseline_error"),
    )
    return totals.first().asDict()
