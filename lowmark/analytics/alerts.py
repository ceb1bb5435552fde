"""Historical analysis, backtesting and what-if scenarios for the alert rule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import is_low, is_pending
from lowmark.operators.constants import single_row_df
from lowmark.operators.replay import (
    run_day_to_date,
    devices_by_day,
    is_alert,
    supplies_by_day,
    was_flagged,
    with_delivered,
)
from lowmark.operators.snapshots import explode_supplies
from lowmark.operators.transitions import daily_transition, rethreshold_transition
from lowmark.schemas import SUPPLY_KEY


def alert_causes(
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    threshold: int,
    dates: Sequence[date],
) -> DataFrame:
    """Count alerts by customer and cause, separating real lows from sensor-induced repeats."""
    devices = devices_by_day(snapshots, catalog, dates, attributes=["customer_name"])
    cause = (
        F.when(F.col("since") == F.col("day"), "first_seen")
        .when(was_flagged(threshold), "rose_while_low")
        .when(F.col("previous_level").isNull(), "after_missing_reading")
        .when(is_low("previous_level", threshold), "after_suppression")
        .otherwise("went_low")
    )
    return (
        supplies_by_day(devices, deliveries, catalog)
        .filter(is_alert(threshold))
        .groupBy(*SUPPLY_KEY, "customer_name", cause.alias("cause"))
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("level") < 0).alias("negative"),
        )
        .groupBy("customer_name", "cause")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("supplies"),
            F.sum("negative").alias("negative_alerts"),
        )
    )


def threshold_backtest(
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    thresholds: Sequence[int],
    dates: Sequence[date],
) -> DataFrame:
    """Count total and late (already empty) alerts per candidate threshold and goods type.

    The replayed levels do not depend on the threshold, so they are computed once and each
    additional candidate costs one comparison per row.
    """
    candidates = F.explode(F.lit(sorted(set(thresholds)))).alias("threshold")
    supplies = supplies_by_day(
        devices_by_day(snapshots, catalog, dates), deliveries, catalog
    )
    alerts = (
        supplies.filter(F.col("level") < max(thresholds))
        .select("*", candidates)
        .filter(is_alert(F.col("threshold")))
    )
    keys = ["threshold", "goods_type"]
    per_device_or_day = alerts.groupingSets(
        [[*keys, "serial_number"], [*keys, "day"]], *keys, "serial_number", "day"
    ).agg(F.count("*").alias("n"), F.count_if(F.col("level") == 0).alias("empty"))
    is_day_row = F.col("day").isNotNull()
    totals = per_device_or_day.groupBy(*keys).agg(
        F.sum(F.when(is_day_row, F.col("n"))).alias("alerts"),
        F.count("serial_number").alias("devices"),
        F.sum(F.when(is_day_row, F.col("empty"))).alias("empty_alerts"),
        F.max(F.when(is_day_row, F.col("n"))).alias("peak_alerts"),
    )
    key_grid = explode_supplies(
        single_row_df(snapshots.sparkSession).select(candidates), catalog
    )
    return key_grid.join(totals, keys, "left").fillna(0)


def threshold_change_preview(
    supplies: DataFrame,
    current_threshold: int,
    thresholds: Sequence[int],
    run_date: date,
) -> DataFrame:
    """Compare the pending list with the baseline, per candidate threshold and goods type.

    The baseline is a daily run at ``current_threshold``; a candidate equal to it shows no change.
    ``supplies`` holds the status rows of devices with a snapshot, including both level columns.
    """
    threshold = F.col("threshold")
    in_baseline = F.col("usual")
    daily = daily_transition(
        supplies.withColumn("saved", F.struct("*")), current_threshold, run_date
    )
    candidates = F.explode(F.lit(sorted(set(thresholds)))).alias("threshold")
    scenarios = daily.select("saved.*", is_pending().alias("usual"), candidates)
    in_scenario = F.when(threshold == current_threshold, in_baseline).otherwise(
        is_pending()
    )
    return (
        rethreshold_transition(scenarios, threshold, run_date)
        .groupBy("threshold", "goods_type")
        .agg(
            F.count_if(in_scenario).alias("pending"),
            F.count_if(in_scenario & ~in_baseline).alias("added"),
            F.count_if(in_baseline & ~in_scenario).alias("dropped"),
        )
    )


def late_data_corrections(
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    threshold: int,
    dates: Sequence[date],
) -> DataFrame:
    """Return alerts that were ``missed`` or ``spurious`` because of late-arriving reports.

    The history is replayed twice: with all data, and with only the data loaded as of each run. The
    replays are compared per device and day first, so only the few days that differ are unpivoted.
    """
    level_cols = ["level", "previous_level"]
    known_level_cols = [f"known_{name}" for name in level_cols]
    hindsight = with_delivered(devices_by_day(snapshots, catalog, dates), deliveries)
    as_loaded = devices_by_day(snapshots, catalog, dates, as_loaded=True).select(
        "serial_number",
        "day",
        *[F.col(a).alias(b) for a, b in zip(level_cols, known_level_cols)],
    )
    # Force a sort-merge join: Spark's size estimate ignores the arrays and the run days, so it
    # would otherwise broadcast a full history.
    mismatches = hindsight.join(
        as_loaded.hint("merge"), ["serial_number", "day"], "left"
    ).filter("NOT (level <=> known_level AND previous_level <=> known_previous_level)")
    return (
        explode_supplies(mismatches, catalog, *level_cols, *known_level_cols)
        .withColumns(
            {"hindsight_level": F.col("level"), "deserved": is_alert(threshold)}
        )
        .withColumns({a: F.col(b) for a, b in zip(level_cols, known_level_cols)})
        .filter(F.col("deserved") != is_alert(threshold))
        .select(
            run_day_to_date(dates).alias("run_date"),
            *SUPPLY_KEY,
            F.when(F.col("deserved"), "missed")
            .otherwise("spurious")
            .alias("correction"),
            "known_level",
            "hindsight_level",
        )
    )
