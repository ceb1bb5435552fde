"""Compute the alert state after each of many runs without executing the runs sequentially.

The state machine in ``lowmark.operators.transitions`` has a closed form. A flag depends only on
the level at its own run, and a count is the number of runs since the last reset. Both are window
functions over a grid of supplies and run days, so a backfill shuffles the history twice
regardless of how many runs it covers.

The ``day`` column holds the zero-based index of the run day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import has_increased, is_low, raises_alert, sanitize_level
from lowmark.operators.daily_levels import cumulative_window
from lowmark.operators.skew import with_range_number
from lowmark.operators.snapshots import (
    explode_supplies,
    latest_by_device,
    drop_missing_serials,
    reading_bitmask,
)
from lowmark.schemas import SUPPLY_KEY

_UNIX_EPOCH = date(1970, 1, 1)


def run_dates(schedule: DataFrame) -> list[date]:
    """Return a schedule's sorted distinct dates. With one per day at most, collecting is safe."""
    return sorted(schedule.agg(F.collect_set("run_date")).first()[0])


def run_day_to_date(dates: Sequence[date]) -> Column:
    """Map the ``day`` index to its run date."""
    date_literals = ", ".join(f"DATE'{run_date.isoformat()}'" for run_date in dates)
    return F.expr(f"get(CAST(array({date_literals}) AS array<date>), day)")


def with_first_run_day(
    df: DataFrame, effective_date: Column, dates: Sequence[date]
) -> DataFrame:
    """Add ``day``, the first run day on or after a row's date. Drop rows after the last run day."""
    if not dates:
        return df.withColumn("day", F.lit(0)).limit(0)
    visible_from = F.coalesce(effective_date, F.lit(dates[0]))
    in_range = df.filter(visible_from <= F.lit(dates[-1]))
    boundaries = [(run_date - _UNIX_EPOCH).days + 1 for run_date in dates]
    return with_range_number(in_range, "day", F.unix_date(visible_from), boundaries)


def devices_by_day(
    snapshots: DataFrame,
    catalog: Catalog,
    dates: Sequence[date],
    as_loaded: bool = False,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return each device's state as of each run day, starting on the day it first appears.

    A snapshot is visible on a run day if it is undated or dated on or before that day. With
    ``as_loaded``, it must also have been loaded by then. Each row has the ``ingest_order`` and
    attributes of the latest visible snapshot, plus four arrays in catalog order: ``level`` (from
    that snapshot), ``previous_level`` (from the previous run day), ``last_reading`` (the latest
    non-null level) and ``since`` (the day the supply was first tracked). Spark prunes the
    computation of any unused array.
    """
    effective_date = (
        F.greatest("report_date", "load_date") if as_loaded else F.col("report_date")
    )
    snapshot_struct = F.struct(
        "report_date",
        "ingest_order",
        catalog.array("{cell}").alias("level"),
        *attributes,
    )
    reading_sql = "IF({cell} IS NULL, NULL, struct(report_date, ingest_order, {cell}))"

    # Among a day's snapshots with the same non-null cells, only the latest affects the result.
    visible = with_first_run_day(drop_missing_serials(snapshots), effective_date, dates)
    updates = latest_by_device(
        visible.withColumn("_readings", reading_bitmask(catalog)),
        ["day", "_readings"],
        ["report_date", "ingest_order", *attributes, *catalog.columns],
    )

    # Use running maxima because a late-arriving report can be older than those already loaded.
    device_window = Window.partitionBy("serial_number").orderBy("day")
    over_clause = (
        "OVER (PARTITION BY serial_number ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    running_state = updates.select(
        "serial_number",
        "day",
        F.lead("day", default=len(dates)).over(device_window).alias("until"),
        F.max(snapshot_struct).over(cumulative_window(device_window)).alias("latest"),
        catalog.array("min(IF({cell} IS NULL, NULL, day)) " + over_clause).alias(
            "since"
        ),
        catalog.array("(max(" + reading_sql + ") " + over_clause + ").{cell}").alias(
            "last_reading"
        ),
    )
    end_of_day_state = running_state.filter("day < until")
    intervals = end_of_day_state.withColumn(
        "level_before", F.lag("latest.level").over(device_window)
    )

    # Forward-fill each device's state over the run days until its next update.
    exploded_days = F.posexplode(F.sequence("day", F.col("until") - 1)).alias(
        "age", "run_day"
    )
    previous_level = F.expr("IF(age = 0, level_before, latest.level)")
    return intervals.select("*", exploded_days).select(
        "serial_number",
        F.col("run_day").alias("day"),
        *[f"latest.{name}" for name in ("ingest_order", "level", *attributes)],
        previous_level.alias("previous_level"),
        "last_reading",
        "since",
    )


def with_delivered(devices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``delivered`` to the ``devices_by_day`` output, preserving its partitioning by device."""
    delivered_serials = deliveries.select(F.col("serial").alias("served")).distinct()
    joined = devices.join(
        delivered_serials, F.col("serial_number") == F.col("served"), "left"
    )
    return joined.withColumn("delivered", F.col("served").isNotNull()).drop("served")


def supplies_by_day(
    devices: DataFrame, deliveries: DataFrame, catalog: Catalog
) -> DataFrame:
    """Unpivot ``devices_by_day`` to one row per tracked supply and day, and add ``delivered``."""
    array_columns = ("level", "previous_level", "since")
    supplies = explode_supplies(
        with_delivered(devices, deliveries), catalog, *array_columns
    )
    return supplies.filter(F.col("since").isNotNull())


def _is_flagged_on_day(
    level_column: str, day: Column, threshold: Column | int
) -> Column:
    return is_low(level_column, threshold) & ~(F.col("delivered") & (day == 0))


def is_flagged(threshold: Column | int) -> Column:
    """Return a ``supplies_by_day`` row's flag. Devices with a delivery are exempt on day 0."""
    return _is_flagged_on_day("level", F.col("day"), threshold)


def was_flagged(threshold: Column | int) -> Column:
    """Return the same supply's flag on the previous run day."""
    return _is_flagged_on_day("previous_level", F.col("day") - 1, threshold)


def is_alert(threshold: Column | int) -> Column:
    """Return whether a ``supplies_by_day`` row is on that day's dispatch list."""
    return raises_alert(is_flagged(threshold), was_flagged(threshold))


def replay_alerts(
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog,
    threshold: int,
    dates: Sequence[date],
) -> DataFrame:
    """Return each supply's level, flag and count after one run per date at a fixed threshold."""
    supplies = supplies_by_day(
        devices_by_day(snapshots, catalog, dates), deliveries, catalog
    )
    is_reset = ~was_flagged(threshold) | has_increased(
        "level", sanitize_level("previous_level")
    )
    supply_window = cumulative_window(Window.partitionBy(*SUPPLY_KEY).orderBy("day"))
    last_reset_day = F.max(F.when(is_reset, F.col("day"))).over(supply_window)
    return supplies.select(
        run_day_to_date(dates).alias("run_date"),
        *SUPPLY_KEY,
        "level",
        is_flagged(threshold).cast("int").alias("need_refill"),
        (F.col("day") - last_reset_day).alias("need_refill_count"),
    )
