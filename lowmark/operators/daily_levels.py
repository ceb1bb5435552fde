"""Transform the level history into one time series per supply.

A device's *daily snapshot* is the last one ingested for a report date, and a *daily level* is a
reading in it that is a valid percentage, not an error code such as -2 or 255.

Snapshots are first deduplicated by device and date, which spreads a heavily skewed device over
many tasks. After that each device has at most one row per day, so windows partitioned by device
are safe. Previous readings are computed before the snapshots are unpivoted, so one row per device
and day is shuffled and sorted, rather than one per supply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.operators.sizing import repartition_by_keys, estimate_task_count
from lowmark.operators.snapshots import (
    drop_undated,
    explode_supplies,
    filter_non_null_levels,
    latest_by_device,
    drop_missing_serials,
)
from lowmark.schemas import SUPPLY_KEY

_STEP_COLUMNS = ("level", "previous_level", "previous_date")
_LEVELS_PER_WORD = 8


def supply_timeline_window() -> WindowSpec:
    """Return a window partitioned by supply and ordered by report date."""
    return Window.partitionBy(*SUPPLY_KEY).orderBy("report_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest snapshot per device and date, partitioned by device."""
    return latest_by_device(
        drop_undated(drop_missing_serials(snapshots)), ["report_date"], columns
    )


def level_steps(
    snapshots: DataFrame, catalog: Catalog, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return every daily ``level`` with the given attributes of its snapshot.

    ``previous_level`` and ``previous_date`` come from the supply's preceding daily level,
    regardless of any gap in dates. The result is partitioned by device.
    """
    daily_df = _unpack_levels(
        _pack_daily_levels(snapshots, catalog, attributes), catalog
    )
    return _explode_steps(daily_df, catalog)


def levels_as_of(
    snapshots: DataFrame, device_days: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each supply's latest daily ``level`` and ``level_date`` as of the requested days.

    ``device_days`` has ``serial_number`` and ``day`` columns. To perform the as-of join, each
    distinct pair is unioned with the daily snapshots as a placeholder row sorted at the end of that
    day, and the previous readings of that row are returned.
    """
    lookup_keys = device_days.select("serial_number", "day").dropna().distinct()
    combined = _pack_daily_levels(snapshots, catalog).unionByName(
        lookup_keys.withColumn("report_date", F.col("day")), allowMissingColumns=True
    )
    daily_df = _unpack_levels(
        repartition_by_keys(combined, estimate_task_count(combined), "serial_number"),
        catalog,
    )
    with_previous = _with_previous_readings(
        daily_df, catalog, "report_date, day NULLS FIRST"
    )
    return (
        explode_supplies(
            with_previous.filter(F.col("day").isNotNull()), catalog, *_STEP_COLUMNS
        )
        .filter(F.col("previous_level").isNotNull())
        .selectExpr(
            *SUPPLY_KEY, "day", "previous_level AS level", "previous_date AS level_date"
        )
    )


def falling_level_alerts(
    snapshots: DataFrame, catalog: Catalog, threshold: int
) -> DataFrame:
    """Apply the legacy alert rule to every raw daily reading.

    The rule flags a level that has dropped and is at or below the threshold, unless the previous
    reading was flagged. In a consecutive run of such readings it therefore flags every other one.
    """
    steps = _explode_steps(daily_snapshots(snapshots, catalog.columns), catalog)
    numbered = steps.withColumns(
        {
            "delta": F.col("level").cast("bigint") - F.col("previous_level"),
            "position": F.row_number().over(supply_timeline_window()),
        }
    )
    is_low_and_falling = (F.col("level") <= threshold) & (F.col("delta") < 0)
    run_boundary = F.when(is_low_and_falling, None).otherwise(F.col("position"))
    position_in_run = F.col("position") - F.max(run_boundary).over(
        cumulative_window(supply_timeline_window())
    )
    return numbered.select(
        *SUPPLY_KEY,
        "report_date",
        "level",
        "delta",
        (position_in_run % 2).alias("need_refill"),
    )


def _explode_steps(daily_df: DataFrame, catalog: Catalog) -> DataFrame:
    steps = _with_previous_readings(daily_df, catalog, "report_date")
    return filter_non_null_levels(explode_supplies(steps, catalog, *_STEP_COLUMNS))


def _with_previous_readings(
    daily_df: DataFrame, catalog: Catalog, order_by: str
) -> DataFrame:
    """Replace the level columns with the array columns listed in ``_STEP_COLUMNS``."""
    over_clause = (
        f" OVER (PARTITION BY serial_number ORDER BY {order_by}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    array_cols = {
        "level": catalog.array("{cell}"),
        "previous_level": catalog.array("last({cell}, true)" + over_clause),
        "previous_date": catalog.array(
            "max(IF({cell} IS NULL, NULL, report_date))" + over_clause
        ),
    }
    return daily_df.withColumns(array_cols).drop(*catalog.columns)


def _words(catalog: Catalog) -> dict[str, list[str]]:
    """Map each packed 64-bit column to the level columns it holds, least significant byte first."""
    offsets = range(0, len(catalog.columns), _LEVELS_PER_WORD)
    return {
        f"_word{offset}": catalog.columns[offset : offset + _LEVELS_PER_WORD]
        for offset in offsets
    }


def _pack_daily_levels(
    snapshots: DataFrame, catalog: Catalog, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return daily snapshots packed to one byte per level: 0 if null or invalid, else level + 1.

    Spark uses eight bytes per column, plus another eight in a ``max_by`` aggregation buffer.
    Packing greatly reduces the row width in both shuffles of the full history.
    """
    byte_template = (
        "IF({cell} >= 0 AND {cell} <= 100, shiftleft({cell} + 1L, {bit}), 0L)"
    )
    packed_cols = {
        word: F.expr(
            " | ".join(
                byte_template.format(cell=column, bit=8 * i)
                for i, column in enumerate(columns)
            )
        )
        for word, columns in _words(catalog).items()
    }
    return daily_snapshots(
        snapshots.withColumns(packed_cols), [*attributes, *packed_cols]
    )


def _unpack_levels(packed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Restore the level columns. Call this after the rows have been partitioned by device."""
    level_cols = {
        column: F.expr(f"nullif(int(shiftright({word}, {8 * i}) & 255), 0) - 1")
        for word, columns in _words(catalog).items()
        for i, column in enumerate(columns)
    }
    return packed_df.withColumns(level_cols).drop(*_words(catalog))
