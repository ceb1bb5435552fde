"""Data quality checks for sheets, report feeds and persisted state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.cells import cell_at, cell_number, cell_text
from lowmark.functions.text import normalize_header
from lowmark.operators.admission import keyed
from lowmark.operators.constants import single_row_df
from lowmark.operators.sheets import (
    HEADER_ROW,
    LEVEL_SHEET_LAYOUT,
    filter_level_data_rows,
)
from lowmark.operators.skew import lookup, most_frequent
from lowmark.operators.snapshots import reported_supplies
from lowmark.schemas import DEVICE_ATTRIBUTES, LEVEL_COLUMNS, SNAPSHOT_KEY, SUPPLY_KEY

# Source sheets use the header "Level" for the building floor column.
_EXPECTED_HEADER = ["level" if name == "floor" else name for name in LEVEL_SHEET_LAYOUT]


def _count_rows_where(condition: Column) -> Column:
    """Sum the ``count`` column over pre-aggregated rows that match ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def sheet_header_drift(rows: DataFrame) -> DataFrame:
    """Return level sheet headers that differ from the layout, with their expected positions.

    Cells are mapped by position, so schema drift would silently load values into the wrong columns.
    """
    headers = rows.filter(F.col("row_idx") == HEADER_ROW).select("file_name", "cells")
    files = rows.select("file_name").distinct().join(headers, "file_name", "left")
    width = F.greatest(F.array_size("cells"), F.lit(len(_EXPECTED_HEADER)))
    expected_names = F.lit(_EXPECTED_HEADER)
    index = F.col("position") - 1
    cells = files.withColumn("position", F.explode(F.sequence(F.lit(1), width))).select(
        "file_name",
        "position",
        F.get(expected_names, index).alias("expected"),
        F.nullif(cell_at(index), F.lit("")).alias("found"),
    )
    actual_name = normalize_header(F.col("found"))
    return cells.filter(~actual_name.eqNullSafe(F.col("expected"))).withColumn(
        "belongs_at",
        F.nullif(F.array_position(expected_names, actual_name).cast("int"), F.lit(0)),
    )


def level_cell_profile(rows: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and in-range raw cells per level column.

    Cells are grouped by text first, so each distinct value is parsed only once.
    """
    columns = F.posexplode(F.lit(list(LEVEL_COLUMNS))).alias("index", "level_column")
    cell = cell_text(cell_at(F.col("index") + len(DEVICE_ATTRIBUTES)))
    value_counts = (
        filter_level_data_rows(rows)
        .select("cells", columns)
        .groupBy("level_column", cell.alias("text"))
        .count()
        .withColumn("level", cell_number(F.col("text")))
    )
    all_level_columns = single_row_df(rows.sparkSession).select(columns).drop("index")
    text, level = F.col("text"), F.col("level")
    is_unparseable = text.isNotNull() & level.isNull()
    return (
        value_counts.unionByName(all_level_columns, allowMissingColumns=True)
        .groupBy("level_column")
        .agg(
            _count_rows_where(text.isNull()).alias("absent"),
            _count_rows_where(is_unparseable).alias("stray"),
            _count_rows_where(level < 0).alias("negative"),
            _count_rows_where(level > 100).alias("over_100"),
            _count_rows_where(level.between(0, 100)).alias("in_range"),
            most_frequent(F.when(is_unparseable, text)).alias("top_stray"),
        )
    )


def report_feed_quality(snapshots: DataFrame) -> DataFrame:
    """Count late, duplicate and invalid report rows, and missing report days, per customer.

    A customer's duplicate count is its number of rows with a complete key minus the number of keys
    it sent first. Both are aggregates, which avoids joining rows to their duplicates.
    """
    has_serial = F.col("serial_number").isNotNull()
    row_counts = snapshots.groupBy(
        "customer_name",
        "report_date",
        "load_date",
        has_serial.alias("has_serial"),
        (has_serial & F.col("report_time").isNotNull()).alias("has_key"),
    ).count()
    delay_days = F.datediff("load_date", "report_date")
    span_days = F.datediff(F.max("report_date"), F.min("report_date")) + 1
    feed_metrics = row_counts.groupBy("customer_name").agg(
        F.sum("count").alias("snapshots"),
        _count_rows_where(F.col("report_date").isNull()).alias("undated"),
        _count_rows_where(~F.col("has_serial")).alias("no_serial"),
        _count_rows_where(delay_days > 0).alias("late"),
        _count_rows_where(delay_days < 0).alias("postdated"),
        _count_rows_where(F.col("has_key")).alias("repeated"),
        F.max(delay_days).alias("max_delay_days"),
        (span_days - F.count_distinct("report_date")).cast("int").alias("missing_days"),
    )
    first_seen_counts = (
        keyed(snapshots)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min_by("customer_name", "ingest_order").alias("customer_name"))
        .groupBy("customer_name")
        .agg(F.count("*").alias("originals"))
    )
    return (
        lookup(feed_metrics, first_seen_counts, ["customer_name"], match_nulls=True)
        .withColumn("repeated", F.col("repeated") - F.coalesce("originals", F.lit(0)))
        .drop("originals")
    )


def state_consistency_audit(
    status: DataFrame,
    stored_levels: DataFrame,
    snapshots: DataFrame,
    catalog: Catalog,
    threshold: int,
    run_date: date,
) -> DataFrame:
    """Reconcile status, stored levels and history, returning one row per supply and ``problem``."""
    reported = reported_supplies(snapshots, catalog).withColumn("reported", F.lit(True))
    levels = stored_levels.withColumnRenamed("last_update_date", "stored_on")
    supplies = status.join(levels, SUPPLY_KEY, "full").join(
        reported, SUPPLY_KEY, "full"
    )

    is_tracked, is_stored, is_reported = (
        F.col(name).isNotNull() for name in ("need_refill", "stored_on", "reported")
    )
    status_date = F.col("last_update_date")
    is_flag_mismatch = (F.col("product_level") < threshold) != (
        F.col("need_refill") == 1
    )
    checks = {
        "unregistered": is_reported & ~is_tracked,
        "never_reported": is_tracked & ~is_reported,
        "no_stored_level": is_tracked & ~is_stored,
        "no_status": is_stored & ~is_tracked,
        "stale": is_tracked
        & (status_date.isNull() | (status_date < F.lit(run_date - timedelta(days=1)))),
        "flag_mismatch": (status_date == F.col("stored_on")) & is_flag_mismatch,
    }
    problems = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in checks.items()])
    )
    return supplies.select(*SUPPLY_KEY, F.explode(problems).alias("problem"))
