"""Queries that replay the alert rules over the full history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lowmark.analytics import alerts
from lowmark.operators import daily_levels, replay
from lowmark.queries.common import CANDIDATE_THRESHOLDS, THRESHOLD
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import new_workspace_path, write_table


def _apply_over_run_dates(
    transform: Callable[..., DataFrame], tables: Tables, threshold: int | Sequence[int]
) -> DataFrame:
    run_dates = replay.run_dates(tables.read("run_schedule"))
    return transform(
        tables.snapshots(), tables.deliveries(), tables.catalog, threshold, run_dates
    )


def replay_alerts(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Backfill a table with each supply's state after each run date, using a fixed threshold."""
    states = _apply_over_run_dates(
        replay.replay_alerts, Tables(spark, tables_dir), threshold
    )
    return write_table(states, output or new_workspace_path(spark, "alert-states"))


def alert_causes(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Count alerts by customer and cause."""
    return _apply_over_run_dates(
        alerts.alert_causes, Tables(spark, tables_dir), threshold
    )


def threshold_backtest(
    spark: SparkSession,
    tables_dir: str,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the total and late dispatches that each candidate threshold would have produced."""
    return _apply_over_run_dates(
        alerts.threshold_backtest, Tables(spark, tables_dir), thresholds
    )


def late_data_corrections(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Return the alerts that late-arriving or corrected reports would have added or prevented."""
    return _apply_over_run_dates(
        alerts.late_data_corrections, Tables(spark, tables_dir), threshold
    )


def falling_level_alerts(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Evaluate each daily reading with the legacy rule, which flags low levels that decreased."""
    tables = Tables(spark, tables_dir)
    return daily_levels.falling_level_alerts(
        tables.snapshots(), tables.catalog, threshold
    )
