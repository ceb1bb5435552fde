"""Queries that train and apply the machine learning models.

A model's holdout metrics and those of a simple baseline are saved as a table of ``measure`` and
``value`` and exposed as the ``<model>_scores`` view.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.models import (
    goods_type,
    lead_time,
    low_risk,
    usage_profiles,
    weekly_demand,
)
from lowmark.operators.constants import single_row_df
from lowmark.operators.daily_levels import level_steps
from lowmark.operators.deliveries import repaired_shipments
from lowmark.queries.common import THRESHOLD
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import save_report, materialize


def _save_scores(
    spark: SparkSession, model: str, scores: dict[str, float | None]
) -> None:
    score_cols = [
        F.lit(value).cast("double").alias(measure) for measure, value in scores.items()
    ]
    scores_df = (
        single_row_df(spark)
        .select(*score_cols)
        .unpivot([], list(scores), "measure", "value")
    )
    save_report(scores_df, f"{model}_scores")


def predict_goods_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a goods type for every product, training on the names of labeled products."""
    tables = Tables(spark, tables_dir)
    predictions_df = goods_type.predict_goods_type(tables.deliveries(), tables.catalog)
    _save_scores(spark, "goods_type", goods_type.evaluate(predictions_df))
    return predictions_df


def predict_lead_time(
    spark: SparkSession, tables_dir: str, since: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict lead time in days for lines ordered from ``since`` on, training on earlier lines."""
    tables = Tables(spark, tables_dir)
    shipments_df = repaired_shipments(tables.deliveries())
    predictions_df = lead_time.predict_lead_time(
        shipments_df, tables.snapshots(), since
    )
    _save_scores(
        spark, "lead_time", lead_time.evaluate(predictions_df, shipments_df, since)
    )
    return predictions_df


def predict_low_next_week(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    as_of: date = date(2024, 3, 15),
) -> DataFrame:
    """Predict the risk of running low within a week for each supply not yet low on ``as_of``."""
    tables = Tables(spark, tables_dir)
    level_steps_df = level_steps(tables.snapshots(), tables.catalog)
    predictions_df = low_risk.predict_low_next_week(level_steps_df, threshold, as_of)
    _save_scores(spark, "low_risk", low_risk.evaluate(predictions_df))
    return predictions_df


def forecast_weekly_demand(
    spark: SparkSession, tables_dir: str, first_week: date = date(2024, 2, 26)
) -> DataFrame:
    """Forecast delivery lines per goods type for four weeks starting on ``first_week``.

    ``first_week`` is a Monday. The model is trained on the preceding weeks.
    """
    tables = Tables(spark, tables_dir)
    shipments_df = repaired_shipments(tables.deliveries())
    forecast_df = weekly_demand.forecast_weekly_demand(
        shipments_df, tables.catalog, first_week
    )
    forecast_df = materialize(forecast_df, "weekly-forecast")
    _save_scores(spark, "weekly_demand", weekly_demand.evaluate(forecast_df))
    return forecast_df.drop("mean_lines")


def cluster_device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster devices into four usage profiles by their black and colour toner consumption."""
    tables = Tables(spark, tables_dir)
    return usage_profiles.cluster_device_usage(tables.snapshots(), tables.catalog)
