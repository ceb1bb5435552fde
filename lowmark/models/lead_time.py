"""Predict delivery lead time in days from the goods type, destination and order day."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.functions.dates import working_to_calendar_days, count_working_days
from lowmark.operators.deliveries import lead_days
from lowmark.operators.skew import lookup
from lowmark.operators.snapshots import latest_snapshots
from lowmark.sources.workspace import materialize

_CATEGORICAL_COLUMNS = ["goods_type", "region"]
_NUM_FEATURES = 512

# Back orders take weeks and are unpredictable. Cap labels so they do not inflate every estimate.
_BACK_ORDER_PERCENTILE = 93


def predict_lead_time(
    shipments: DataFrame, snapshots: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return ``actual_days`` and ``predicted_days`` for lines ordered on or after ``cutoff_date``.

    Carriers count working days, and goods type and region each have an additive effect. A ridge
    regression learns those effects from earlier lines, and its predictions are converted to
    calendar days based on the order's weekday.
    """
    with_region = lookup(
        shipments, latest_snapshots(snapshots, ["region"]), ["serial_number"]
    )
    lines = materialize(
        with_region.select(
            "delivery_id",
            "order_day",
            lead_days().alias("actual_days"),
            *_CATEGORICAL_COLUMNS
        ),
        "lead-times",
    )
    order_day = F.col("order_day")
    inference_df = lines.filter(order_day >= F.lit(cutoff_date))
    train_df = lines.filter(
        (order_day < F.lit(cutoff_date)) & F.col("actual_days").isNotNull()
    )
    train_df = train_df.withColumn(
        "label", count_working_days(order_day, F.col("actual_days"))
    )

    label_cap = _percentile(train_df, "label", _BACK_ORDER_PERCENTILE)
    if label_cap is None:
        return inference_df.select(
            "delivery_id", "actual_days", F.lit(0.0).alias("predicted_days")
        )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS, outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LinearRegression(solver="normal", regParam=0.01)
    model = Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumn("label", F.least("label", F.lit(label_cap)))
    )
    predicted_days = working_to_calendar_days(order_day, F.round("prediction")).cast(
        "double"
    )
    return model.transform(inference_df).select(
        "delivery_id", "actual_days", predicted_days.alias("predicted_days")
    )


def evaluate(
    predictions: DataFrame, shipments: DataFrame, cutoff_date: date
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a historical-median baseline."""
    history = shipments.filter(F.col("order_day") < F.lit(cutoff_date)).select(
        lead_days().alias("days")
    )
    prediction_cols = {
        "error": F.col("predicted_days"),
        "baseline_error": F.lit(_percentile(history, "days", 50)),
    }
    errors = [
        F.avg(F.abs(F.col("actual_days") - prediction_cols[name])).alias(name)
        for name in prediction_cols
    ]
    return (
        predictions.agg(F.count("actual_days").alias("lines"), *errors).first().asDict()
    )


def _percentile(df: DataFrame, days_col: str, percent: int) -> float | None:
    """Return the exact percentile. Spark counts each value, which is cheap as days have few values."""
    return df.agg(F.percentile(days_col, percent / 100)).first()[0]
