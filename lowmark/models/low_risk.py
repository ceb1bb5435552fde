"""Predict which healthy supplies will run low within a week, so they can be shipped in advance."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.functions.levels import points_used
from lowmark.operators.daily_levels import cumulative_window
from lowmark.schemas import SUPPLY_KEY
from lowmark.sources.workspace import materialize

# Keeps the logarithm finite for a supply with no usage, in points per day.
_MIN_RATE = 0.05

# Log-odds are rounded to this many decimal places for ranking; equal values count as ties.
_RANKING_DIGITS = 3


def predict_low_next_week(steps: DataFrame, threshold: int, as_of: date) -> DataFrame:
    """Return the ``risk`` and the ``went_low`` outcome for each supply healthy on ``as_of``.

    A logistic regression is trained on every earlier week whose outcome was known by that date,
    using the headroom above the threshold and the usage rate as features. Levels after ``as_of``
    affect only ``went_low``, so they cannot leak into training.
    """
    examples = materialize(
        _build_weekly_examples(steps, threshold, as_of), "low-risk-examples"
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("went_low").cast("int"),
        }
    )
    train_df = examples.filter((F.col("week") < 0) & F.col("went_low").isNotNull())
    inference_df = examples.filter(F.col("week") == 0)

    total, positives = train_df.agg(F.count("*"), F.count_if("went_low")).first()
    if 0 < positives < total:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, predictionCol="risk"
        )
        scored = regression.fit(train_df).transform(inference_df)
    else:
        scored = inference_df.withColumn("risk", F.lit((positives + 1) / (total + 2)))
    return scored.select(*SUPPLY_KEY, "level", "went_low", "risk")


def _build_weekly_examples(steps: DataFrame, threshold: int, as_of: date) -> DataFrame:
    """Build one example per supply for each week it ended healthy. Week 0 ends on ``as_of``."""
    day_offset = F.datediff("report_date", F.lit(as_of))
    level_changed = ~F.col("level").eqNullSafe(F.col("previous_level"))
    weekly_stats = (
        steps.filter(day_offset <= 7)
        .groupBy(*SUPPLY_KEY, F.ceil(day_offset / 7).alias("week"))
        .agg(
            F.max(F.when(day_offset % 7 == 0, F.col("level"))).alias("level"),
            F.min("level").alias("lowest"),
            F.sum(points_used()).alias("points"),
            F.count_if(points_used() > 0).alias("falls"),
            F.sum(F.datediff("report_date", "previous_date")).alias("days"),
            F.max(F.when(level_changed, day_offset)).alias("last_move"),
        )
    )
    supply_window = Window.partitionBy(*SUPPLY_KEY).orderBy("week")

    def usage_per(divisor_col: str, first_week: int) -> Column:
        frame = supply_window.rangeBetween(first_week, 0)
        ratio = F.try_divide(
            F.sum("points").over(frame), F.sum(divisor_col).over(frame)
        )
        return F.coalesce(ratio, F.lit(0))

    rates = [
        usage_per("days", first_week)
        for first_week in (Window.unboundedPreceding, -3, 0)
    ]
    headroom = F.col("level") - threshold + 1
    # A gauge that reports in coarse steps does not reflect usage since its last change.
    days_since_change = F.col("week") * 7 - F.max("last_move").over(
        cumulative_window(supply_window)
    )
    gauge_step = usage_per("falls", Window.unboundedPreceding)
    adjusted_headroom = headroom + F.greatest(
        gauge_step - days_since_change * rates[0], F.lit(0)
    )
    features = [F.log(headroom), F.log(adjusted_headroom), F.log1p(days_since_change)]
    features += [F.log(rate + _MIN_RATE) for rate in rates]
    return weekly_stats.select(
        *SUPPLY_KEY,
        "week",
        "level",
        (F.min("lowest").over(supply_window.rangeBetween(1, 1)) < threshold).alias(
            "went_low"
        ),
        F.array(*features).alias("features"),
    ).filter((F.col("week") <= 0) & (F.col("level") >= threshold))


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC of the risk score and of a baseline that ranks by lowest level.

    Both are computed from score histograms to avoid sorting the individual supplies.
    """
    risk = F.least(F.greatest("risk", F.lit(1e-15)), F.lit(1 - 1e-15))
    scores = F.create_map(
        F.lit("auc"),
        F.round(F.log(risk / (1 - risk)), _RANKING_DIGITS),
        F.lit("baseline_auc"),
        -F.col("level").cast("double"),
    )
    histogram = (
        predictions.select("went_low", F.explode(scores).alias("measure", "score"))
        .groupBy("measure", "score")
        .agg(
            F.count_if("went_low").alias("low"),
            F.count_if(~F.col("went_low")).alias("healthy"),
        )
    )
    score_window = cumulative_window(Window.partitionBy("measure").orderBy("score"))
    negatives_below = F.sum("healthy").over(score_window) - F.col("healthy") / 2
    pair_count = F.sum("low").cast("double") * F.sum("healthy")
    auc_df = (
        histogram.withColumn("outranked", negatives_below)
        .groupBy("measure")
        .agg(F.try_divide(F.sum(F.col("low") * F.col("outranked")), pair_count))
    )
    return {"auc": None, "baseline_auc": None, **dict(auc_df.take(2))}
