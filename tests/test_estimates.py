"""Tests for models and sketches: held-out accuracy, data leakage and edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.models import goods_type, lead_time, low_risk, weekly_demand
from lowmark.operators.daily_levels import level_steps
from lowmark.operators.deliveries import repaired_shipments
from lowmark.operators.snapshots import filter_as_of
from lowmark.queries import fleet, predictions
from lowmark.queries.definitions import prepend_shared_ctes
from lowmark.sources.tables import Tables
from tests.support.frames import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

AS_OF = date(2024, 3, 15)
MARCH_START = date(2024, 3, 1)
MONDAY = date(2024, 2, 26)


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, data_root / "sf0.01")


def run_reference_sql(tables_dir: str, statement: str) -> list[dict]:
    return run_sql(tables_dir, prepend_shared_ctes(statement)).to_pylist()


def test_goods_type_predictions_cover_every_product(spark, tables_dir):
    predicted = predictions.predict_goods_type(spark, tables_dir)
    expected_sql = """
        SELECT goods_name, if(in_catalog, m.goods_type, NULL) AS known_type,
               CASE WHEN NOT in_catalog THEN 'unlabelled'
                    WHEN min(delivery_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split
        FROM goods_type_map m JOIN past_delivery_data USING (goods_name)
        GROUP BY goods_name, in_catalog, m.goods_type"""
    assert_same_rows(
        predicted.drop("predicted_type"), run_reference_sql(tables_dir, expected_sql)
    )
    labels = {row["predicted_type"] for row in collect_dicts(predicted)}
    assert labels <= set(Tables(spark, tables_dir).catalog.goods_types)


def test_goods_type_model_beats_majority_baseline_regardless_of_partitioning(tables):
    predicted = goods_type.predict_goods_type(tables.deliveries(), tables.catalog)
    rows = collect_dicts(predicted)
    test_rows = [row for row in rows if row["split"] == "test"]
    train_label_counts = Counter(
        row["known_type"] for row in rows if row["split"] == "train"
    )
    model_errors = sum(row["known_type"] != row["predicted_type"] for row in test_rows)
    baseline_errors = sum(
        row["known_type"] != train_label_counts.most_common(1)[0][0]
        for row in test_rows
    )

    assert len(test_rows) >= 50 and model_errors * 3 <= baseline_errors
    assert goods_type.evaluate(predicted) == {
        "test_names": len(test_rows),
        "accuracy": pytest.approx(1 - model_errors / len(test_rows)),
        "baseline_accuracy": pytest.approx(1 - baseline_errors / len(test_rows)),
    }
    repartitioned_df = tables.deliveries().repartition(5)
    assert_same_rows(
        goods_type.predict_goods_type(repartitioned_df, tables.catalog), rows
    )


def test_lead_time_predictions_cover_every_recent_delivery(spark, tables_dir):
    predicted = predictions.predict_lead_time(spark, tables_dir)
    expected_sql = """
        SELECT delivery_id,
               if(arrival_day >= order_day, arrival_day - order_day, NULL) AS actual_days
        FROM shipments WHERE order_day >= DATE '2024-03-01'"""
    assert_same_rows(
        predicted.drop("predicted_days"), run_reference_sql(tables_dir, expected_sql)
    )
    assert all(row["predicted_days"] >= 0 for row in collect_dicts(predicted))


def test_lead_time_model_beats_median_baseline_without_leakage(tables):
    shipments = repaired_shipments(tables.deliveries())
    predicted = lead_time.predict_lead_time(shipments, tables.snapshots(), MARCH_START)
    scores = lead_time.evaluate(predicted, shipments, MARCH_START)
    labelled = np.array(
        collect_sorted_tuples(predicted.dropna(), "actual_days", "predicted_days")
    )

    assert scores["error"] == pytest.approx(
        np.abs(labelled[:, 0] - labelled[:, 1]).mean()
    )
    assert scores["lines"] >= 200 and scores["error"] <= 0.8 * scores["baseline_error"]
    masked_arrival = F.when(
        F.col("order_day") < F.lit(MARCH_START), F.col("arrival_day")
    )
    masked_df = shipments.withColumn("arrival_day", masked_arrival).drop(
        "arrive_date", "load_date"
    )
    masked_predictions = lead_time.predict_lead_time(
        masked_df, tables.snapshots(), MARCH_START
    )
    assert_same_rows(masked_predictions.drop("actual_days"), collect_dicts(predicted))


def test_low_risk_predictions_cover_every_supply_at_or_above_threshold(
    spark, tables_dir
):
    predicted = predictions.predict_low_next_week(spark, tables_dir)
    expected_sql = """
        SELECT d.serial_number, d.goods_type, d.level, bool_or(n.level < 30) AS went_low
        FROM daily_levels d
        LEFT JOIN daily_levels n
          ON n.serial_number = d.serial_number AND n.goods_type = d.goods_type
         AND n.report_date - d.report_date BETWEEN 1 AND 7
        WHERE d.report_date = DATE '2024-03-15' AND d.level >= 30
        GROUP BY ALL"""
    assert_same_rows(
        predicted.drop("risk"), run_reference_sql(tables_dir, expected_sql)
    )
    assert all(0 <= row["risk"] <= 1 for row in collect_dicts(predicted))


def test_low_risk_model_beats_level_baseline_without_leakage(tables):
    def predict(snapshots):
        return low_risk.predict_low_next_week(
            level_steps(snapshots, tables.catalog), 30, AS_OF
        )

    def auc(scores: np.ndarray) -> float:
        return (
            np.sign(scores[went_low == 1, None] - scores[went_low == 0]).mean() + 1
        ) / 2

    predicted = predict(tables.snapshots())
    went_low, risk, level = np.array(
        collect_sorted_tuples(predicted.dropna(), "went_low", "risk", "level")
    ).T

    assert went_low.sum() >= 100 and 1 - auc(risk) <= 0.7 * (1 - auc(-level))
    assert risk.mean() == pytest.approx(went_low.mean(), rel=0.25)
    expected_scores = {"auc": auc(risk), "baseline_auc": auc(-level)}
    assert low_risk.evaluate(predicted) == pytest.approx(expected_scores, abs=1e-4)
    columns = ("serial_number", "goods_type", "risk")
    as_of_risks = [
        row[2]
        for row in collect_sorted_tuples(
            predict(filter_as_of(tables.snapshots(), AS_OF)), *columns
        )
    ]
    assert as_of_risks == pytest.approx(
        [row[2] for row in collect_sorted_tuples(predicted, *columns)], abs=1e-9
    )


def test_forecast_covers_every_goods_type_and_week(spark, tables_dir):
    forecast = predictions.forecast_weekly_demand(spark, tables_dir)
    expected_sql = """
        SELECT w.goods_type, week_start, count(delivery_id) AS actual_lines
        FROM (SELECT goods_type, DATE '2024-02-26' + unnest([0, 7, 14, 21]) AS week_start
              FROM supply_catalog) w
        LEFT JOIN shipments s
          ON s.goods_type = w.goods_type AND order_day - week_start BETWEEN 0 AND 6
        GROUP BY ALL"""
    assert_same_rows(
        forecast.drop("forecast_lines"), run_reference_sql(tables_dir, expected_sql)
    )
    assert all(row["forecast_lines"] >= 0 for row in collect_dicts(forecast))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_close_to_mean_baseline_on_steady_demand(
    spark, data_root, size
):
    tables = Tables(spark, data_root / size)
    shipments = repaired_shipments(tables.deliveries())
    forecast = weekly_demand.forecast_weekly_demand(shipments, tables.catalog, MONDAY)
    scores = weekly_demand.evaluate(forecast)
    assert scores["lines"] >= 200 and scores["error"] <= 1.2 * scores["baseline_error"]


def test_forecast_tracks_level_shift_but_not_outliers_or_future_data(spark):
    weekly_counts = {
        "黑": [10] * 7 + [40] * 9 + [0] * 4,
        "藍": [20] * 14 + [4, 20] + [99] * 4,
    }
    rows = [
        (supply_type, MONDAY + timedelta(weeks=week))
        for supply_type, counts in weekly_counts.items()
        for week, count in enumerate(counts, -16)
        for _ in range(count)
    ]
    shipments = make_df(spark, {"goods_type": "string", "order_day": "date"}, rows)
    catalog = Catalog({"black_level": "黑", "cyan_level": "藍"})
    forecast = weekly_demand.forecast_weekly_demand(shipments, catalog, MONDAY)
    forecast_by_type = dict(
        collect_sorted_tuples(forecast, "goods_type", "forecast_lines")
    )
    assert forecast_by_type["黑"] > 35 and forecast_by_type["藍"] == pytest.approx(19)


def test_forecast_uses_long_history_but_ignores_outlier_dates(spark):
    counts = [30, 14] * 12 + [28, 12] * 8
    days = [
        MONDAY + timedelta(weeks=w) for w, n in enumerate(counts, -40) for _ in range(n)
    ]
    rows = [("黑", day) for day in [*days, date(1024, 1, 1)]]
    shipments = make_df(spark, {"goods_type": "string", "order_day": "date"}, rows)
    catalog = Catalog({"black_level": "黑"})
    forecast = weekly_demand.forecast_weekly_demand(shipments, catalog, MONDAY)
    assert collect_sorted_tuples(forecast, "forecast_lines", "mean_lines")[0] == (
        pytest.approx(849 / 41),
        20,
    )


def test_model_scores_are_queryable(spark, tables_dir):
    predictions.forecast_weekly_demand(spark, tables_dir)
    scores = dict(collect_sorted_tuples(spark.table("weekly_demand_scores")))
    assert (
        scores.keys() == {"lines", "error", "baseline_error"} and scores["error"] >= 0
    )


def test_toner_rates_cover_every_device_with_consecutive_readings(spark, tables_dir):
    devices = predictions.cluster_device_usage(spark, tables_dir)
    expected_sql = """
        SELECT serial_number,
               coalesce(sum(fall) FILTER (black) / sum(span) FILTER (black), 0) AS black_rate,
               coalesce(sum(fall) FILTER (NOT black) / sum(span) FILTER (NOT black), 0)
                   AS colour_rate
        FROM (SELECT serial_number, goods_type = '黑' AS black, report_date - previous_date AS span,
                     greatest(previous_level - level, 0) AS fall
              FROM daily_levels
              WHERE goods_type IN ('黑', '藍', '紅', '黃') AND previous_level IS NOT NULL)
        GROUP BY serial_number"""
    assert_same_rows(
        devices.drop("cluster"), run_reference_sql(tables_dir, expected_sql)
    )
    assert {row["cluster"] for row in collect_dicts(devices)} <= {0, 1, 2, 3}


def test_usage_clusters_are_compact_and_converged(spark, tables):
    devices = predictions.cluster_device_usage(spark, tables.folder)
    rows = np.array(
        collect_sorted_tuples(devices, "black_rate", "colour_rate", "cluster")
    )
    points = np.log1p(rows[:, :2])
    clusters = rows[:, 2].astype(int)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == clusters).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[clusters]) ** 2).sum() <= total_sum_of_squares / 2


def test_approx_active_devices_is_close_to_exact_counts(spark, tables_dir):
    exact_sql = """
        SELECT ['week_region', 'week', 'region', 'all'][grouping(week_start, region) + 1] AS scope,
               week_start, region, count(*) AS snapshots, count(DISTINCT serial_number) AS devices
        FROM (SELECT *, date_trunc('week', report_date)::DATE AS week_start FROM snapshots)
        WHERE serial_number IS NOT NULL AND report_date IS NOT NULL
        GROUP BY CUBE (week_start, region)"""

    def get_device_counts(rows: list[dict]) -> dict:
        return {
            (row["scope"], row["week_start"], row["region"]): row["devices"]
            for row in rows
        }

    estimated = fleet.approx_active_devices(spark, tables_dir)
    expected = run_reference_sql(tables_dir, exact_sql)
    assert_same_rows(estimated.drop("devices"), expected)
    assert get_device_counts(collect_dicts(estimated)) == pytest.approx(
        get_device_counts(expected), rel=0.05, abs=2
    )
