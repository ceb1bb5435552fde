"""Tests that large histories are sorted in small partitions with identical results. All data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from lowmark.operators import skew
from lowmark.operators.daily_levels import daily_snapshots
from lowmark.operators.replay import devices_by_day, run_dates
from lowmark.operators.sizing import TASK_BYTES_CONF, estimate_task_count
from lowmark.operators.skew import split_by_bloom_filter
from lowmark.operators.snapshots import (
    prune_outdated_snapshots,
    compact_snapshots,
    parse_report_date,
)
from lowmark.operators.status import supplies_with_levels, upsert_product_level
from lowmark.plans.service_tables import REPORT_VIEW, register_views
from lowmark.queries import alerts, deliveries, fleet, levels, predictions, state
from lowmark.queries.common import RUN_DATE, STATE_TABLES, create_seeded_store
from lowmark.sources.tables import Tables
from tests.support import awkward
from tests.support.frames import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.test_skew import explain_plan

NUM_TASKS = 12


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    data_dir = tmp_path_factory.mktemp("fleet")
    awkward.write_tables(data_dir, 1)
    return Tables(spark, str(data_dir))


@pytest.fixture
def as_large(spark, tables):
    """Rerun a query as if the history needed ``NUM_TASKS`` tasks and assert that its rows are unchanged."""

    def run_and_compare(build_df):
        expected = collect_dicts(build_df())
        assert expected
        file_size = Path(tables.path("consumable_levels")).stat().st_size
        spark.conf.set(TASK_BYTES_CONF, file_size // NUM_TASKS + 1)
        result_df = build_df()
        assert_same_rows(result_df, expected)
        return result_df

    yield run_and_compare
    spark.conf.unset(TASK_BYTES_CONF)


def test_task_count_scales_with_input_size(spark, tables, tmp_path, as_large):
    assert estimate_task_count(tables.snapshots()) is None
    assert estimate_task_count(as_large(tables.snapshots)) == NUM_TASKS
    copies_dir = tmp_path / "100% of 三 copies"
    copies_dir.mkdir()
    for name in "abc":
        (copies_dir / name).write_bytes(
            Path(tables.path("consumable_levels")).read_bytes()
        )
    assert estimate_task_count(spark.read.parquet(str(copies_dir))) == 3 * NUM_TASKS


def test_daily_snapshots_keeps_latest_row_across_partitions(spark):
    snapshots_df = spark.range(0, 1000, 1, 7).selectExpr(
        "'A' AS serial_number",
        "DATE'2024-03-01' AS report_date",
        "id AS ingest_order",
        "-id AS n",
    )
    assert collect_sorted_tuples(daily_snapshots(snapshots_df, ["n"])) == [
        ("A", date(2024, 3, 1), -999)
    ]


def test_risk_example_parallelism_scales_with_history(spark, tables, as_large):
    def predict_rounded_risks():
        predictions_df = predictions.predict_low_next_week(spark, tables.folder)
        return predictions_df.withColumn("risk", F.round("risk", 5))

    assert len(as_large(predict_rounded_risks).inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_trend_fitting_parallelism_scales_with_history(spark, tables, as_large):
    trends_df = as_large(lambda: levels.days_to_empty(spark, tables.folder))
    assert trends_df.rdd.getNumPartitions() == NUM_TASKS


@pytest.mark.parametrize("words", [1, 1_000_000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("lowmark.operators.skew.BROADCAST_ROWS", words)
    df = spark.range(20_000).selectExpr("id", "nullif(id % 10000, 0) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id < 500").select("key")
    )
    assert candidates_df.filter("id % 10000 < 500").count() == 1000
    assert candidates_df.count() + unmatched_df.count() == 20_000
    assert words == 1 or candidates_df.count() < 1010


def test_replay_does_not_shuffle_per_cell_aggregates(tables):
    dates = run_dates(tables.read("run_schedule"))
    devices_df = devices_by_day(
        tables.snapshots(), tables.catalog, dates, as_loaded=True
    )
    assert "partial_max" not in explain_plan(devices_df)


def test_alert_replay_parallelism_scales_with_history(spark, tables, as_large):
    states_df = as_large(lambda: alerts.replay_alerts(spark, tables.folder))
    assert len(states_df.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def has_broadcast_semi_join(df) -> bool:
    return "BroadcastHashJoin LeftSemi" in explain_plan(df)


def test_pruning_keeps_only_and_all_snapshots_from_latest_date(tables, as_large):
    snapshots_df = as_large(tables.snapshots)
    rows = collect_sorted_tuples(
        snapshots_df, "serial_number", "report_date", "snapshot_id"
    )
    latest_dates = {serial: day for serial, day, _ in rows}
    pruned_df = prune_outdated_snapshots(snapshots_df, ["serial_number"])
    expected = [row for row in rows if row[1] == latest_dates[row[0]]]
    assert (
        collect_sorted_tuples(pruned_df, "serial_number", "report_date", "snapshot_id")
        == expected
    )


def test_attach_device_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: state.attach_device(spark, tables.folder))
    )


def test_fleet_low_rollup_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: fleet.fleet_low_rollup(spark, tables.folder))
    )


def test_dispatch_report_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: state.dispatch_report(spark, tables.folder))
    )


def test_customer_urgent_supplies_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: fleet.customer_urgent_supplies(spark, tables.folder))
    )


def test_low_without_delivery_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: deliveries.low_without_delivery(spark, tables.folder))
    )


def test_compact_snapshots_avoids_full_history_sort(tables, as_large):
    cutoff_date = date(2024, 3, 15)
    compacted_df = as_large(
        lambda: compact_snapshots(
            tables.snapshots(), tables.catalog, cutoff_date, ["site"]
        )
    )
    assert has_broadcast_semi_join(compacted_df)


def test_upsert_product_level_avoids_full_history_sort(tables, as_large):
    inputs = tables.read("product_level"), tables.snapshots(), tables.catalog, RUN_DATE
    assert has_broadcast_semi_join(as_large(lambda: upsert_product_level(*inputs)))


def test_report_view_avoids_full_sort_of_seeded_history(tables, as_large):
    version = create_seeded_store(tables, "consumable_levels", *STATE_TABLES).current()
    assert has_broadcast_semi_join(
        as_large(lambda: register_views(version, RUN_DATE)[REPORT_VIEW])
    )


def test_low_episodes_parallelism_scales_with_history(spark, tables, as_large):
    episodes_df = as_large(lambda: levels.low_episodes(spark, tables.folder))
    assert episodes_df.rdd.getNumPartitions() == NUM_TASKS


def test_attach_current_level_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: state.attach_current_level(spark, tables.folder))
    )


def test_supplies_with_levels_avoids_full_history_sort(tables, as_large):
    inputs = *map(tables.read, STATE_TABLES), tables.snapshots(), tables.deliveries()
    assert has_broadcast_semi_join(
        as_large(lambda: supplies_with_levels(*inputs, tables.catalog, RUN_DATE))
    )


def test_refill_events_parallelism_scales_with_history(spark, tables, as_large):
    refills_df = as_large(lambda: levels.refill_events(spark, tables.folder))
    assert refills_df.rdd.getNumPartitions() == NUM_TASKS


def test_untracked_supply_lows_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: fleet.untracked_supply_lows(spark, tables.folder))
    )


def test_current_supply_status_avoids_full_history_sort(spark, tables, as_large):
    assert has_broadcast_semi_join(
        as_large(lambda: state.current_supply_status(spark, tables.folder))
    )
