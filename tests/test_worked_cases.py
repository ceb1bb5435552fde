"""Tests for report queries on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from lowmark.queries import alerts, deliveries, levels, state
from lowmark.sources.tables import TABLE_SCHEMAS
from tests.support.frames import collect_sorted_tuples, write_table


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_snapshots(
    serial: str, levels_by_day: dict[int, int | None], **overrides
) -> list[dict]:
    """Build a device's black toner snapshots for days in March. The load date defaults to the report date."""
    defaults = {
        "serial_number": serial,
        "customer_name": "Acme",
        "product_model_name": "Mono",
    }
    return [
        defaults
        | {
            "report_time": f"03/{day:02}/2024",
            "load_date": march_date(day),
            "black_level": level,
        }
        | overrides
        for day, level in levels_by_day.items()
    ]


def make_delivery_line(
    serial: str, order_date: date, arrive_date: date | None = None, quantity: int = 1
) -> dict:
    dates = {
        "order_date": str(order_date),
        "arrive_date": str(arrive_date or order_date),
    }
    goods = {"goods_type": "黑", "quantity": quantity}
    return {"serial": serial, "load_date": order_date, **dates, **goods}


@pytest.fixture
def tables(tmp_path):
    def write_tables(
        snapshots=(), delivery_lines=(), run_days=(), **extra_tables
    ) -> str:
        rows_by_table = extra_tables | {
            "consumable_levels": [
                row | {"snapshot_id": n} for n, row in enumerate(snapshots)
            ],
            "past_delivery_data": [
                row | {"delivery_id": n} for n, row in enumerate(delivery_lines)
            ],
            "run_schedule": [(day, march_date(day), 30) for day in run_days],
            "supply_catalog": [("black_level", "黑")],
        }
        for name in TABLE_SCHEMAS:
            write_table(tmp_path, name, rows_by_table.get(name, []))
        return str(tmp_path)

    return write_tables


def test_second_shipment_is_duplicate_unless_first_was_installed(spark, tables):
    installed_on_march_5 = make_snapshots("A", {4: 10, 5: 100, 9: 90})
    delivery_lines = [make_delivery_line("A", march_date(day)) for day in (1, 5, 9, 9)]
    delivery_lines += [
        make_delivery_line("B", day)
        for day in (date(2023, 11, 1), date(2024, 1, 1), march_date(1))
    ]
    result_df = deliveries.duplicate_shipments(
        spark, tables(installed_on_march_5, delivery_lines)
    )
    assert collect_sorted_tuples(result_df) == [
        (2, "A", "黑", 1, 4),
        (3, "A", "黑", 2, 0),
        (6, "B", "黑", 5, 60),
    ]


def test_spare_stock_is_netted_in_chronological_order(spark, tables):
    replaced_twice = make_snapshots("A", {1: 10, 2: 100, 4: 5, 5: 35, 6: 64})
    delivery_lines = [
        make_delivery_line("A", march_date(day), quantity=units)
        for day, units in [(5, 3), (6, -1), (30, 1)]
    ]
    result_df = deliveries.spare_stock_on_site(
        spark, tables(replaced_twice, delivery_lines)
    )
    assert collect_sorted_tuples(result_df) == [("A", "黑", 3, 2, 1, 2)]


def test_classifies_every_alert_cause(spark, tables):
    snapshots = [
        *make_snapshots("jitters", {1: 20, 2: 21, 3: None, 4: -1}),
        *make_snapshots("falls", {1: 30, 2: 29}),
        *make_snapshots("delivered", {1: 5}),
    ]
    data_dir = tables(
        snapshots, [make_delivery_line("delivered", march_date(1))], [1, 2, 3, 4]
    )
    assert collect_sorted_tuples(
        alerts.alert_causes(spark, data_dir), "cause", "alerts", "negative_alerts"
    ) == [
        ("after_missing_reading", 1, 1),
        ("after_suppression", 1, 0),
        ("first_seen", 1, 0),
        ("rose_while_low", 1, 0),
        ("went_low", 1, 0),
    ]


def test_late_report_delays_alert(spark, tables):
    late_snapshots = [
        *make_snapshots("A", {1: 50}),
        *make_snapshots("A", {2: 20}, load_date=march_date(3)),
    ]
    data_dir = tables(
        [*late_snapshots, *make_snapshots("on time", {1: 50, 2: 20})],
        run_days=[1, 2, 3],
    )
    assert collect_sorted_tuples(alerts.late_data_corrections(spark, data_dir)) == [
        (march_date(2), "A", "黑", "missed", 50, 20),
        (march_date(3), "A", "黑", "spurious", 20, 20),
    ]


def make_draining_snapshots(*daily_rates: int) -> list[dict]:
    level_series = [
        {day: 100 - rate * day for day in range(1, 8)} for rate in daily_rates
    ]
    return [
        row
        for index, series in enumerate(level_series)
        for row in make_snapshots(str(index), series)
    ]


def test_consumption_outlier_exceeds_three_times_median_rate(spark, tables):
    short_history = make_snapshots("new", {1: 100, 2: 0})
    result_df = levels.consumption_outliers(
        spark, tables([*make_draining_snapshots(1, 2, 2, 6, 7), *short_history])
    )
    assert collect_sorted_tuples(result_df) == [("4", "黑", "Mono", 7.0, 2.0, 5)]


def test_reorder_level_covers_high_consumption_and_long_lead_time(spark, tables):
    delivery_lines = [
        make_delivery_line("0", march_date(1), march_date(1 + days))
        for days in (1, 1, 1, 2, 2, 2, 3, 3, 4, 20)
    ]
    result_df = deliveries.reorder_points(
        spark, tables(make_draining_snapshots(*range(1, 11)), delivery_lines)
    )
    assert collect_sorted_tuples(
        result_df, "supplies", "rate", "lead_days", "reorder_level"
    ) == [(10, 9.0, 4, 36)]


def test_threshold_preview_uses_todays_expected_pending_list_as_baseline(spark, tables):
    current_levels = {
        "just low": 25,
        "listed yesterday": 10,
        "listed today": 15,
        "untracked": 35,
    }
    status_rows = [
        ("just low", "黑", march_date(28), None, 0, 0),
        ("listed yesterday", "黑", march_date(28), None, 1, 0),
        ("listed today", "黑", march_date(29), None, 1, 0),
        ("never reported", "黑", march_date(29), None, 1, 0),
    ]
    snapshots = [
        row
        for serial, level in current_levels.items()
        for row in make_snapshots(serial, {29: level})
    ]
    data_dir = tables(snapshots, deliver_status=status_rows)
    result_df = state.threshold_change_preview(spark, data_dir, [10, 20, 30, 40])
    assert collect_sorted_tuples(
        result_df, "threshold", "pending", "added", "dropped"
    ) == [
        (10, 0, 0, 2),
        (20, 1, 0, 1),
        (30, 2, 0, 0),
        (40, 3, 1, 0),
    ]
