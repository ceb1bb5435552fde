"""Tests for the state machine against hand-computed results for one supply on nine devices."""

from datetime import date

import pytest

from lowmark.catalog import Catalog
from lowmark.operators import transitions
from lowmark.operators.daily_levels import falling_level_alerts
from lowmark.operators.deliveries import with_delivery_counts
from lowmark.operators.replay import replay_alerts
from lowmark.operators.status import (
    attach_current_level,
    attach_stored_level,
    register_supplies,
    upsert_product_level,
)
from lowmark.schemas import DELIVERY_LINE_SCHEMA, STATUS_SCHEMA, STORED_LEVEL_SCHEMA
from tests.support.frames import make_df, collect_dicts, collect_sorted_tuples

BLACK_CATALOG = Catalog({"black_level": "黑"})
DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]
SNAPSHOT_SCHEMA = {
    "serial_number": "string",
    "report_date": "date",
    "ingest_order": "bigint",
    "black_level": "int",
    "cyan_level": "int",
}
ABSENT = "absent"

# Device -> (four daily readings, state after each day, state if the threshold then changes to 40 on the
# last day, same for 20). A state is need_refill followed by need_refill_count. Only D has a delivery.
SCENARIOS = {
    "A normal cycle": ([50, 29, 20, 100], ["00", "10", "11", "00"], "00", "00"),
    "B boundary": ([30, 30, 30, 29], ["00", "00", "00", "10"], "10", "00"),
    "C rise while low": ([10, 8, 15, 12], ["10", "11", "10", "11"], "12", "12"),
    "D delivered": ([10, 9, 8, 7], ["00", "10", "11", "12"], "13", "13"),
    "E missing reading": ([20, None, 18, 17], ["10", "01", "10", "11"], "12", "12"),
    "F negative": ([-1, -1, 5, 4], ["10", "11", "12", "13"], "14", "14"),
    "G not fitted": ([None] * 4, [None] * 4, None, None),
    "H joins late": ([ABSENT, ABSENT, 5, ABSENT], [None, None, "10", "11"], "12", "12"),
    "I just above": ([45, 42, 38, 35], ["00", "00", "00", "00"], "10", "00"),
}


def collect_states(rows: list[dict]) -> dict[str, str | None]:
    state_by_device = {
        r["serial_number"]: f"{r['need_refill']}{r['need_refill_count']}" for r in rows
    }
    return {device: state_by_device.get(device) for device in SCENARIOS}


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [
        (device, day, 0, level)
        for device, (levels, *_) in SCENARIOS.items()
        for day, level in zip(DAYS, levels)
        if level != ABSENT
    ]
    return make_df(spark, SNAPSHOT_SCHEMA, rows)


@pytest.fixture(scope="module")
def deliveries(spark):
    delivery_line = {"serial": "D delivered", "goods_type": "藍", "ingest_order": 1}
    return make_df(
        spark, {**DELIVERY_LINE_SCHEMA, "ingest_order": "bigint"}, [delivery_line]
    )


@pytest.fixture(scope="module")
def after_each_day(spark, snapshots, deliveries):
    history = []
    status_df = make_df(spark, STATUS_SCHEMA, [])
    stored_levels_df = make_df(spark, STORED_LEVEL_SCHEMA, [])
    for day in DAYS:
        supplies_df = register_supplies(
            status_df, snapshots, deliveries, BLACK_CATALOG, day
        )
        supplies_df = attach_current_level(supplies_df, snapshots, BLACK_CATALOG, day)
        supplies_df = with_delivery_counts(
            attach_stored_level(supplies_df, stored_levels_df), deliveries
        )
        if day == DAYS[0]:
            next_status_df = transitions.first_run_transition(supplies_df, 30, day)
        else:
            next_status_df = transitions.daily_transition(supplies_df, 30, day)
        status_df = make_df(spark, STATUS_SCHEMA, collect_dicts(next_status_df))
        upserted_df = upsert_product_level(
            stored_levels_df, snapshots, BLACK_CATALOG, day
        )
        stored_levels_df = make_df(
            spark, STORED_LEVEL_SCHEMA, collect_dicts(upserted_df)
        )
        history.append((status_df, stored_levels_df))
    return history


@pytest.fixture(scope="module")
def last_evening(after_each_day, snapshots):
    status_df, stored_levels_df = after_each_day[-1]
    return attach_stored_level(
        attach_current_level(status_df, snapshots, BLACK_CATALOG, DAYS[-1]),
        stored_levels_df,
    )


@pytest.mark.parametrize("day", range(4))
def test_state_after_each_daily_run(after_each_day, day):
    expected = {device: case[1][day] for device, case in SCENARIOS.items()}
    assert collect_states(collect_dicts(after_each_day[day][0])) == expected


@pytest.mark.parametrize(("threshold", "column"), [(40, 2), (20, 3)])
def test_state_after_same_day_threshold_change(last_evening, threshold, column):
    next_status_df = transitions.rethreshold_transition(
        last_evening, threshold, DAYS[-1]
    )
    assert collect_states(collect_dicts(next_status_df)) == {
        device: case[column] for device, case in SCENARIOS.items()
    }


def test_same_day_rerun_is_idempotent(last_evening):
    rerun_df = transitions.daily_transition(last_evening, 30, DAYS[-1])
    assert collect_sorted_tuples(rerun_df, *STATUS_SCHEMA) == collect_sorted_tuples(
        last_evening, *STATUS_SCHEMA
    )


def test_closed_form_replay_matches_daily_states(snapshots, deliveries):
    replayed_rows = collect_dicts(
        replay_alerts(snapshots, deliveries, BLACK_CATALOG, 30, DAYS)
    )
    for index, day in enumerate(DAYS):
        expected = {device: case[1][index] for device, case in SCENARIOS.items()}
        assert (
            collect_states([row for row in replayed_rows if row["run_date"] == day])
            == expected
        )


def test_level_increase_is_measured_per_supply(spark):
    catalog = Catalog({"black_level": "黑", "cyan_level": "藍"})
    status_df = make_df(
        spark,
        STATUS_SCHEMA,
        [("A", supply_type, DAYS[0], None, 1, 0) for supply_type in "黑藍"],
    )
    stored_levels_df = make_df(
        spark, STORED_LEVEL_SCHEMA, [("A", "黑", DAYS[0], 20), ("A", "藍", DAYS[0], 10)]
    )
    snapshots_df = make_df(spark, SNAPSHOT_SCHEMA, [("A", DAYS[1], 0, 19, 9)])
    supplies_df = attach_stored_level(
        attach_current_level(status_df, snapshots_df, catalog, DAYS[1]),
        stored_levels_df,
    )
    next_status_df = transitions.daily_transition(supplies_df, 30, DAYS[1])
    assert collect_sorted_tuples(next_status_df, "need_refill_count") == [(1,), (1,)]


def test_legacy_rule_flags_alternate_level_drops(spark):
    levels = [35, 30, 28, 26, 26, 25]
    rows = [("A", date(2024, 1, day), 0, level) for day, level in enumerate(levels, 1)]
    alerts_df = falling_level_alerts(
        make_df(spark, SNAPSHOT_SCHEMA, rows), BLACK_CATALOG, 30
    )
    assert [
        flag
        for _, flag in collect_sorted_tuples(alerts_df, "report_date", "need_refill")
    ] == [0, 1, 0, 1, 0, 1]
