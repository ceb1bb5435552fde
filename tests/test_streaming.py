"""Tests for how the streaming jobs handle restarts, retries and late-arriving data."""

from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from lowmark.catalog import Catalog
from lowmark.plans.maintenance import reset_tables
from lowmark.sources.store import Table, Transaction
from lowmark.streaming import deliveries, levels
from tests.support.frames import collect_sorted_tuples
from tests.support.streams import FileStreamSource, count_rows_written

BLACK_CATALOG = Catalog({"black_level": "黑"})
READINGS = Table("readings", {"black_level": "int"})
TODAY = date(2024, 3, 29)

ids = count(1)


@pytest.fixture
def snapshots(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "consumable_levels")


def reading(day: int, level: int | None) -> dict:
    return {
        "snapshot_id": next(ids),
        "load_date": TODAY,
        "report_time": f"03/{day:02d}/2024",
        "serial_number": "A",
        "black_level": level,
    }


def run_and_fail(start_query, monkeypatch, after_commit: bool) -> None:
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if after_commit:
            original_commit(transaction)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_retried_batch_is_counted_exactly_once(
    snapshots, store, monkeypatch, after_commit
):
    def start_query():
        return levels.stream_weekly_low_counts(
            snapshots.stream, store, BLACK_CATALOG, 30
        )

    snapshots.send(reading(25, 40), reading(26, 20))
    run_and_fail(start_query, monkeypatch, after_commit)
    snapshots.send(reading(27, 0))
    start_query().awaitTermination()
    assert collect_sorted_tuples(store.read(levels.WEEKLY_LOW_COUNTS)) == [
        (date(2024, 3, 25), None, "黑", 3, 2, 1)
    ]


def test_alert_state_is_recovered_after_failure(snapshots, store, monkeypatch):
    def start_query():
        return levels.stream_alerts(snapshots.stream, store, BLACK_CATALOG, 30)

    snapshots.send(reading(10, 50), reading(12, 20))
    run_and_fail(start_query, monkeypatch, after_commit=True)
    snapshots.send(*map(reading, (11, 13, 14, 15, 16), (5, 19, None, 18, 25)))
    start_query().awaitTermination()
    assert collect_sorted_tuples(store.read(levels.ALERTS), "level") == [
        (18,),
        (20,),
        (25,),
    ]


def test_late_report_merges_sessions_and_reset_rebuilds_them(snapshots, store):
    def run_and_collect_sessions() -> list[tuple]:
        levels.stream_reporting_sessions(snapshots.stream, store).awaitTermination()
        rows = collect_sorted_tuples(store.read(levels.REPORTING_SESSIONS))
        return [
            (start.day, end.day, report_count) for _, start, end, report_count in rows
        ]

    snapshots.send(reading(1, 50), reading(7, 50), reading(7, 50), reading(11, 50))
    assert run_and_collect_sessions() == [(1, 1, 1), (7, 7, 2), (11, 11, 1)]
    snapshots.send(reading(4, 50))
    assert run_and_collect_sessions() == [(1, 7, 4), (11, 11, 1)]
    reset_tables(store, TODAY, confirm=True)
    assert run_and_collect_sessions() == [(1, 7, 4), (11, 11, 1)]


def test_late_report_moves_delivery_confirmation_earlier(
    spark, snapshots, store, tmp_path
):
    delivery_source = FileStreamSource(spark, tmp_path, "past_delivery_data")

    def run_and_collect_days_to_fit() -> list[tuple]:
        query = deliveries.stream_delivery_confirmation(
            delivery_source.stream, snapshots.stream, store, BLACK_CATALOG
        )
        query.awaitTermination()
        return collect_sorted_tuples(
            store.read(deliveries.DELIVERY_CONFIRMATIONS), "days_to_fit"
        )

    snapshots.send(reading(1, 100), reading(20, 90))
    delivery_source.send(
        {
            "delivery_id": 1,
            "serial": "A",
            "goods_type": "黑",
            "arrive_date": "2024-03-02",
        }
    )
    assert run_and_collect_days_to_fit() == [(18,)]
    snapshots.send(reading(3, 89), reading(4, 255), reading(5, 100))
    assert run_and_collect_days_to_fit() == [(3,)]


@pytest.mark.parametrize(
    ("start", "state"),
    [
        (
            partial(levels.stream_alerts, catalog=BLACK_CATALOG, threshold=30),
            "alert_state",
        ),
        (partial(levels.stream_product_level, catalog=BLACK_CATALOG), "latest_levels"),
        (levels.stream_reporting_sessions, "reporting_sessions"),
    ],
)
def test_single_device_batch_writes_one_row_to_large_state_table(
    snapshots, store, start, state
):
    snapshots.send(*(reading(1, 50) | {"serial_number": str(n)} for n in range(2000)))
    start(snapshots.stream, store).awaitTermination()
    snapshots.send(reading(2, 40) | {"serial_number": "7"})
    start(snapshots.stream, store).awaitTermination()
    assert count_rows_written(store.current()) == {state: 1}
    assert store.current().segments(levels.ALERTS) == []


def test_pending_delivery_lines_are_not_rewritten(spark, store, tmp_path):
    delivery_source = FileStreamSource(spark, tmp_path, "past_delivery_data")
    delivery_source.send(
        *({"delivery_id": n, "goods_name": str(n)} for n in range(500))
    )
    deliveries.stream_delivery_repair(delivery_source.stream, store).awaitTermination()
    for delivery_id in (600, 601):
        delivery_source.send(
            {"delivery_id": delivery_id, "goods_name": "7", "goods_type": "黑"}
        )
        deliveries.stream_delivery_repair(
            delivery_source.stream, store
        ).awaitTermination()
    assert count_rows_written(store.version(2)) == {
        "product_types": 1,
        "delivery_repairs": 1,
    }
    assert collect_sorted_tuples(
        store.read(deliveries.DELIVERY_REPAIRS), "delivery_id"
    ) == [(7,)]
