"""Tests for deduplicating the stored level history by key. All test data is synthetic."""

from datetime import date

import pytest

from lowmark.operators import skew
from lowmark.plans.maintenance import adopt_tables, dedupe_level_history
from lowmark.plans.service_tables import LEVEL_HISTORY, DUPLICATE_SNAPSHOTS
from lowmark.sources.tables import Tables
from tests.support.frames import collect_sorted_tuples, write_table
from tests.support.metrics import rows_moved
from tests.test_snapshot_dedup import make_snapshot


@pytest.fixture
def adopt(spark, store, tmp_path):
    def seed_history(rows: list[dict]) -> None:
        write_table(tmp_path, "consumable_levels", rows)
        adopt_tables(store, Tables(spark, str(tmp_path)), ["consumable_levels"])

    return seed_history


def test_unique_snapshots_are_not_joined_or_reread(spark, store, adopt, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        make_snapshot(n, 1, f"03/{n % 20 + 1:02d}/2024", str(n % 49_980))
        for n in range(50_000)
    ]
    adopt(rows)
    with rows_moved(spark) as metrics:
        report = collect_sorted_tuples(
            dedupe_level_history(store), "kept_snapshot_id", "copies", "conflicting"
        )
    assert report == [(n, 2, False) for n in range(20)]
    assert metrics["read"] < 3.5 * len(rows)
    assert metrics["shuffled"] < 2.5 * len(rows)


@pytest.mark.parametrize("filter_words", [1_000_000, 1])
def test_dedup_retains_null_keys_and_repeated_ids(
    store, adopt, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", filter_words)
    keys = [(None, "A"), ("03/01/2024", None), (None, None), ("", ""), ("0", "A")]
    rows = [make_snapshot(n, 1 + n, *key) for n, key in enumerate(keys * 2)]
    rows[-1]["black_level"] = 5
    rows += [make_snapshot(10, 1, "03/01/2024", "same id")] * 2
    rows += [make_snapshot(n, 1, "03/02/2024", str(n)) for n in range(11, 3000)]
    adopt(rows)
    assert collect_sorted_tuples(dedupe_level_history(store)) == [
        ("", "", 2, 3, date(2024, 3, 9), False),
        ("0", "A", 2, 4, date(2024, 3, 10), True),
    ]
    expected_ids = [*range(8), 10, *range(10, 3000)]
    assert collect_sorted_tuples(store.read(LEVEL_HISTORY), "snapshot_id") == [
        (n,) for n in expected_ids
    ]
    assert collect_sorted_tuples(store.read(DUPLICATE_SNAPSHOTS), "snapshot_id") == [
        (8,),
        (9,),
    ]


@pytest.mark.parametrize("copies", [0, 1, 500])
def test_dedup_handles_empty_and_single_key_history(store, adopt, copies):
    adopt([make_snapshot(n, 1, "03/01/2024", "A") for n in range(copies)])
    assert collect_sorted_tuples(dedupe_level_history(store), "copies") == (
        [(copies,)] if copies > 1 else []
    )
    retained_rows = collect_sorted_tuples(
        store.read(LEVEL_HISTORY), "snapshot_id", "report_date"
    )
    assert retained_rows == ([(0, date(2024, 3, 1))] if copies else [])
    assert store.read(DUPLICATE_SNAPSHOTS).count() == copies - len(retained_rows)
