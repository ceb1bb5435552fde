"""Tests for deduplicating the snapshot stream by key on ingest. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lowmark.operators import skew
from lowmark.operators.sizing import TASK_BYTES_CONF
from lowmark.plans.service_tables import LEVEL_HISTORY, DUPLICATE_SNAPSHOTS
from lowmark.streaming.levels import stream_snapshot_dedup
from tests.support.frames import collect_sorted_tuples
from tests.support.metrics import rows_moved
from tests.support.streams import FileStreamSource


@pytest.fixture
def snapshots(spark, tmp_path):
    spark.conf.set(TASK_BYTES_CONF, 100)
    yield FileStreamSource(spark, tmp_path, "consumable_levels")
    spark.conf.unset(TASK_BYTES_CONF)


def make_snapshot(
    snapshot_id: int, load_day: int, report_time: str | None, serial: str | None
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "load_date": date(2024, 3, load_day),
        "report_time": report_time,
        "serial_number": serial,
    }


def test_batch_is_not_rescanned_for_sampling(snapshots, store):
    snapshots.send(
        *[make_snapshot(n, 1, "03/01/2024", str(n % 90)) for n in range(100)]
    )
    query = stream_snapshot_dedup(snapshots.stream, store)
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) <= 300
    assert collect_sorted_tuples(store.read(LEVEL_HISTORY), "snapshot_id") == [
        (n,) for n in range(90)
    ]


def test_batch_date_counts_are_computed_once(spark, snapshots, store):
    rows = [make_snapshot(n, 1, "03/01/2024", str(n)) for n in range(2000)]
    edge_case_keys = [
        (None, "0"),
        ("03/02/2024", None),
        (None, None),
        ("", ""),
        ("03/01/2024", "0"),
    ]
    snapshots.send(
        *rows,
        *[make_snapshot(2000 + n, 1, *key) for n, key in enumerate(edge_case_keys * 2)],
    )
    with rows_moved(spark) as metrics:
        stream_snapshot_dedup(snapshots.stream, store).awaitTermination()
    # Allow for three scans of the batch, three scans of its keys, and reads of the small tables.
    assert metrics["read"] < 8 * len(rows)
    assert collect_sorted_tuples(store.read(DUPLICATE_SNAPSHOTS), "snapshot_id") == [
        (2004,),
        (2008,),
        (2009,),
    ]
    assert store.read(LEVEL_HISTORY).count() == 2007


def test_first_occurrences_are_kept_when_bloom_filters_are_saturated(
    snapshots, store, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    first_batch = [make_snapshot(n, 2, "03/01/2024", str(n % 100)) for n in range(200)]
    first_batch += [
        make_snapshot(200, 1, "03/01/2024", "0"),
        make_snapshot(201, 2, "soon", "0"),
    ]
    first_batch += [
        make_snapshot(202, 2, None, "0"),
        make_snapshot(203, 2, "03/01/2024", None),
    ]
    keys = [(row["report_time"], row["serial_number"]) for row in first_batch]
    resent_rows = [make_snapshot(300 + n, 3, *key) for n, key in enumerate(keys)]
    for rows in (
        first_batch,
        [],
        [*resent_rows, make_snapshot(504, 3, "03/01/2024", "late")],
    ):
        snapshots.send(*rows)
        stream_snapshot_dedup(snapshots.stream, store).awaitTermination()
    expected_ids = [*range(1, 100), *range(200, 204), *range(502, 505)]
    assert collect_sorted_tuples(store.read(LEVEL_HISTORY), "snapshot_id") == [
        (n,) for n in expected_ids
    ]
    expected_duplicates = [
        (n, date(2024, 3, 1)) for n in (0, *range(100, 200), *range(300, 501))
    ]
    actual_duplicates = collect_sorted_tuples(
        store.read(DUPLICATE_SNAPSHOTS), "snapshot_id", "report_date"
    )
    assert actual_duplicates == [*expected_duplicates, (501, None)]


def test_range_partitions_scale_with_row_count_and_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "RANGE_ROWS", 1000)
    df = spark.range(20_000).selectExpr(
        "id", "IF(id < 15000, 2, nullif(id % 5, 0)) AS key"
    )
    histogram = df.groupBy("key").count()
    repartitioned_df = skew.repartition_by_histogram(df, histogram, "key", "id")
    sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 20 and sum(sizes) == 20_000 and max(sizes) < 1200
    assert (
        skew.repartition_by_histogram(
            df, histogram.filter("key = 1"), "key", "id"
        ).count()
        == 20_000
    )
