"""Tests for the correctness of the skew helpers and the query plan shapes needed to scale."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.analytics.identity import match_unknown_serials
from lowmark.operators.deliveries import fill_goods_type
from lowmark.operators.graph import with_component
from lowmark.operators.skew import lookup_as_of, lookup, with_previous_row
from lowmark.operators.snapshots import parse_report_date
from lowmark.plans.maintenance import adopt_tables, compact
from lowmark.plans.runs import get_supplies_to_evaluate
from lowmark.plans.service_tables import DELIVER_STATUS
from lowmark.queries import alerts, deliveries, fleet, levels, state
from lowmark.schemas import SNAPSHOT_SCHEMA
from lowmark.sources.tables import Tables
from tests.support.frames import make_df, collect_sorted_tuples

START = date(2024, 1, 1)


def explain_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


@pytest.fixture
def large_cluster(set_conf):
    """Lower the size thresholds so that Spark plans small inputs as it would large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def test_fill_goods_type_spreads_hot_key_across_partitions(spark, large_cluster):
    deliveries_df = spark.range(0, 120_000, 1, 12).selectExpr(
        "id AS ingest_order",
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS goods_name",
        "IF(id % 7 = 0, NULL, md5(string(id))) AS goods_type",
    )
    partition_counts = (
        fill_goods_type(deliveries_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("goods_type"))
    )
    counts = [count for _, count in partition_counts.collect()]
    assert sum(counts) == 120_000
    assert max(counts) < 12_000


@pytest.mark.parametrize(("match_nulls", "of_null"), [(False, None), (True, 2)])
def test_lookup_matches_null_keys_only_when_enabled(spark, match_nulls, of_null):
    df = make_df(spark, {"key": "string"}, [("a",), ("a",), ("",), (None,)])
    lookup_df = make_df(spark, {"key": "string", "value": "int"}, [("a", 1), (None, 2)])
    actual = collect_sorted_tuples(
        lookup(df, lookup_df, ["key"], match_nulls=match_nulls)
    )
    assert actual == [(None, of_null), ("", None), ("a", 1), ("a", 1)]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(3)
    days = [START + timedelta(days=n) for n in range(20)]
    entries = [(key, day) for key in ("a", "b", None) for day in rng.sample(days, 5)]
    keys = ["a", "a", "b", "c", None]
    probe_rows = [(rng.choice(keys), rng.choice([*days, None])) for _ in range(200)]

    def find_nearest_date(key, day):
        candidates = [
            at
            for entry_key, at in entries
            if entry_key == key and None not in (key, day)
        ]
        if forward:
            return min((at for at in candidates if at >= day), default=None)
        return max((at for at in candidates if at <= day), default=None)

    df = make_df(spark, {"key": "string", "day": "date"}, probe_rows)
    timeline = make_df(spark, {"key": "string", "at": "date"}, entries)
    nearest_entries = lookup_as_of(df, timeline, ["key"], "day", "at", forward)
    actual = collect_sorted_tuples(lookup(df, nearest_entries, ["key", "day"]))
    assert len(actual) == len(probe_rows)
    assert all(at == find_nearest_date(key, day) for key, day, at in actual)


@pytest.mark.parametrize("id_ranges", [1, 7, 300])
def test_previous_row_is_independent_of_block_size(spark, id_ranges):
    rng = random.Random(4)
    rows = sorted(
        (rng.choice("aab"), START + timedelta(days=rng.choice([0, 0, 0, 1, 9])), row_id)
        for row_id in rng.sample(range(-200, 200), 150)
    )
    expected = {
        b[2]: a[2] if a[0] == b[0] else None for a, b in zip([(None,) * 3, *rows], rows)
    }
    df = make_df(spark, {"key": "string", "day": "date", "id": "bigint"}, rows)
    result_df = with_previous_row(df, ["key"], "day", "id", id_ranges)
    assert dict(collect_sorted_tuples(result_df, "id", "previous.id")) == expected


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(300), 300)
    memberships = [
        (item, link) for link in range(299) for item in chain[link : link + 2]
    ]
    memberships += [(item, -1) for item in range(1000, 3000)] + [
        (5000, None),
        (5001, None),
    ]
    df = make_df(spark, {"item": "int", "tag": "int"}, memberships)
    components_df = with_component(df.select("item").distinct(), df, "item", ["tag"])
    sizes = collect_sorted_tuples(components_df.groupBy("component").count())
    assert sizes == [(0, 300), (1000, 2000), (5000, 1), (5001, 1)]


def test_fuzzy_match_counts_are_exact_for_similar_serials(spark):
    def edit_distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        return row[-1]

    rng = random.Random(6)
    serials = sorted(
        {"".join(rng.choices("A𠀀1", k=rng.randint(0, 6))) for _ in range(400)}
    )
    known_serials = rng.sample(serials, 60)
    expected = {}
    for serial in set(serials) - set(known_serials):
        candidates = [
            other for other in known_serials if edit_distance(serial, other) == 1
        ]
        expected[serial] = (len(candidates), min(candidates, default=None))

    serials_df = make_df(spark, {"serial": "string"}, [(serial,) for serial in serials])
    devices_df = make_df(
        spark, {"serial_number": "string"}, [(serial,) for serial in known_serials]
    )
    actual = collect_sorted_tuples(
        match_unknown_serials(serials_df, devices_df),
        "serial",
        "candidates",
        "matched_serial",
    )
    assert {serial: tuple(match) for serial, *match in actual} == expected


@pytest.fixture
def exported(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "cuts"), [(state.dispatch_report, 1), (fleet.customer_urgent_supplies, 3)]
)
def test_window_group_limit_is_applied_before_shuffle(spark, exported, query, cuts):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d+, Partial", explain_plan(query(spark, exported))
            )
        )
        == cuts
    )


@pytest.mark.parametrize(
    "query",
    [
        levels.low_episodes,
        levels.refill_events,
        levels.days_to_empty,
        alerts.falling_level_alerts,
    ],
)
def test_supply_time_series_shuffle_only_wide_format_rows(spark, exported, query):
    df = query(spark, exported)
    assert count_shuffles(df) == 2
    assert "staple_level" not in explain_plan(df)
    assert "customer_name" not in explain_plan(df)


@pytest.mark.parametrize(
    ("query", "first_key"),
    [
        (alerts.late_data_corrections, "serial_number"),
        (deliveries.level_at_order, "serial_number"),
        (deliveries.match_unknown_serials, "edit"),
    ],
)
def test_exploded_rows_use_sort_merge_join_instead_of_broadcast(
    spark, exported, query, first_key
):
    sort_merge_pattern = rf"SortMergeJoin\nLeft keys \[\d\]: \[{first_key}#"
    assert re.search(sort_merge_pattern, explain_plan(query(spark, exported)))


def test_tables_with_few_rows_per_key_are_shuffled_once(
    spark, exported, store, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, exported)
    adopt_tables(store, tables)
    assert count_shuffles(deliveries.delivery_counts(spark, exported)) == 2
    assert count_shuffles(state.attach_current_level(spark, exported)) == 2
    supplies_df = get_supplies_to_evaluate(
        store.current(), tables.snapshots(), tables.catalog, START
    )
    assert count_shuffles(supplies_df) == 2


def test_join_with_unwritten_table_is_optimized_away(spark, exported, store):
    status = Tables(spark, exported).read("deliver_status")
    assert "Join" not in explain_plan(
        status.join(store.read(DELIVER_STATUS), "goods_type", "left_anti")
    )


def test_filters_are_pushed_down_to_scan(spark, exported):
    assert "EqualTo(serial,A)" in explain_plan(
        deliveries.last_delivery(spark, exported, "A")
    )
    previous_day_df = levels.previous_day_snapshot(spark, exported)
    assert "StringStartsWith(report_time,03)" in explain_plan(previous_day_df)
    assert (
        count_shuffles(previous_day_df)
        == count_shuffles(levels.all_supply_levels(spark, exported))
        == 0
    )
