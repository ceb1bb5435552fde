"""Tests for exact deduplication across batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lowmark.llm.digest_index import DigestIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    assert_rows_unmodified,
    make_documents,
    get_physical_plan,
)
from tests.support.frames import collect_sorted_tuples


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the team's index"


def add_and_collect(index, spark, rows) -> list[tuple]:
    return collect_sorted_tuples(
        index.add(make_documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


def test_reopened_index_deduplicates_against_earlier_batches(spark, folder):
    first_batch = [(5, "a b"), (4, "a \t\nb"), (6, " a b"), (7, "A b"), (8, "a\u00a0b")]
    actual = add_and_collect(
        DigestIndex(spark, str(folder), buckets=3), spark, first_batch
    )
    assert actual == [
        (4, 4, 2, True),
        (5, 4, 2, False),
        *[(n, n, 1, True) for n in (6, 7, 8)],
    ]

    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index = DigestIndex(spark, str(folder))
    second_batch = [(1, "a\rb"), (9, "new"), (10, "new")]
    for _ in range(2):
        actual = add_and_collect(index, spark, second_batch)
        assert actual == [(1, 4, 1, False), (9, 9, 2, True), (10, 9, 2, False)]
    assert (index.buckets, index.entries().count()) == (3, 5)


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, folder):
    index = DigestIndex(spark, str(folder), buckets=4)
    result_df = index.add(make_documents(spark, [(n, str(n)) for n in range(200)]))
    assert_no_python_or_cross_join(result_df)
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in folder.glob("entries/part-*")
    ]
    assert len(digests_by_file) == 4 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [2, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, folder, buckets
):
    index = DigestIndex(spark, str(folder / "grown"), buckets=2)
    for start_id in (0, 50):
        index.add(
            make_documents(spark, [(n, str(n)) for n in range(start_id, start_id + 50)])
        )
    for _ in range(2):
        compacted_index = index.compacted(str(folder / "copy"), buckets)
        assert len(list(folder.glob("copy/entries/part-*"))) == buckets
    assert collect_sorted_tuples(compacted_index.entries()) == collect_sorted_tuples(
        index.entries()
    )
    actual = add_and_collect(compacted_index, spark, [(200, "7"), (201, "new")])
    assert actual == [(200, 7, 1, False), (201, 201, 1, True)]


def test_deduplicates_edge_case_rows_by_text(spark, folder):
    index = DigestIndex(spark, str(folder), buckets=2)
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    assert index.drop_duplicates(make_documents(spark, [])).isEmpty()
    deduped_df = index.drop_duplicates(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 3, 4, 5, 6, 6, 7)
    ]
    assert_rows_unmodified(deduped_df, docs_df)


def test_skewed_duplicate_group_is_split_across_tasks(spark, folder, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    docs_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS doc_id", "string(id * sign(id % 3)) text"
    )
    result_df = DigestIndex(spark, str(folder), buckets=4).add(docs_df)
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("keep_id")
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 60_000 and max(counts) < 12_000
