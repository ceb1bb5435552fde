"""Tests for store transactions and the workspace for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lowmark.sources import workspace
from lowmark.sources.store import Append, ConcurrentCommit, Patch, Replace, Table
from tests.support.frames import make_df, collect_sorted_tuples

NUMBERS = Table("numbers", {"n": "int"})
OTHERS = Table("others", {"n": "int"})
BY_KIND = Table("by_kind", {"kind": "string", "n": "int"}, ("kind",))


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(
        spark, NUMBERS.layout, [(value,) for value in values]
    )


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(BY_KIND).dtypes == list(BY_KIND.layout.items())
    assert store.read(BY_KIND).isEmpty()


def test_writes_become_visible_atomically_on_commit(store, numbers):
    with store.transaction() as transaction:
        transaction.write(Append(NUMBERS, numbers(1)), Replace(OTHERS, numbers(2)))
        assert collect_sorted_tuples(transaction.read(NUMBERS)) == [(1,)]
        assert store.read(NUMBERS).isEmpty()
    assert (
        collect_sorted_tuples(store.read(NUMBERS)),
        collect_sorted_tuples(store.read(OTHERS)),
    ) == ([(1,)], [(2,)])


def test_reads_have_snapshot_isolation(store, numbers):
    with store.transaction() as transaction:
        transaction.append(NUMBERS, numbers(1))
        transaction.append(NUMBERS, numbers(1, 2))
    original_df = store.read(NUMBERS)
    with store.transaction() as transaction:
        transaction.replace(NUMBERS, original_df.selectExpr("n * 10 AS n"))
    assert (
        collect_sorted_tuples(original_df)
        == collect_sorted_tuples(store.version(1).read(NUMBERS))
        == [(1,), (1,), (2,)]
    )
    assert collect_sorted_tuples(store.read(NUMBERS)) == [(10,), (10,), (20,)]


def test_failed_write_aborts_transaction(spark, store, numbers):
    failing_df = spark.range(1).selectExpr("int(raise_error('lost')) AS n")
    with pytest.raises(
        PySparkException, match="lost"
    ), store.transaction() as transaction:
        transaction.write(Append(NUMBERS, numbers(1)), Append(OTHERS, failing_df))
    assert store.current().number == 0
    with store.transaction() as transaction:
        transaction.append(NUMBERS, numbers(3))
    assert collect_sorted_tuples(store.read(NUMBERS)) == [(3,)]


def test_second_concurrent_commit_fails(store, numbers):
    with pytest.raises(ConcurrentCommit), store.transaction() as slow_transaction:
        slow_transaction.append(NUMBERS, numbers(1))
        with store.transaction() as fast_transaction:
            fast_transaction.append(NUMBERS, numbers(2))
    assert collect_sorted_tuples(store.read(NUMBERS)) == [(2,)]


def test_only_replaced_and_orphaned_segments_are_stale(store, numbers):
    def get_stale_segments(keep_versions: int) -> set[str]:
        return {Path(folder).name for folder in store.stale_folders(keep_versions)}

    with pytest.raises(InterruptedError), store.transaction() as transaction:
        (orphaned,) = transaction.write(Append(NUMBERS, numbers(0)))
        raise InterruptedError
    with store.transaction() as transaction:
        _, replaced = transaction.write(
            Append(NUMBERS, numbers(1)), Replace(OTHERS, numbers(1))
        )
    with store.transaction() as transaction:
        transaction.write(Replace(OTHERS, numbers(2)))
        assert get_stale_segments(1) == {orphaned}
    assert get_stale_segments(2) == {orphaned}
    assert get_stale_segments(1) == {orphaned, replaced}


def test_current_returns_latest_version_after_each_commit(store):
    for version_number in range(1, 19):
        with store.transaction():
            pass
        assert store.current().number == version_number


def test_partitioned_segments_read_as_one_table(spark, store):
    with store.transaction() as transaction:
        for rows in ([("a", 1), (None, 2)], [], [("a", 3)]):
            transaction.append(BY_KIND, make_df(spark, BY_KIND.layout, rows))
    assert collect_sorted_tuples(store.read(BY_KIND)) == [(None, 2), ("a", 1), ("a", 3)]


@pytest.mark.parametrize("size", [5, 20_000])
def test_patches_upsert_by_key_and_are_compacted(spark, store, size):
    table = Table("keyed", {"kind": "string", "n": "int"}, key=("kind",))
    expected = {str(n): n for n in range(size)}
    with store.transaction() as transaction:
        (base_segment,) = transaction.write(
            Patch(table, make_df(spark, table.layout, expected.items()))
        )
        for n in range(9):
            changes = {None: -n, str(n % 4): -n}
            transaction.write(
                Patch(table, make_df(spark, table.layout, changes.items()))
            )
            expected |= changes
        transaction.write(
            Patch(table, table.empty(spark)), Append(NUMBERS, NUMBERS.empty(spark))
        )
    version = store.current()
    assert sorted(collect_sorted_tuples(version.read(table)), key=str) == sorted(
        expected.items(), key=str
    )
    assert len(version.patches(table)) <= 2 and not version.segments(NUMBERS)
    assert (version.segments(table) == [base_segment]) == (size > 5)
    assert not {Path(path).name for path in store.stale_folders(1)} & set(
        version.patches(table)
    )


def test_small_segments_are_compacted(store, numbers):
    for n in range(17):
        with store.transaction() as transaction:
            transaction.append(NUMBERS, numbers(n))
    assert len(store.current().segments(NUMBERS)) == 2
    assert collect_sorted_tuples(store.read(NUMBERS)) == [(n,) for n in range(17)]
    assert collect_sorted_tuples(store.current().last_written(NUMBERS)) == [(16,)]


def test_write_with_missing_column_is_rejected(store, numbers):
    with pytest.raises(ValueError, match="kind"), store.transaction() as transaction:
        transaction.append(BY_KIND, numbers(1))


def test_attach_is_idempotent_and_clear_preserves_attached_files(
    store, numbers, tmp_path
):
    numbers(7).write.parquet(str(tmp_path / "given"))
    with store.transaction() as transaction:
        transaction.attach(BY_KIND, str(tmp_path / "given"))
        transaction.attach(BY_KIND, str(tmp_path / "given"))
    assert collect_sorted_tuples(store.read(BY_KIND)) == [(None, 7)]
    with store.transaction() as transaction:
        transaction.clear()
    assert store.read(BY_KIND).isEmpty()
    assert collect_sorted_tuples(store.version(1).read(BY_KIND)) == [(None, 7)]


def test_materialize_writes_to_workspace_and_only_scratch_tables_are_removed(
    spark, numbers
):
    retained_df = workspace.materialize(numbers(1), "kept")
    with workspace.scratch_folder(spark) as scratch_dir:
        temp_df = workspace.materialize(numbers(2), "passing", scratch_dir)
        assert collect_sorted_tuples(temp_df) == [(2,)]
    assert not scratch_dir.exists()
    assert collect_sorted_tuples(retained_df) == [(1,)]
    root = Path(workspace.get_workspace_root(spark).removeprefix("file:"))
    assert all(str(root) in path for path in retained_df.inputFiles())


def test_workspace_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_workspace_root(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(conf=conf, sparkContext=cluster_context)
    assert workspace.get_workspace_root(session) == "hdfs:///shared"
