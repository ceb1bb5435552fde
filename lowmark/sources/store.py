"""Versioned Parquet tables with atomic multi-table commits.

A run updates several tables, which plain Parquet cannot do atomically. Every write therefore goes
to a new folder, a *segment*, and a small versioned manifest lists the segments of each table.
Publishing the next manifest is the commit. Readers never see a partial run, a failed run leaves
only unreferenced folders behind, and nothing is overwritten or deleted::

    <root>/_versions/0000000007.json
    <root>/<table>/segment=<version>-<id>/[<partition column>=<value>/]part-*.parquet

A table with a key also supports merge-on-read upserts, called *patches*: only the changed keys are
written, and they override older rows at read time. Patches and small segments are compacted
periodically, so that a job with many small batches does not slow down over time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowmark.operators.skew import broadcast_if_small, upsert
from lowmark.schemas import Schema, to_ddl
from lowmark.sources.concurrency import run_concurrently
from lowmark.sources.filesystem import SharedPath

_SEGMENT_PATTERN = re.compile(r"segment=(\d+)-[0-9a-f]+")
_MAX_PATCHES = 8
_MAX_SMALL_SEGMENTS = 16
_SMALL_SEGMENT_BYTES = 64 * 1024 * 1024


class ConcurrentCommit(RuntimeError):
    """Another job committed first. None of this transaction's writes are visible; retry it."""


@dataclass(frozen=True)
class Table:
    """A table definition. ``complete`` derives the columns missing from attached external files."""

    name: str
    layout: Schema
    partition_by: tuple[str, ...] = ()
    complete: Callable[[DataFrame], DataFrame] = lambda df: df
    key: tuple[str, ...] = ()

    def with_columns(self, **extra_columns: str) -> Table:
        """Return a copy with extra columns. Readers using the original schema do not see them."""
        return replace(self, layout={**self.layout, **extra_columns})

    @cached_property
    def schema(self) -> StructType:
        """The table's schema as a Spark ``StructType``."""
        return StructType.fromDDL(to_ddl(self.layout))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        return spark.range(0).select().to(self.schema).filter("false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table's schema."""
        if missing_columns := sorted(set(self.layout) - set(df.columns)):
            raise ValueError(f"Rows for {self.name} lack the columns {missing_columns}")
        return df.to(self.schema)


class Append(NamedTuple):
    """Append rows to a table without modifying existing rows.

    Set ``ranged`` to skip the shuffle when the rows are already range-partitioned by the table's
    partition columns.
    """

    table: Table
    rows: DataFrame
    ranged: bool = False


class Replace(NamedTuple):
    """Overwrite the whole table with these rows."""

    table: Table
    rows: DataFrame


class Patch(NamedTuple):
    """Upsert rows, replacing all existing rows with the same ``key``."""

    table: Table
    rows: DataFrame


Change = Append | Replace | Patch


class Version:
    """A view of all tables in a store as of one commit. Version 0 is the empty store."""

    def __init__(self, store: Store, number: int, manifest: dict[str, Any]) -> None:
        self.store = store
        self.spark = store.spark
        self.number = number
        self.properties: dict[str, Any] = manifest["properties"]
        self._segments: dict[str, list[str]] = manifest["segments"]
        self._patches: dict[str, list[str]] = manifest.get("patches", {})

    @property
    def epoch(self) -> int:
        """The version that last cleared the store, or 0 if it was never cleared."""
        return self.properties.get("epoch", 0)

    def segments(self, table: Table) -> list[str]:
        """Return a table's segments, oldest first."""
        return list(self._segments.get(table.name, ()))

    def patches(self, table: Table) -> list[str]:
        """Return the patches to apply on top of a table's segments, oldest first."""
        return list(self._patches.get(table.name, ()))

    def read(self, table: Table, segments: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given segments. A table that was never written is empty."""
        if segments is None:
            return self._patched(table, self.segments(table), self.patches(table))
        table_path = f"{self.store.root}/{table.name}"
        managed_paths = [
            f"{table_path}/{name}"
            for name in segments
            if _SEGMENT_PATTERN.fullmatch(name)
        ]
        external_paths = [
            name for name in segments if not _SEGMENT_PATTERN.fullmatch(name)
        ]
        scans = []
        if managed_paths:
            scan = (
                self.spark.read.schema(table.schema)
                .option("basePath", table_path)
                .parquet(*managed_paths)
            )
            scans.append(scan.to(table.schema))
        if external_paths:
            scans.append(
                table.complete(
                    self.spark.read.schema(table.schema).parquet(*external_paths)
                )
            )
        return (
            reduce(DataFrame.unionByName, scans) if scans else table.empty(self.spark)
        )

    def read_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys``. A small key set is broadcast to avoid a shuffle."""
        if not self.segments(table):
            return self.read(table)
        matched_df = self.read(table).join(
            broadcast_if_small(keys.distinct()), keys.columns, "semi"
        )
        return matched_df.select(*table.layout)

    def last_written(self, table: Table) -> DataFrame:
        """Read a table's latest segment if this version wrote it; otherwise return no rows."""
        version_prefix = f"segment={self.number}-"
        latest_segments = self.segments(table)[-1:]
        return self.read(
            table, [name for name in latest_segments if name.startswith(version_prefix)]
        )

    def _patched(
        self, table: Table, segments: Sequence[str], patches: Sequence[str]
    ) -> DataFrame:
        patch_dfs = (self.read(table, [patch]) for patch in patches)
        return reduce(
            partial(upsert, keys=table.key), patch_dfs, self.read(table, segments)
        )


class Transaction(Version):
    """The next, uncommitted version of a store.

    It reads its own writes. Multiple threads may append to one table or write to different tables.
    """

    def __init__(self, store: Store, number: int, manifest: dict[str, Any]) -> None:
        super().__init__(store, number, manifest)
        self._grown: dict[str, Table] = {}

    def write(self, *changes: Change) -> list[str]:
        """Write to one or more tables concurrently and return the new segment names.

        Empty appends and patches are not added to the manifest.
        """
        return run_concurrently(
            self.spark, [partial(self._apply, change) for change in changes]
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and read them back from storage."""
        return self.read(table, self.write(Append(table, df)))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read the new rows back from storage."""
        return self.read(table, self.write(Replace(table, df)))

    def attach(self, table: Table, path: str) -> None:
        """Add external Parquet data to a table without copying it. Missing columns read as null."""
        source = SharedPath(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(str(source))
        if str(source) not in self.segments(table):
            self._segments.setdefault(table.name, []).append(str(source))

    def clear(self) -> None:
        """Drop all tables and properties from this version and start a new ``epoch``."""
        self._segments.clear()
        self._patches.clear()
        self.properties = {"epoch": self.number}

    def commit(self) -> None:
        """Publish all writes atomically."""
        for table in self._grown.values():
            self._merge_small_segments(table)
        manifest = {
            "segments": self._segments,
            "patches": self._patches,
            "properties": self.properties,
        }
        temp_path = self.store.root / f"_versions/draft-{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(manifest, indent=1, ensure_ascii=False))
        try:
            temp_path.move_to(self.store.manifest_path(self.number))
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"Version {self.number} of {self.store.root} exists"
            ) from error

    def _apply(self, change: Change) -> str:
        table = change.table
        segment = self._write(*change)
        if isinstance(change, Replace):
            self._segments[table.name] = [segment]
            self._patches.pop(table.name, None)
        elif not self.read(table, [segment]).isEmpty():
            is_patch = isinstance(change, Patch) and self.segments(table)
            manifest_entries = self._patches if is_patch else self._segments
            manifest_entries.setdefault(table.name, []).append(segment)
            self._grown[table.name] = table
            if len(self.patches(table)) >= _MAX_PATCHES:
                self._merge_patches(table)
        return segment

    def _merge_patches(self, table: Table) -> None:
        """Compact all patches into one, or rewrite the table once they reach half its base size."""
        patches = self.patches(table)
        if 2 * self._bytes(table, patches) >= self._bytes(table, self.segments(table)):
            self._apply(Replace(table, self.read(table)))
        else:
            self._patches[table.name] = [
                self._write(table, self._patched(table, [], patches))
            ]

    def _merge_small_segments(self, table: Table) -> None:
        """Compact a long trailing run of small segments into one, always excluding the latest."""

        def is_small(segment: str) -> bool:
            return (
                bool(_SEGMENT_PATTERN.fullmatch(segment))
                and self._bytes(table, [segment]) < _SMALL_SEGMENT_BYTES
            )

        older_segments = self.segments(table)[:-1]
        if len(older_segments) >= _MAX_SMALL_SEGMENTS:
            small_segments = list(takewhile(is_small, reversed(older_segments)))
            if len(small_segments) >= _MAX_SMALL_SEGMENTS:
                compacted_segment = self._write(table, self.read(table, small_segments))
                self._segments[table.name][-len(small_segments) - 1 : -1] = [
                    compacted_segment
                ]

    def _bytes(self, table: Table, segments: Sequence[str]) -> int:
        table_path = f"{self.store.root}/{table.name}"
        paths = (
            f"{table_path}/{name}" if _SEGMENT_PATTERN.fullmatch(name) else name
            for name in segments
        )
        return sum(SharedPath(self.spark, path).size() for path in paths)

    def _write(
        self, table: Table, df: DataFrame, is_range_partitioned: bool = False
    ) -> str:
        segment = f"segment={self.number}-{uuid.uuid4().hex}"
        df = table.conform(df)
        if table.partition_by and not is_range_partitioned:
            # Range partitioning balances row counts, so a skewed partition is split regardless of
            # how well it compresses, while the other partitions get one or two files each.
            df = df.repartitionByRange(*table.partition_by, F.xxhash64(*df.columns))
        segment_path = f"{self.store.root}/{table.name}/{segment}"
        df.write.parquet(segment_path, partitionBy=list(table.partition_by))
        return segment


class Store:
    """A folder of tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)

    def manifest_path(self, number: int) -> SharedPath:
        """Return the path of a version's manifest, which exists only once it is committed."""
        return self.root / f"_versions/{number:010d}.json"

    def version(self, number: int) -> Version:
        """Return the store as of the given version."""
        return Version(self, number, self._manifest(number))

    def current(self) -> Version:
        """Return the latest committed version. Later commits do not affect the result."""
        return self.version(self._newest())

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.current().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction for the next version and commit it unless the block raises."""
        latest_version = self._newest()
        transaction = Transaction(
            self, latest_version + 1, self._manifest(latest_version)
        )
        yield transaction
        transaction.commit()

    def stale_folders(self, keep_versions: int) -> list[str]:
        """List segment paths that no retained version references and no running job can commit."""
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        latest_version = self._newest()
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced_segments = set()
        for manifest in map(self._manifest, retained_versions):
            referenced_segments.update(
                *manifest["segments"].values(), *manifest.get("patches", {}).values()
            )
        table_paths = [
            self.root / name for name in self.root.names() if not name.startswith("_")
        ]
        return [
            f"{table_path}/{name}"
            for table_path in table_paths
            for name in table_path.names()
            if (segment_match := _SEGMENT_PATTERN.fullmatch(name))
            and int(segment_match[1]) <= latest_version
            and name not in referenced_segments
        ]

    def _manifest(self, number: int) -> dict[str, Any]:
        if number == 0:
            return {"segments": {}, "properties": {}}
        return json.loads(self.manifest_path(number).read_text())

    def _newest(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so none are listed."""

        def is_uncommitted(number: int) -> bool:
            return not self.manifest_path(number).exists()

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
