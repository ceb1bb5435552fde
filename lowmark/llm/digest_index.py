"""Exact deduplication against a persistent index of every text seen so far."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.llm.frames import (
    ROW_KEY,
    filter_kept_rows,
    select_keyed_texts,
    numbered,
    dedup_priority,
    join_duplicate_groups,
)
from lowmark.sources.filesystem import SharedPath
from lowmark.sources.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of a text after collapsing ASCII whitespace runs to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """A table of ``digest`` and ``keep_id``, bucketed and sorted by digest, in a shared folder.

    Each batch is repartitioned to match the index's buckets and sort-merge joined, so the index
    itself is never shuffled or rewritten. Each batch appends one sorted file per bucket; use
    ``compacted`` to merge them. The index can be reopened from any later session, but does not
    support concurrent writers.

    ``buckets`` applies only when the index is created, and defaults to the number of shuffle
    partitions. Allow one bucket for every few million texts the index is expected to hold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        root = SharedPath(spark, folder)
        buckets_file = root / "buckets.txt"
        entries_dir = root / "entries"
        if not buckets_file.exists():
            entries_dir.make_folder()
            buckets_file.write_text(
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            )
        self.buckets = int(buckets_file.read_text())
        self._table = (
            f"digest_index_{hashlib.sha256(str(root).encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION :folder",
            args={"folder": str(entries_dir)},
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text added so far."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index. Expects one row per digest."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new texts and return a deduplication result for each input row.

        ``keep_id`` is the canonical document for the row's ``digest``: the one already indexed,
        or else the smallest id in the batch. ``group_size`` counts the batch's rows with that
        text, of which at most one is ``kept``. The operation is idempotent: retrying a batch, for
        example after a failure, leaves the index unchanged and returns the same results.

        Null text is treated as empty, null ids have the lowest priority, and only one copy of a
        duplicate row is kept. An empty batch returns no rows.
        """
        digests = select_keyed_texts(docs).select(
            *ROW_KEY, text_digest("text").alias("digest")
        )
        rows = numbered(digests, "digests")
        groups = rows.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.min(dedup_priority()).alias("senior")
        )
        groups = materialize(groups, "copies")
        self._enter(groups.select("digest", "senior.doc_id"))

        is_first_in_group = F.col("senior.row_no") == F.col("row_no")
        is_kept = is_first_in_group & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return join_duplicate_groups(
            rows, self._merge(groups, "inner"), "digest", groups
        ).select(*ROW_KEY, "digest", "keep_id", "group_size", is_kept.alias("kept"))

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """``add`` a batch and return the rows that are kept, with all their columns."""
        return filter_kept_rows(docs, self.add(docs))

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the entries to an index in another folder, writing one file per bucket.

        Pass ``buckets`` to rebucket an index that has outgrown its bucket count. The source index
        is unchanged, and rerunning inserts only the entries missing from the target.
        """
        target_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        target_index._enter(self.entries())
        return target_index

    def _enter(self, entries: DataFrame) -> None:
        self.unseen(entries).write.insertInto(self._table)

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        bucketed = digests.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", how)
