"""DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.operators.skew import broadcast_if_small, lookup
from lowmark.sources.workspace import materialize

# Composite key that identifies rows even with null or duplicate ids. Only exact duplicates share it.
ROW_KEY = ["doc_id", "row_key"]

HUGE_GROUP = 10_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, replacing null text with the empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        _row_key(docs).alias("row_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result so task retries cannot change it."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()), name)


def dedup_priority() -> Column:
    """Return the deduplication sort key for ``numbered`` rows: smallest id first, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY, "row_no")


def join_duplicate_groups(
    df: DataFrame, groups: DataFrame, key: str, sizes: DataFrame
) -> DataFrame:
    """Join each row to its duplicate group's single row. ``sizes`` provides each ``group_size``.

    Duplicates compress so well that adaptive query execution, which measures bytes, can miss their
    skew. Skewed groups are few, so their rows use a broadcast join and bypass the shuffle.
    """
    skewed = sizes.filter(F.col("group_size") > HUGE_GROUP).select(key)
    if skewed.isEmpty():
        return lookup(df, groups, [key])
    skewed = broadcast_if_small(
        materialize(groups.join(skewed, key, "left_semi"), "huge-groups")
    )
    unskewed_rows = lookup(df, skewed, [key], "left_anti")
    return lookup(df, skewed, [key], "inner").union(
        lookup(unskewed_rows, groups, [key])
    )


def join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to materialized keys, broadcast if small to avoid a shuffle."""
    keys = broadcast_if_small(keys.select(*ROW_KEY))
    condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        _row_key(docs) == keys["row_key"]
    )
    return docs.join(keys, condition, how)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` marks as ``kept``, with all their columns.

    If rows with the same id and text have conflicting decisions, one of them is kept.
    """
    kept_flags = decisions.groupBy(*ROW_KEY).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    keys_with_drops = materialize(kept_flags.filter(~F.col("all_stay")), "dropped")
    fully_kept = join_on_row_key(docs, keys_with_drops, "left_anti")
    conflicting_keys = keys_with_drops.filter("one_stays")
    if conflicting_keys.isEmpty():
        return fully_kept
    deduplicated = join_on_row_key(docs, conflicting_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return fully_kept.union(deduplicated)


def with_global_position(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Add each row's zero-based global sort ``position`` without a single-partition sort."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_position = F.monotonically_increasing_id() % (1 << 33)
    indexed_df = sorted_df.withColumns(
        {"range_no": F.spark_partition_id(), "position": local_position}
    )
    return to_global_offset(materialize(indexed_df, "ordered"), "position", F.lit(1))


def to_global_offset(df: DataFrame, offset: str, size: Column) -> DataFrame:
    """Convert an offset within a ``range_no`` to a global one by adding earlier ranges' sizes.

    There is one range per sort partition, which bounds the size of the window and the broadcast.
    """
    cumulative_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_offsets = (
        df.groupBy("range_no")
        .agg(F.sum(size).alias("total"))
        .select(
            "range_no",
            (F.sum("total").over(cumulative_window) - F.col("total")).alias("before"),
        )
    )
    joined_df = df.join(F.broadcast(range_offsets), "range_no")
    return joined_df.withColumn(offset, F.col(offset) + F.col("before")).drop(
        "range_no", "before"
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"])
