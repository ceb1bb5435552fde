"""Skew-tolerant joins and order statistics.

Hot keys are common in this data: unrelated devices share a placeholder serial, one customer sends
a tenth of all reports, and black toner is on most delivery lines. These helpers either split a hot
key across many tasks or pre-aggregate it before sorting.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A million narrow rows (a few keys or numbers) produce a hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Sorting this many rows of about fifty columns takes roughly 200 MB.
RANGE_ROWS = 300_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Otherwise joins shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has at most one row per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits the skewed partitions. However, it can only split a join that reads directly from two
    shuffles, and a table that was just grouped by the join key would reuse its partitioning.
    Adding a hash of the key to the join condition forces a separate shuffle of the table.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in side] for side in (keys, key_aliases.values())
    )
    conditions = [
        f"{a} {'<=>' if match_nulls else '='} {b}"
        for a, b in zip(left_keys, right_keys)
    ]
    conditions.append(
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key matches and definite non-matches, without shuffling them.

    The key columns must have the same names and types on both sides; matching is null-safe. The
    keys are aggregated into a Bloom filter of bounded size, so it can always be broadcast. There
    are no false negatives, but the false positive rate grows with the number of keys, so callers
    must follow up with an exact check.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = F.expr(f"pmod({hash_sql}, {BROADCAST_ROWS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (46, 52, 58)
    )
    bitmask = F.expr(" | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions))
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def saturates_bloom_filter(keys: int) -> bool:
    """Return whether the key count exceeds the word count used by ``split_by_bloom_filter``."""
    return keys > BROADCAST_ROWS


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the stored rows whose key appears in ``changes``, and insert the other changes."""
    unchanged = lookup(
        stored, changes.select(*keys), keys, "left_anti", match_nulls=True
    )
    return unchanged.unionByName(changes)


def lookup_as_of(
    rows: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    day: str,
    timeline_day: str,
    forward: bool = False,
) -> DataFrame:
    """For each key and day in ``rows``, return the latest timeline entry as of that day, or nulls.

    With ``forward``, return the first entry on or after that day instead. The timeline must have
    at most one entry per key and day, and ``rows`` is deduplicated by key and day before the
    union. The sort for each key is therefore bounded by the number of calendar days, and no range
    join is needed. Use ``lookup`` on the keys and the day to complete the as-of join.
    """
    entry_struct = F.struct(
        *[name for name in timeline.columns if name not in keys]
    ).alias("_hit")
    entries = timeline.select(*keys, F.col(timeline_day).alias(day), entry_struct)
    probes = (
        rows.select(*keys, day).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(day) if forward else F.asc(day), F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes.unionByName(entries, allowMissingColumns=True)
        .withColumn("_hit", F.last("_hit", ignorenulls=True).over(as_of_window))
        .filter("_asked")
        .select(*keys, day, "_hit.*")
    )


def with_range_number(
    rows: DataFrame, name: str, value: Column, boundaries: Iterable[float]
) -> DataFrame:
    """Add a non-null value's bucket index (count of boundaries <= value) using binary search."""
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    if len(splits) == 2:
        return rows.withColumn(name, F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol=name)
    bucketed = bucketizer.transform(rows.withColumn("_value", value))
    return bucketed.withColumn(name, F.col(name).cast("int")).drop("_value")


def repartition_by_histogram(
    rows: DataFrame, histogram: DataFrame, key: str, *salt_columns: str
) -> DataFrame:
    """Range-partition rows by key in a single pass, with up to about ``RANGE_ROWS`` per partition.

    ``repartitionByRange`` would scan the input a second time to sample it. Here the boundaries
    come from a histogram with one ``count`` per key, so the key must have low cardinality (a date,
    for example). A key that spans a boundary is split by a hash of ``salt_columns``. Inaccurate
    counts never cause rows to be lost.
    """
    total_rows, num_keys = histogram.agg(F.sum("count"), F.count("*")).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil((total_rows or 1) / RANGE_ROWS), min(num_keys, parallelism)
    )
    start_offset = F.sum("count").over(Window.orderBy(key)) - F.col("count")
    key_ranges = histogram.select(key, start_offset, "count").toDF(
        "_key", "_start", "_count"
    )
    key_ranges = F.broadcast(key_ranges) if num_keys <= BROADCAST_ROWS else key_ranges
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*salt_columns), F.col("_count"))
    partition_id = F.coalesce(
        F.floor(row_offset * num_tasks / (total_rows or 1)), F.lit(0)
    ).cast("int")
    joined = rows.join(key_ranges, F.col(key).eqNullSafe(F.col("_key")), "left")
    with_partition_id = joined.select(*rows.columns, partition_id.alias("_task"))
    return with_partition_id.repartitionById(num_tasks, "_task").drop("_task")


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    day: str,
    unique_id: str,
    num_id_ranges: int | None = None,
) -> DataFrame:
    """Add ``previous``: the day and ID of the key's preceding row, ordered by day and ID.

    A plain ``lag`` would sort a hot key in a single task. Instead, IDs are bucketed into quantile
    ranges (one per shuffle partition by default), and each key is split into blocks by day and
    range, so no block is larger than an average task. Each block is sorted independently, and its
    first row is linked to the last row of the previous block.
    """
    num_ranges = num_id_ranges or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries = rows.approxQuantile(
        unique_id, [n / num_ranges for n in range(num_ranges)], 0.25 / num_ranges
    )
    blocks = with_range_number(rows, "_range", F.col(unique_id), boundaries)
    block_key = [*keys, day, "_range"]
    previous_row = F.lag(F.struct(day, unique_id))
    cross_block_window = Window.partitionBy(*keys).orderBy(day, "_range")
    previous_block_ends = (
        blocks.groupBy(*block_key)
        .agg(F.max(unique_id).alias(unique_id))
        .select(*block_key, previous_row.over(cross_block_window).alias("_seam"))
    )
    block_window = Window.partitionBy(*block_key).orderBy(unique_id)
    return (
        blocks.withColumn("previous", previous_row.over(block_window))
        .join(previous_block_ends, block_key, "left")
        .select(*rows.columns, F.coalesce("previous", "_seam").alias("previous"))
    )


def cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``at_most`` and ``total`` to a histogram with one ``count`` per key and value.

    ``at_most`` is the key's cumulative count up to and including the value. Both columns exclude
    null values. This gives exact ranks and quantiles while sorting only a group's distinct values.
    """
    weight = F.when(F.col(value).isNotNull(), F.col("count")).otherwise(0)
    value_window = Window.partitionBy(*keys).orderBy(value)
    frame_ends = {"at_most": Window.currentRow, "total": Window.unboundedFollowing}
    return histogram.withColumns(
        {
            name: F.sum(weight).over(
                value_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )


def quantile(value: Column, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` output to the nearest-rank percentile of ``value``."""
    return F.min(F.when(F.col("at_most") * 100 >= F.col("total") * percent, value))


def most_frequent(value: Column, count_column: str = "count") -> Column:
    """Aggregate a histogram to its mode, ignoring nulls. Ties go to the smallest value."""
    sort_key = F.struct((-F.col(count_column)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
