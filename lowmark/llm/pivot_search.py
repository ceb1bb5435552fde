"""Find all 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each table row holds a fingerprint's Hamming distance to each of ``PIVOTS``. By the triangle
inequality, the largest difference between two rows is a lower bound on the distance between their
fingerprints (Micó, Oncina and Vidal, 1994). Pairs whose bound is too large are pruned, and the
remaining candidates are verified by computing their exact distance.

A table holds at most ``cell_size`` fingerprints. Larger sets are partitioned into overlapping
cells: the bits that vary within the set are assigned round-robin to ``max_distance + 1`` blocks, so
two close fingerprints match on at least one whole block and share that block's cell. Oversized
cells are partitioned recursively, which splits even dense clusters of near duplicates without
losing any matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.operators.graph import component_roots
from lowmark.operators.skew import broadcast_if_small, lookup
from lowmark.sources.filesystem import SharedPath
from lowmark.sources.workspace import materialize, scratch_folder

CELL_SIZE = 512
_CELLS_PER_BATCH = 256

# Rows of a Walsh-Hadamard matrix. Any two differ in 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(32)],
    np.uint64,
)


def hamming_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Map distinct fingerprints to their ``root``, the smallest one in their connected component.

    Fingerprints that are their own root are omitted.
    """
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, nor cell_size below 2 ** max_distance"
        )
    with scratch_folder(fingerprints.sparkSession) as scratch_dir:
        cells = reduce(
            DataFrame.union,
            _partition_into_cells(fingerprints, max_distance, cell_size, scratch_dir),
        )
        find_edges = partial(_spanning_forest_edges, max_distance=max_distance)
        edges = cells.mapInArrow(find_edges, "child bigint, parent bigint")
        return component_roots(edges).toDF("fingerprint", "root")


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int, scratch_dir: SharedPath
) -> Iterator[DataFrame]:
    """Yield the cells within ``cell_size`` at each partitioning depth, as arrays of fingerprints.

    Cells are counted before they are collected, so oversized arrays are never built.
    """
    members = fingerprints.withColumn("cell", F.lit(0).cast("bigint"))
    is_oversized = F.col("size") > cell_size
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    for depth in count():
        members = materialize(members, f"members-{depth}", scratch_dir)
        sizes = (
            members.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter("size > 1")
        )
        sizes = materialize(sizes, f"sizes-{depth}", scratch_dir)
        leaf_members = lookup(
            members, broadcast_if_small(sizes.filter(~is_oversized)), ["cell"], "inner"
        )
        yield leaf_members.groupBy("cell").agg(
            F.collect_list("fingerprint").alias("members")
        )

        if sizes.filter(is_oversized).isEmpty():
            return
        mask = F.explode(_round_robin_bit_masks(F.col("varying"), max_distance + 1))
        masks = broadcast_if_small(
            sizes.filter(is_oversized).select("cell", mask.alias("mask"))
        )
        subcell_id = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = members.join(masks, "cell").select(
            "fingerprint", subcell_id.alias("cell")
        )


def _round_robin_bit_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    single_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda shift: F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), shift
        ).bitwiseAND(bits),
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            F.array_remove(single_bits, 0), lambda _, i: i % num_masks == mask_index
        )
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of cells to at most one edge per member, preserving connectivity."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CELLS_PER_BATCH):
            cells = batch["members"].slice(start, _CELLS_PER_BATCH)
            members = cells.flatten().to_numpy()
            cell_ids = np.repeat(
                np.arange(len(cells)), cells.value_lengths().to_numpy()
            )
            values, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(values))
            for left, right in find_close_pairs(
                members.view(np.uint64), cell_ids, max_distance
            ):
                _union_sets(roots, node_ids[left], node_ids[right])
            has_parent = values[roots] != values
            yield pa.record_batch(
                {"child": values[has_parent], "parent": values[roots][has_parent]}
            )


def find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a cell and are within ``max_distance``.

    The table is sorted by cell and distance to the first pivot, so only rows that satisfy that
    pivot's bound are compared.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_key = cell_ids * 256 + table[:, 0]
    order = np.argsort(sort_key)
    table = table[order]
    sort_key = sort_key[order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_key, sort_key + max_distance, side="right")
    rows = np.arange(len(sort_key))
    for offset in count(1):
        rows = rows[rows + offset < window_ends[rows]]
        if not len(rows):
            return
        lower_bound = np.abs(table[rows] - table[rows + offset]).max(axis=1)
        candidates = rows[lower_bound <= max_distance]
        distance = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distance <= max_distance]
        yield order[matches], order[matches + offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so every node points to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
