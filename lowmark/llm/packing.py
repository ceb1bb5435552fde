"""Pack documents into training sequences, splitting only oversized ones (Ding et al., 2024).

Best-fit bin packing is sequential, so it runs on groups of bounded size. Each group closes its
nearly full bins. The open bins become items at the next level of a tree, where they are packed with
those of other groups until one group remains. Packing uses only sizes and never moves token data.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lowmark.llm.frames import select_keyed_texts, numbered
from lowmark.llm.tokens import ID_BYTES, DocumentEncoder
from lowmark.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
_PIECES_PER_BATCH = 1024

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
# A bin takes the id of its first item, whose row also holds the bin's load if it is still open.
_PLACEMENT_SCHEMA = "item bigint, bin bigint, offset bigint, open_load bigint"


def split_into_pieces(
    docs: DataFrame, encode: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode documents as rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, and every piece except the first is full.
    Null or empty text encodes to just the end-of-document token. Rows with null or duplicate ids
    are encoded like any other.
    """

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            ends = range(len(ids) // ID_BYTES, 0, -capacity)
            for piece, end in enumerate(reversed(ends)):
                start = max(end - capacity, 0)
                yield doc_id, piece, start, end - start, ids[
                    start * ID_BYTES : end * ID_BYTES
                ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in map(iter_pieces, batches):
            while rows := list(islice(pieces, _PIECES_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = 0.99,
    group_items: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows that have a ``length``.

    Each task packs about ``group_items`` items. Bins with a fill ratio below ``nearly_full`` stay
    open for the next round, but a group forwards only its emptiest bins, one per ``fan_in`` items.
    This shrinks each round by a factor of ``fan_in`` at little cost in packing efficiency: best fit
    leaves at most one bin half empty, and two bins that are over half full can never be merged.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are placed separately, and empty input returns no rows. A length that is null,
    below 1 or above ``capacity`` raises an error.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be at least 2 and at most group_items")
    rows = numbered(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row")), "cut"
    )
    items = rows.select(
        F.col("row_no").alias("item"), F.col("row.length").cast("bigint")
    )
    rounds = _run_packing_rounds(
        items.toDF("item", "size"), capacity, nearly_full, group_items, fan_in
    )
    placements = reduce(_resolve_nested_placements, reversed(list(rounds)))
    return rows.join(placements, F.col("row_no") == F.col("item")).select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _run_packing_rounds(
    items: DataFrame, capacity: int, nearly_full: float, group_items: int, fan_in: int
) -> Iterator[DataFrame]:
    """Yield the placements for each level of the packing tree, leaves first."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].fill_null(0).to_numpy()
        bin_indices, offsets = best_fit(sizes.tolist(), capacity)
        loads = np.bincount(bin_indices, sizes, len(sizes)).astype(np.int64)
        underfull = np.flatnonzero((loads > 0) & (loads < nearly_full * capacity))
        open_bins = underfull[np.argsort(loads[underfull], kind="stable")][
            : group_items // fan_in
        ]
        open_load = pa.array(loads, mask=~np.isin(np.arange(len(loads)), open_bins))
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_indices],
                "offset": offsets,
                "open_load": open_load,
            }
        )

    for level in count():
        num_groups = max(-(-items.count() // group_items), 1)
        grouped = items.withColumn(
            "group", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(num_groups))
        )
        placements = grouped.groupBy("group").applyInArrow(
            pack_group, _PLACEMENT_SCHEMA
        )
        placements = materialize(placements, "placements")
        yield placements.select("item", "bin", "offset")
        if num_groups == 1:
            return
        items = placements.select("item", F.col("open_load").alias("size")).dropna()


def _resolve_nested_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Remap each item's bin and offset if its bin was packed into another in a later round."""
    bin_mapping = outer.toDF("bin", "outer_bin", "outer_offset")
    return inner.join(bin_mapping, "bin", "left").select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin, identified by the index of its first item, and its offset in that bin.
    """
    if sizes and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bin_indices, offsets = [], []
    for index, size in enumerate(sizes):
        fit_index = bisect_left(free_spaces, size)
        if fit_index == len(free_spaces):
            bin_index, free_space = index, capacity
        else:
            free_space = free_spaces[fit_index]
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_index]
        bin_indices.append(bin_index)
        offsets.append(capacity - free_space)
        if remaining := free_space - size:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_index)
    return bin_indices, offsets
