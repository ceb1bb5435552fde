"""Tests for splitting documents into pieces and packing them into sequences."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lowmark.llm import queries
from lowmark.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from lowmark.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support.frames import make_df, read_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def file():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def reference_pieces(tokenizer_path, rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 20)))
def test_best_fit_assigns_each_item_to_fullest_bin_with_room(sizes):
    bin_loads = Counter()
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 20)):
        best_load = max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += size


@pytest.mark.parametrize("size", [0, 21])
def test_best_fit_rejects_out_of_range_length(size):
    with pytest.raises(ValueError, match="between 1 and 20"):
        best_fit([5, size], 20)


def test_tree_merge_of_underfilled_bins_reduces_sequence_count(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 30) for _ in range(400)]
    pieces_df = make_df(
        spark, dict.fromkeys(["length", "offset", "row_no"], "int"), zip(*[sizes] * 3)
    )
    merged_df = pack_pieces(pieces_df, 100, group_items=16, fan_in=4)
    local_only_df = pack_pieces(pieces_df, 100, nearly_full=0, group_items=16, fan_in=4)
    assert collect_sorted_tuples(merged_df, "length", "row_no") == sorted(
        zip(sizes, sizes)
    )
    lower_bound = math.ceil(sum(sizes) / 100)
    assert (
        len(validated_sequence_lengths(merged_df, 100))
        <= 1.05 * lower_bound
        < len(validated_sequence_lengths(local_only_df, 100))
    )


def test_items_too_large_to_share_a_bin_do_not_accumulate_at_tree_root(spark):
    pieces_df = make_df(spark, {"length": "int"}, [(60,)] * 100)
    assert (
        validated_sequence_lengths(
            pack_pieces(pieces_df, 100, group_items=16, fan_in=4), 100
        )
        == [60] * 100
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sequences_contain_every_token_exactly_once(spark, file, rows):
    packed_df = pack_pieces(
        split_into_pieces(
            make_documents(spark, rows), DocumentEncoder(spark, file, 0), 512
        ),
        512,
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(reference_pieces(file, rows, 512))
    assert sorted(validated_sequence_lengths(packed_df, 512)) == sorted(
        len(ids) // 4 for ids in sequences.values()
    )


def test_query_packs_all_documents_near_optimally(spark, file, data_root):
    dataset_dir = str(data_root / "sf0.01")
    packed_df = queries.packed_sequences(spark, dataset_dir)
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(dataset_dir, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(file, rows, 2048)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = validated_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
