"""Tests for SimHash fingerprints and their connected components, checked against brute force."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lowmark.llm import frames, queries
from lowmark.llm.pivot_search import find_close_pairs, hamming_components
from lowmark.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_unmodified,
    make_documents,
)
from tests.support.frames import make_df, read_table, collect_sorted_tuples

UINT64_MODULUS = 2**64


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        stack = [] if start in component_ids else [start]
        while stack:
            node = stack.pop()
            for candidate in fingerprints.keys() - component_ids.keys():
                if (
                    (fingerprints[node] ^ fingerprints[candidate]) % UINT64_MODULUS
                ).bit_count() <= max_distance:
                    component_ids[candidate] = start
                    stack.append(candidate)
    return component_ids


def generate_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate long chains, dense clusters and near misses by flipping a few bits at a time."""
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[-1], fingerprints[0], rng.choice(fingerprints)])
            ^ flip_mask
        )
    return sorted(set(fingerprints))


@given(st.text("aAÉé𠀀 \t\n\x0b\x0c\r\x1c\x85\xa0"))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) % UINT64_MODULUS == reference_simhash(text)


def test_shingles_span_chunk_boundaries_in_long_text():
    for text in (LONG_TEXT, (" " * 300_000).join("abcd")):
        assert fingerprint(text) % UINT64_MODULUS == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_pivot_search_finds_all_close_pairs(max_distance):
    fingerprints = np.array(
        generate_clustered_fingerprints(random.Random(1)), np.uint64
    )
    batches = find_close_pairs(
        fingerprints, np.zeros(len(fingerprints), int), max_distance
    )
    actual = sorted(
        sorted(pair) for left, right in batches for pair in zip(left, right)
    )
    is_close = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    assert actual == np.argwhere(is_close).tolist()


@pytest.mark.parametrize(("max_distance", "cell_size"), [(2, 24), (3, 200)])
def test_splitting_cells_preserves_connected_components(spark, max_distance, cell_size):
    fingerprints = [
        value - UINT64_MODULUS // 2
        for value in generate_clustered_fingerprints(random.Random(2))
    ]
    fingerprints_df = make_df(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints]
    )
    roots = dict(
        collect_sorted_tuples(
            hamming_components(fingerprints_df, max_distance, cell_size)
        )
    )
    expected = reference_components(dict(zip(fingerprints, fingerprints)), max_distance)
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_deduplicates_edge_case_rows_by_component(spark, monkeypatch):
    monkeypatch.setattr(frames, "HUGE_GROUP", 2)
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT + " more")])
    assert collect_sorted_tuples(
        near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 4, False),
        *[
            (1, 1, True),
            (2, 1, False),
            (3, 1, False),
            (4, 4, True),
            (5, 5, False),
            (5, 5, True),
        ],
        *[(6, 6, True), (6, 6, True), (7, 7, True), (8, 7, False)],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 4, 5, 6, 6, 7)
    ]
    assert_rows_unmodified(deduped_df, docs_df)
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table(dataset_dir, "documents")
    }
    roots = reference_components(fingerprints, 2).items()
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots
    ]
    assert collect_sorted_tuples(
        queries.simhash_components(spark, dataset_dir)
    ) == sorted(expected)
