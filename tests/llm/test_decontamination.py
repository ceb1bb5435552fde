"""Tests for containment search, checked against a brute-force item-document comparison."""

import random
import re

import pytest

from lowmark.llm.decontamination import BenchmarkIndex
from lowmark.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    assert_rows_unmodified,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df, collect_sorted_tuples


def build_index(spark, items, **options) -> BenchmarkIndex:
    benchmark_df = make_df(spark, {"item_id": "bigint", "text": "string"}, items)
    return BenchmarkIndex(with_conflicting_columns(benchmark_df), **options)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(("threshold", "broadcast_rows"), [(0.8, 10**6), (0.5, 0)])
def test_finds_exact_and_edited_items_of_any_length(
    spark, monkeypatch, set_conf, threshold, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items = [random_text(rng, rng.choice([5, 9, 14, 30, 60, 300])) for _ in range(40)]
    texts = []
    for _ in range(200):
        words = rng.choice(items).upper().split()
        for _ in range(rng.choice([0, 0, 1, 2, 8])):
            words[rng.randrange(len(words))] = "changed"
        padding = [random_text(rng, rng.choice([0, 50, 3000])) for _ in range(2)]
        texts.append(f"{padding[0]} {', '.join(words)} {padding[1]}")
    shingles_by_item = list(map(shingles, items))
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingles_by_item)
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    ]
    index = build_index(spark, enumerate(items), threshold=threshold)
    matches_df = index.matches(make_documents(spark, enumerate(texts)))
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "containment")
        == expected
    )
    assert 50 < len(expected) < 190


def test_shared_boilerplate_does_not_generate_candidate_pairs(spark):
    rng = random.Random(2)
    boilerplate = "Which one of the following answers is the right one"
    items = [f"{boilerplate} {random_text(rng, 12)}" for _ in range(100)]
    docs_df = make_documents(
        spark, enumerate([items[7], *(f"{boilerplate} {n}" for n in range(100))])
    )
    candidates_df = build_index(spark, enumerate(items)).candidates(docs_df)
    assert collect_sorted_tuples(candidates_df, "doc_id") == [(0,)]
    assert_no_python_or_cross_join(candidates_df)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(3)
    items = [random_text(rng, 20) for _ in range(5000)]
    docs_df = make_documents(
        spark, enumerate(["\n".join(items), random_text(rng, 100)])
    )
    report_df = build_index(spark, enumerate(items)).report(docs_df)
    assert collect_sorted_tuples(report_df, "doc_id", "n_items", "containment") == [
        (0, 5000, 1.0),
        (1, 0, None),
    ]


def test_handles_edge_case_documents_and_items(spark):
    duplicate_text = "said twice word for word"
    items = [
        (1, None),
        (2, "?!"),
        (3, "One"),
        (5, duplicate_text),
        (4, duplicate_text),
        (None, LONG_TEXT[-100:]),
    ]
    index = build_index(spark, items)
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    report_df = index.report(docs_df)
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        report_df.filter("contaminated"), "doc_id", "item_id", "n_items"
    ) == [*[(None, 3, 1), (4, 3, 1), (5, 4, 1), (5, 4, 1), (7, None, 1)]]
    clean_df = index.drop_contaminated(docs_df)
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 6, 6)
    ]
    assert_rows_unmodified(clean_df, docs_df)
    assert index.report(make_documents(spark, [])).isEmpty()
    assert build_index(spark, []).drop_contaminated(docs_df).count() == len(
        EDGE_CASE_ROWS
    )
