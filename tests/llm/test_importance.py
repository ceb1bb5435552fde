"""Tests for importance weighting and resampling."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lowmark.llm import queries
from lowmark.llm.frames import filter_kept_rows
from lowmark.llm.importance import (
    ImportanceModel,
    fit_importance_model,
    ngram_buckets,
    resample,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_unmodified,
    make_documents,
)
from tests.support.frames import read_table, collect_sorted_tuples


def count_ngrams(*texts: str) -> Counter:
    token_lists = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    return Counter(
        ngram for tokens in token_lists for ngram in [*tokens, *pairwise(tokens)]
    )


def test_weights_are_likelihood_ratios(spark):
    raw_texts = ["The cat sat.", "the dog sat", "$$$ buy $$$ now"]
    buckets = 1 << 16
    docs_df = make_documents(spark, enumerate(raw_texts))
    model = fit_importance_model(
        docs_df, docs_df.filter("doc_id < 2"), buckets, smoothing=1 / buckets
    )
    raw_counts = count_ngrams(*raw_texts)
    target_counts = count_ngrams(*raw_texts[:2])

    def likelihood_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return (
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    for text in [*raw_texts, ""]:
        expected = sum(
            math.log(likelihood_ratio(ngram)) for ngram in count_ngrams(text).elements()
        )
        assert model.log_weight(text) == pytest.approx(expected)


def test_bigrams_span_chunk_boundaries_in_long_text():
    assert (
        sum(map(len, ngram_buckets(LONG_TEXT, 100))) == count_ngrams(LONG_TEXT).total()
    )


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1000)
    log_ratios[next(ngram_buckets("heavy", 1000))] = math.log(3)
    docs_df = make_documents(spark, enumerate(["heavy", "light"] * 10_000))
    resampled_df = resample(docs_df, ImportanceModel(log_ratios), 800)
    ranked_rows = collect_sorted_tuples(resampled_df, "rank", "key", "doc_id", "kept")
    assert [row[::3] for row in ranked_rows] == [
        (n, n <= 800) for n in range(1, 20_001)
    ]
    assert all(a[1] >= b[1] for a, b in pairwise(ranked_rows))
    assert (
        0.7 < sum(doc_id % 2 == 0 for _, _, doc_id, _ in ranked_rows[:800]) / 800 < 0.8
    )
    rerun_df = resample(docs_df.repartition(5), ImportanceModel(log_ratios), 800)
    assert (
        collect_sorted_tuples(rerun_df, "rank", "key", "doc_id", "kept") == ranked_rows
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    empty_df = make_documents(spark, [])
    model = fit_importance_model(docs_df, empty_df)
    assert model.log_weight(LONG_TEXT) == pytest.approx(0, abs=1e-6)
    resampled_df = resample(docs_df, model, 4)
    assert resampled_df.count() == len(EDGE_CASE_ROWS)
    sample_df = filter_kept_rows(docs_df, resampled_df)
    assert sample_df.count() == 4
    assert_rows_unmodified(sample_df, docs_df)
    assert resample(empty_df, fit_importance_model(empty_df, empty_df), 4).isEmpty()


def test_excludes_most_low_quality_held_out_documents(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    result_df = queries.quality_sample(spark, dataset_dir)
    kept_by_id = dict(
        collect_sorted_tuples(result_df.filter(queries.is_held_out()), "doc_id", "kept")
    )
    labels = [
        row for row in read_table(dataset_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.25 and np.mean(high_quality_kept) > 0.8
