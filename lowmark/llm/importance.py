"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Two generative models of hashed unigrams and bigrams are fitted, one on the target and one on the
raw corpus. A document's weight is its likelihood ratio. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    numbered,
    with_global_position,
)
from lowmark.llm.texts import (
    iter_texts,
    hash_terms,
    apply_text_udf,
    iter_text_slices,
    limit_arrow_batch_size,
)

NUM_BUCKETS = 1 << 14

# Punctuation runs count as tokens because they help distinguish low-quality text from prose.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: str) -> float:
        """Return the log likelihood ratio of a text, or 0 if it has no tokens."""
        bucket_chunks = ngram_buckets(text, len(self.log_ratios))
        return float(
            sum(self.log_ratios[bucket_ids].sum() for bucket_ids in bucket_chunks)
        )


def fit_importance_model(
    raw: DataFrame,
    target: DataFrame,
    buckets: int = NUM_BUCKETS,
    smoothing: float = 1.0,
) -> ImportanceModel:
    """Fit the model from n-gram counts over a full scan of both corpora.

    The target distribution is smoothed towards the raw one with ``smoothing`` pseudo-counts per
    bucket, so an empty target makes all documents equally likely.
    """
    raw_counts = count_ngrams(raw, buckets) + 1
    target_counts = count_ngrams(target, buckets)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed_counts = target_counts + smoothing * buckets * raw_probs
    return ImportanceModel(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs))


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return each row's ``log_weight``, Gumbel ``key``, one-based ``rank`` and ``kept`` flag.

    Exactly ``k`` rows are kept, or all if there are fewer; filter on rank for any other sample
    size. The noise is a hash of the seed, id and text, so results are deterministic across
    partitioning and retries, and duplicate rows get consecutive ranks. Null or empty text has
    weight 1. Pass the result to ``frames.filter_kept_rows`` to get the sampled documents.
    """
    log_weight = apply_text_udf(model.log_weight, pa.float64(), "text").alias(
        "log_weight"
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    weighted_df = numbered(
        select_keyed_texts(docs).select(*ROW_KEY, log_weight), "weights"
    )
    keyed_df = weighted_df.withColumn(
        "key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    rank = F.col("position") + 1
    return with_global_position(
        keyed_df, F.desc("key"), F.col("row_key"), F.col("row_no")
    ).select(
        *ROW_KEY, "log_weight", "key", rank.alias("rank"), (rank <= k).alias("kept")
    )


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task emits one histogram, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for text in (text for batch in batches for text in iter_texts(batch["text"])):
            for bucket_ids in ngram_buckets(text, buckets):
                np.add.at(counts, bucket_ids, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    limit_arrow_batch_size(docs.sparkSession)
    histograms = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = histograms.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def ngram_buckets(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's lowercased unigrams and bigrams, one array per slice."""
    bigram_tokens = np.empty(0, np.uint64)
    for text_slice in iter_text_slices(text):
        tokens = hash_terms(_TOKEN_PATTERN.findall(text_slice.lower()))
        bigram_tokens = np.concatenate([bigram_tokens[-1:], tokens])
        ngrams = np.concatenate(
            [tokens, bigram_tokens[:-1] * _BIGRAM_HASH_MULTIPLIER + bigram_tokens[1:]]
        )
        yield (ngrams >> 32).astype(np.int64) % buckets
