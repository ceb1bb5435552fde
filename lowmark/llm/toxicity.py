"""Document-level toxicity scoring with a factorization machine over hashed terms.

An insult and the name of a group may each be harmless alone but hateful together. A linear model
cannot capture that interaction; the factorization machine's pairwise factors can.

Terms are lowercased words plus their four- and six-character prefixes, which serve as
language-independent stems. The model uses the hash buckets that are significantly more frequent in
toxic texts.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from lowmark.llm.texts import hash_terms, apply_text_udf, iter_text_slices
from lowmark.sources.workspace import materialize, scratch_folder

THRESHOLD = 0.5
BUCKET_BITS = 24
STEM_LENGTHS = (4, 6)

_WORD_PATTERN = re.compile(r"\w+")
_REFERENCE_WORD_COUNT = 300
# Critical value of the G statistic at a significance level of 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
_FEATURES_TYPE = pa.struct(
    [("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``buckets`` is sorted and maps each feature index to its hash bucket."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def probability(self, text: str) -> float:
        """Return the toxicity probability. Text with no known terms (e.g. "") uses only the bias."""
        indices, values = _extract_features(text, self.buckets)
        row = SparseRows(np.array([0, len(indices)]), indices, values)
        return float(self.machine.probabilities(row)[0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

        The score depends only on the text, so null and duplicate IDs pass through. Null text is
        scored as an empty string, and empty input produces empty output.
        """
        scored = docs.select("doc_id", self._score().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        return apply_text_udf(self.probability, pa.float64(), "text")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 4096,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_rows`` documents are sampled by hash. Spark selects up to ``max_terms`` buckets
    and vectorizes each text, and the factorization machine is fitted on that bounded matrix.

    Null labels and null IDs are ignored. Texts are deduplicated and treated as toxic if any
    duplicate is labelled toxic. With no toxic examples, the model classifies everything as clean.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sample = materialize(sample, "sample", scratch_dir)
        buckets = _select_significant_buckets(sample, max_terms)
        features = apply_text_udf(
            partial(_extract_features, buckets=buckets), _FEATURES_TYPE, "text"
        )
        examples = sample.select(
            F.xxhash64("text").alias("order"), "toxic", features.alias("row")
        )
        examples = examples.toArrow().sort_by("order")
    indices, values = examples["row"].combine_chunks().flatten()
    row_offsets = np.append(0, np.cumsum(indices.value_lengths().to_numpy()))
    matrix = SparseRows(
        row_offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()
    )
    machine = fit_factorization_machine(
        matrix, examples["toxic"].to_numpy(), len(buckets), training
    )
    return ToxicityModel(buckets, machine)


def hash_term_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted, distinct hash buckets and their log-scaled term frequencies.

    Longer texts are more likely to use a word harmlessly, so counts are normalized by the square
    root of the length. Dividing by the full length would dilute a slur in a long page too much.
    """
    bucket_chunks, n_words = [], 0
    for chunk in iter_text_slices(text):
        words = _WORD_PATTERN.findall(chunk.lower())
        stems = [
            f"{word[:size]}*"
            for size in STEM_LENGTHS
            for word in words
            if len(word) > size
        ]
        bucket_chunks.append(
            (hash_terms(words + stems) >> 64 - BUCKET_BITS).astype(np.int32)
        )
        n_words += len(words)
    terms, counts = np.unique(np.concatenate(bucket_chunks), return_counts=True)
    return terms, np.log2(
        1 + counts / np.sqrt(1 + n_words / _REFERENCE_WORD_COUNT)
    ).astype(np.float32)


def _extract_features(text: str, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, values = hash_term_frequencies(text)
    indices = np.searchsorted(buckets, terms).astype(np.int32)
    in_vocabulary = np.append(buckets, -1)[indices] == terms
    return indices[in_vocabulary], values[in_vocabulary]


def _select_significant_buckets(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top buckets by G-test among those that at least double the odds of toxicity."""
    n_toxic, n_clean = sample.agg(
        *[F.count_if(F.col("toxic") == label) for label in (1, 0)]
    ).first()
    if not (n_toxic and n_clean):
        return np.empty(0, np.int32)
    terms = apply_text_udf(
        lambda text: hash_term_frequencies(text)[0], pa.list_(pa.int32()), "text"
    )
    counts = (
        sample.select("toxic", F.explode(terms).alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    ll_with_term = _log_likelihood(in_toxic, in_clean)
    ll_without_term = _log_likelihood(n_toxic - in_toxic, n_clean - in_clean)
    g_stat = 2 * (
        ll_with_term + ll_without_term - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    significant = counts.filter(
        (in_toxic * n_clean >= 2 * in_clean * n_toxic)
        & (g_stat >= _G_TEST_CRITICAL_VALUE)
    )
    top_buckets = significant.orderBy(g_stat.desc(), "bucket").limit(max_terms)
    return np.sort(top_buckets.toArrow()["bucket"].to_numpy())


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the counts under their empirical distribution."""
    return sum(F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0.0) for n in counts)
